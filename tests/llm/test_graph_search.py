"""Test the vectorized graph search steps against node-by-node reference implementations."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from bidloom.llm import graph_search
from bidloom.llm.graph_search import GraphIndexConfig


def make_shard(points: np.ndarray) -> pa.Table:
    size, dimensions = points.shape
    constant_columns = {"shard": [0] * size, "dimensions": [dimensions] * size}
    return pa.table(
        {"vec_id": np.arange(size), "vector": list(points), **constant_columns}
    )


def points_with_a_clump() -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1000, 16))
    points[:50] = points[0] + rng.normal(0, 0.02, (50, 16))
    return points


def signs_with_a_clump() -> np.ndarray:
    """Return vectors of 1 and -1 with a dense cluster. Their inner products often tie."""
    points = np.random.default_rng(0).choice([-1.0, 1.0], (1000, 128))
    points[:50] = points[0] * (1 - 2 * np.eye(50, 128))
    return points


def measure_peak_memory(func, *args) -> int:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def reference_prune(
    points, node: int, candidates, config: GraphIndexConfig
) -> list[int]:
    distances, selected = 1 - points @ points.T, []
    lengths = distances[node]
    for relaxation in (1, config.relaxation):
        for candidate in sorted(
            set(candidates) - {-1, *selected}, key=lambda candidate: lengths[candidate]
        ):
            nearer = [
                other for other in selected if lengths[other] < lengths[candidate]
            ]
            if (relaxation * distances[nearer, candidate] > lengths[candidate]).all():
                selected.append(candidate)
    return (selected + [-1] * config.degree)[: config.degree]


def reference_beam_search(points, graph, query, beam: int) -> list[int]:
    scores = points @ query
    visited = set(range(min(graph_search._ENTRY_POINTS, beam, len(points))))
    expanded = set()
    while True:
        best = sorted(visited, key=lambda node: -scores[node])[:beam]
        frontier = [node for node in best if node not in expanded][
            : graph_search._EXPANDED_PER_STEP
        ]
        if not frontier:
            return best + [-1] * (beam - len(best))
        expanded.update(frontier)
        visited.update(set(graph[frontier].flat) - {-1})


@pytest.mark.parametrize(("size", "beam"), [(1, 4), (20, 64), (500, 3), (500, 48)])
def test_batched_beam_search_matches_single_query_reference(size, beam):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(size, 8))
    queries = rng.normal(size=(30, 8))
    graph = np.array([rng.permutation(size)[:6] for _ in points], np.int32)
    graph[rng.random(graph.shape) < 0.3] = -1
    actual, _ = graph_search._beam_search(points, graph, queries, beam)
    for nodes, query in zip(actual, queries, strict=True):
        assert sorted(nodes) == sorted(
            reference_beam_search(points, graph, query, beam)
        )


@pytest.mark.parametrize("fresh", [[[0, 1], [0, 0], [1, 0]], [[0, 0], [0, 0], [0, 0]]])
def test_only_unvisited_nodes_are_read_and_scored(fresh):
    points = np.array([[1.0, 2.0], [3.0, 4.0]])
    queries = np.array([[1.0, 0], [5, 5], [0, 1]])
    nodes = np.array([[99, 1], [0, -1], [0, 99]])
    fresh = np.array(fresh, bool)
    costs = graph_search._unvisited_costs(points, queries, nodes, fresh)
    assert np.array_equal(costs, np.where(fresh, [[0, -3], [0, 0], [-2, 0]], np.inf))


def test_queries_away_from_dense_cluster_are_searched_only_once():
    shard = make_shard(points_with_a_clump())
    index = graph_search._index_shard(shard, GraphIndexConfig())
    with patch.object(
        graph_search, "_beam_search", wraps=graph_search._beam_search
    ) as search_spy:
        graph_search._search_shard(index, shard, k=5, beam=16)
    search_count = sum(len(call.args[2]) for call in search_spy.call_args_list)
    assert len(shard) < search_count < 1.5 * len(shard)


@pytest.mark.parametrize("points", [points_with_a_clump, signs_with_a_clump])
def test_skipping_second_search_does_not_change_results(points):
    shard = make_shard(points())
    index = graph_search._index_shard(shard, GraphIndexConfig())
    assert index["in_clump"].to_numpy().any()
    with patch.object(graph_search, "_splits_a_tie", return_value=True):
        two_pass_hits = graph_search._search_shard(index, shard, k=10, beam=12)
    assert graph_search._search_shard(index, shard, k=10, beam=12).equals(two_pass_hits)


@pytest.mark.parametrize(
    "shape",
    [GraphIndexConfig(), GraphIndexConfig(3), GraphIndexConfig(8, relaxation=2)],
)
def test_pruning_selects_strict_edges_before_relaxed_edges(shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nodes = np.arange(300)
    candidates = (nodes[:, None] + np.arange(1, 31)) % 300
    candidates[rng.random(candidates.shape) < 0.2] = -1
    candidates[7] = -1
    edges = graph_search._robust_prune(points, nodes, candidates, shape)
    assert edges.tolist() == [
        reference_prune(points, node, candidates[node], shape) for node in nodes
    ]


def test_pruning_does_not_materialize_distances_for_whole_batch():
    points = graph_search._project_to_sphere(
        np.random.default_rng(0).normal(size=(256, 8))
    )
    nodes = np.arange(256)
    candidates = (nodes[:, None] + np.arange(1, 129)) % 256
    peak_bytes = measure_peak_memory(
        graph_search._robust_prune, points, nodes, candidates, GraphIndexConfig()
    )
    assert peak_bytes < 256 * 128 * 128 * points.itemsize


def test_scores_are_summed_in_dimension_order():
    points = points_with_a_clump()[:100]
    shard = make_shard(points)
    index = graph_search._index_shard(shard, GraphIndexConfig())
    hits = graph_search._search_shard(index, shard, k=5, beam=128).to_pydict()
    products = points[hits["query_id"]] * points[hits["vec_id"]]
    assert len(products) == 5 * len(points)
    assert hits["score"] == products.cumsum(axis=1)[:, -1].tolist()


def test_search_does_not_copy_a_vector_per_candidate():
    points = np.random.default_rng(0).normal(size=(256, 128))
    shard = make_shard(points)
    index = graph_search._index_shard(shard, GraphIndexConfig())
    assert (
        measure_peak_memory(graph_search._search_shard, index, shard, 5, 128)
        < 128 * points.nbytes
    )
