"""Test approximate and exact vector search against brute-force scoring of every pair."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidloom.llm import vectors
from bidloom.llm.graph_search import (
    GraphIndexConfig,
    build_graph_index,
    search_graph_index,
)
from bidloom.llm.threshold_search import SortedLists, exact_top_k
from tests.llm import brute_force
from tests.llm.samples import embeddings, add_clashing_columns
from tests.support import assert_rows, collect_rows

VALID_VECTORS = {
    0: [1.0, 0.5],
    1: [1.0, 0.5],
    2: [1.0, 0.5],
    3: [-2.0, 0.25],
    4: [8.0, 8.0],
    5: [1.0],
}
INVALID_VECTORS = [
    *(
        (10, None),
        (11, []),
        (12, [1.0, None]),
        (13, [math.nan, 1.0]),
        (14, [-math.inf, 1.0]),
    ),
    (None, [9.0, 9.0]),
]
DUPLICATE_ID_VECTORS = [(3, [-2.0, 0.25]), (4, [9.0, 0.0])]


@pytest.mark.parametrize("spread", [0.3, 1.0])
def test_graph_search_has_high_recall_despite_clusters_and_skewed_norms(spark, spread):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 32)) * rng.lognormal(0, spread, (6000, 1))
    points[:1000] = points[0]
    points[1000:2000] = points[1000] + rng.normal(0, 0.02, (1000, 32))
    points = rng.permutation(points).astype(np.float32).astype(float)
    embeddings_df = embeddings(spark, enumerate(points.tolist()))
    index_df = build_graph_index(embeddings_df, GraphIndexConfig(shard_size=3000))
    assert sorted(index_df.select(F.explode("vec_ids")).toPandas()["col"]) == list(
        range(6000)
    )

    actual = collect_rows(
        search_graph_index(index_df, embeddings_df.where("vec_id % 100 = 0"), k=20)
    )
    expected = brute_force.find_top_k_matches(
        dict(enumerate(points.tolist())), range(0, 6000, 100), 20
    )
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    assert all(
        score == pytest.approx(points[a] @ points[b], 1e-12)
        for a, _, b, score in actual
    )


def test_relaxed_pruning_keeps_more_edges_than_strict_pruning(spark):
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(0).normal(size=(400, 3)).tolist())
    )

    def compute_mean_degree(relaxation: float) -> float:
        index_df = build_graph_index(
            embeddings_df, GraphIndexConfig(relaxation=relaxation)
        )
        return index_df.agg(F.avg(F.size(F.array_remove("neighbours", -1)))).first()[0]

    assert (
        2
        < compute_mean_degree(1.0)
        < compute_mean_degree(1.5)
        < GraphIndexConfig().degree
    )


def test_graph_search_handles_edge_case_rows(spark):
    rows = [
        *VALID_VECTORS.items(),
        *INVALID_VECTORS,
        *DUPLICATE_ID_VECTORS,
        (15, [0.0, -0.0]),
    ]
    embeddings_df = add_clashing_columns(embeddings(spark, rows))
    index_df = build_graph_index(embeddings_df, GraphIndexConfig(shard_size=3))
    for k in (2, 20):
        expected = brute_force.find_top_k_matches(VALID_VECTORS, VALID_VECTORS, k)
        assert_rows(search_graph_index(index_df, embeddings_df, k), expected)


def test_graph_search_handles_edge_case_rows_with_dense_cluster_and_empty_input(spark):
    dense_cluster = {100 + i: [4.0, 4 + i / 256] for i in range(8)}
    embeddings_df = embeddings(
        spark,
        [
            *dense_cluster.items(),
            *VALID_VECTORS.items(),
            *INVALID_VECTORS,
            *DUPLICATE_ID_VECTORS,
        ],
    )
    index_df = build_graph_index(embeddings_df, GraphIndexConfig(degree=3))
    assert index_df.where("in_clump").count() > 0
    valid_points = {**dense_cluster, **VALID_VECTORS}
    assert_rows(
        search_graph_index(index_df, embeddings_df, 3),
        brute_force.find_top_k_matches(valid_points, valid_points, 3),
    )
    assert_rows(search_graph_index(index_df, embeddings(spark, INVALID_VECTORS), 3), [])
    assert_rows(
        search_graph_index(build_graph_index(embeddings(spark, [])), embeddings_df, 3),
        [],
    )


@settings(max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=80),
    st.integers(1, 5),
)
def test_sorted_lists_return_exact_top_k_and_break_ties_by_smaller_id(points, k):
    ids = np.arange(len(points))[::-1]
    actual_ids, scores, _ = SortedLists(ids, np.array(points)).top(
        np.array(points[-1]), k, 0
    )
    expected = brute_force.find_top_k_matches(
        dict(zip(ids.tolist(), points, strict=True)), [0], k
    )
    assert list(zip(actual_ids, scores, strict=True)) == [row[2:] for row in expected]


def test_threshold_search_terminates_early_in_low_dimensions():
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    _, scores, read_count = SortedLists(np.arange(20_000), points).top(
        np.array([5, -4, 3]), 10, -1
    )
    assert list(scores) == sorted(points @ [5, -4, 3], reverse=True)[:10]
    assert read_count < 20_000 / 3


def test_overflowing_scores_are_clamped_to_int64_range():
    points = np.array([[2**40, -(2**40)], [2**40, 2**40], [-(2**40), 0], [3, 0]])
    _, scores, _ = SortedLists(np.arange(4), points).top(
        np.array([2**40, 2**40]), 4, -1
    )
    assert list(scores) == [2**63 - 1, 3 * 2**40, 0, -(2**63)]


def test_exact_search_handles_edge_case_rows_across_shards_and_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "_QUERY_BLOCK", 100)
    random_points = (
        np.random.default_rng(0).normal(0, 0.01, (300, 2)).astype(np.float32).tolist()
    )
    valid_points = {
        **VALID_VECTORS,
        15: [0.0, 0.0],
        **dict(enumerate(random_points, 100)),
    }
    embeddings_df = add_clashing_columns(
        embeddings(
            spark, [*valid_points.items(), *INVALID_VECTORS, *DUPLICATE_ID_VECTORS]
        )
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_points.items()
    }
    result_df = exact_top_k(embeddings_df, embeddings_df, k=10, shard_size=70)
    assert_rows(result_df, brute_force.find_top_k_matches(quantized, quantized, 10))
