"""Exact top-k inner product search using the threshold algorithm.

Each shard sorts its vectors once per dimension. A query scans each list in the direction given by
the sign of its component and scores every vector it encounters. The last values read give an upper
bound on the score of any unseen vector, so the search stops once that bound falls below the k-th
best score (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.llm.vectors import finite_vectors, to_matrix, search_shards, assign_shards

_INT64_INFO = np.iinfo(np.int64)


def exact_top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 1024,
    shard_size: int = 8192,
) -> DataFrame:
    """Return the ``k`` highest-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Both inputs are embedding tables, filtered by ``finite_vectors``. Each component x is quantised
    to floor(``scale`` * x), and the score is the integer inner product; values are clamped to the
    int64 range. Ties go to the smaller id. A query never matches its own id or a vector of another
    dimensionality, and matches all remaining vectors if there are fewer than ``k``. Empty input
    produces no rows, and extra columns are ignored.
    """

    def quantise(df: DataFrame) -> DataFrame:
        quantised = F.transform(
            "vector", lambda value: F.floor(value.cast("double") * scale)
        )
        return finite_vectors(df).withColumn("vector", quantised)

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        index = SortedLists(
            shard["vec_id"].to_numpy(), to_matrix(shard["vector"], np.int64)
        )
        query_ids = query_block["vec_id"].to_numpy()
        queries_with_ids = zip(
            to_matrix(query_block["vector"], np.int64), query_ids, strict=True
        )
        ids, scores, _ = zip(
            *(index.top(query, k, query_id) for query, query_id in queries_with_ids),
            strict=True
        )
        columns = [
            query_ids.repeat(list(map(len, ids))),
            *map(np.concatenate, (ids, scores)),
        ]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    shards = assign_shards(quantise(embeddings), shard_size)
    return search_shards(shards, quantise(queries), search, k, "int64")


class SortedLists:
    """Index of one shard's integer vectors, with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        ascending = vectors.T.argsort(axis=1).astype(np.int32)
        self._lists = np.stack([ascending, ascending[:, ::-1]])
        self._extents = np.abs(vectors.astype(np.float64)).max(axis=0)

    def top(
        self, query: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores and the number of vectors scanned."""
        # All vectors tie for a zero query, so scan a single list in full.
        dimensions = np.flatnonzero(query) if query.any() else np.zeros(1, int)
        descending = (query[dimensions] > 0).astype(int)
        if self._extents @ np.abs(query.astype(np.float64)) > _INT64_INFO.max / 2:
            query = query.astype(object)

        seen = self._ids == excluded_id
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        depth = 0
        while not seen.all():
            batch_indices = self._lists[descending, dimensions, depth : 2 * depth + k]
            depth += batch_indices.shape[1]
            in_batch = np.zeros(len(seen), bool)
            in_batch[batch_indices] = True
            new_indices = np.flatnonzero(in_batch & ~seen)
            seen |= in_batch

            ids = np.append(ids, self._ids[new_indices])
            scores = np.append(
                scores, _inner_products(self._vectors[new_indices], query)
            )
            if len(scores) > k:
                is_candidate = scores >= np.partition(scores, -k)[-k]
                ids = ids[is_candidate]
                scores = scores[is_candidate]
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]

            frontier = self._vectors[batch_indices[:, -1], dimensions]
            # Compare strictly: an unseen vector that ties the k-th score could have a smaller id.
            if (
                len(ids) == k
                and _inner_products(frontier[None], query[dimensions])[0] < scores[-1]
            ):
                break
        return ids, scores, int(seen.sum())


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products. Object-dtype queries are clamped to int64 instead of overflowing."""
    if query.dtype == object:
        return (vectors @ query).clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    return vectors @ query
