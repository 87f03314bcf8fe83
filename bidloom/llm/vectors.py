"""Shared vector search utilities: validation, sharding, query batching and result merging."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidloom.llm.scratch import stored
from bidloom.operators.ranking import top_n_per_group, descending_order

_QUERY_BLOCK = 4096


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``dimensions`` for each valid embedding.

    Drops rows with a null id, and vectors that are null, empty or have a null or non-finite
    component. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return (
        embeddings.where(
            F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & is_finite
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def assign_shards(vectors: DataFrame, shard_size: int) -> DataFrame:
    """Hash-partition by id into shards of about ``shard_size``, so duplicates spread evenly."""
    vectors = stored(vectors, "vectors")
    return vectors.withColumn(
        "shard", _hash_partition_id(math.ceil(vectors.count() / shard_size))
    )


def count_shards(shards: DataFrame) -> int:
    """Return the number of shards, at least 1."""
    return (shards.agg(F.max("shard")).first()[0] or 0) + 1


def search_shards(
    shards: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    score_type: str,
) -> DataFrame:
    """Run ``search`` on every (shard, query block) pair and rank each query's top ``k`` hits.

    A task holds one shard and one block of the same dimensionality at a time, and emits at most
    ``k`` hits per query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = stored(queries, "queries")
    num_blocks = max(math.ceil(queries.count() / _QUERY_BLOCK), 1)
    num_shards = count_shards(shards)
    empty_result = pa.schema(
        {"query_id": "int64", "vec_id": "int64", "score": score_type}
    ).empty_table()

    def search_cogroup(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return (
            search(shard, query_block)
            if len(shard) and len(query_block)
            else empty_result
        )

    def replicate_and_group(
        df: DataFrame, replica_column: str, num_replicas: int
    ) -> GroupedData:
        replicated = df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return repartition_and_group(
            replicated, ["shard", "block"], num_shards * num_blocks
        )

    hits = (
        replicate_and_group(shards, "block", num_blocks)
        .cogroup(
            replicate_and_group(
                queries.withColumn("block", _hash_partition_id(num_blocks)),
                "shard",
                num_shards,
            )
        )
        .applyInArrow(search_cogroup, from_arrow_schema(empty_result.schema))
    )
    top_hits = top_n_per_group(
        hits, ["query_id"], descending_order("score", "vec_id"), k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def repartition_and_group(
    df: DataFrame, keys: list[str], num_groups: int
) -> GroupedData:
    """Group by ``keys`` and dimensions, with enough partitions for small but expensive groups."""
    num_partitions = min(
        2 * num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(num_partitions, *keys, "dimensions").groupBy(
        *keys, "dimensions"
    )


def to_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return (
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(dtype)
        .reshape(len(column), -1)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(num_partitions, 1))).cast("int")
