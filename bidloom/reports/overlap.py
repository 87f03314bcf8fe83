"""Pairwise trader overlap between exchanges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.storage import checkpoint

# Side length of the blocks used in each task's matrix multiplication.
_BLOCK_SIZE = 512


def compute_trader_overlap(bids: DataFrame) -> DataFrame:
    """Compute trader counts, shared traders and Jaccard similarity for overlapping exchange pairs.

    A self-join would emit every pair of exchanges for every trader. Instead, traders are grouped by
    their set of exchanges, and co-occurrence counts come from a weighted, blockwise product of the
    set-by-exchange membership matrix and its transpose. The size of each set is bounded by the
    number of exchanges.
    """
    exchange_sets = (
        bids.select("traderid", "exchange")
        .dropna()
        .distinct()
        .groupBy("traderid")
        .agg(F.sort_array(F.collect_list("exchange")).alias("exchanges"))
        .groupBy("exchanges")
        .agg(F.count("*").alias("traders"))
    )
    pair_counts = (
        _count_partial_cooccurrences(exchange_sets)
        .groupBy("exchange_a", "exchange_b")
        .agg(F.sum("traders").alias("shared_traders"))
    )
    pair_counts = checkpoint(pair_counts)
    trader_counts = pair_counts.filter(F.col("exchange_a") == F.col("exchange_b")).drop(
        "exchange_b"
    )
    union_size = F.col("traders_a") + F.col("traders_b") - F.col("shared_traders")
    return (
        pair_counts.filter(F.col("exchange_a") < F.col("exchange_b"))
        .join(trader_counts.toDF("exchange_a", "traders_a"), "exchange_a")
        .join(trader_counts.toDF("exchange_b", "traders_b"), "exchange_b")
        .select("exchange_a", "exchange_b", "traders_a", "traders_b", "shared_traders")
        .withColumn("overlap", F.col("shared_traders") / union_size)
    )


def _count_partial_cooccurrences(exchange_sets: DataFrame) -> DataFrame:
    """Return partial counts of shared traders per exchange pair, including self-pairs."""

    # Nested so that it is pickled by value and executors do not need the library installed.
    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_offset in range(0, batch.num_rows, _BLOCK_SIZE):
                sets, trader_counts = batch.slice(set_offset, _BLOCK_SIZE).columns
                exchanges = sets.flatten().dictionary_encode()
                names = exchanges.dictionary
                membership = np.zeros((len(sets), len(names)))
                set_indices = np.repeat(
                    np.arange(len(sets)), sets.value_lengths().to_numpy()
                )
                membership[set_indices, exchanges.indices.to_numpy()] = 1
                weighted = membership.T * trader_counts.to_numpy()
                for block_start in range(0, len(names), _BLOCK_SIZE):
                    counts = (
                        weighted[block_start : block_start + _BLOCK_SIZE] @ membership
                    )
                    a, b = counts.nonzero()
                    yield pa.record_batch(
                        [
                            names.take(block_start + a),
                            names.take(b),
                            counts[a, b].astype(np.int64),
                        ],
                        names=["exchange_a", "exchange_b", "traders"],
                    )

    return exchange_sets.mapInArrow(
        multiply_blocks, "exchange_a string, exchange_b string, traders long"
    )
