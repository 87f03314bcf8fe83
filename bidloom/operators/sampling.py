"""Deterministic stratified sampling.

Each stratum is logically ordered by a hash of the row content and sampled at random positions in
that order. No full sort is needed: row counts per hash range identify the few ranges that contain
a sampled position, and only the rows in those ranges are shuffled and sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.operators.relational import null_safe_join
from bidloom.storage import scratch_table

# Each counting pass splits a hash range into 2 ** _BITS_PER_COUNT subranges.
_BITS_PER_COUNT = 12


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size: int,
    seed: int = 0,
    sort_rows: int = 100_000,
) -> DataFrame:
    """Sample ``size`` rows per stratum (all rows if fewer), uniformly and without replacement.

    ``weight`` is the number of input rows that a sampled row represents. The sample depends on row
    content and the seed, not on row order or partitioning. Hash ranges are subdivided, at one scan
    per pass, until each has at most about ``sort_rows`` distinct rows; this does not affect which
    rows are sampled.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, not {size}")
    hashed_df = df.withColumn("_hash", F.xxhash64(*df.columns))
    candidates = hashed_df.withColumn("_stretch", F.lit(0))
    draws = _draw_positions(df, strata, size, seed).withColumn("_stretch", F.lit(0))

    total_rows, prefix_bits = df.count(), 0
    while total_rows >> prefix_bits > sort_rows:
        prefix_bits += _BITS_PER_COUNT
        hash_prefix = F.shiftrightunsigned("_hash", 64 - prefix_bits)
        draws = scratch_table(
            _locate_draws(draws, candidates, strata, hash_prefix), "draws"
        )
        candidates = null_safe_join(
            hashed_df.withColumn("_stretch", hash_prefix),
            draws,
            [*strata, "_stretch"],
            "left_semi",
        )

    row_struct = F.struct(F.shiftrightunsigned("_hash", 1).alias("_order"), *df.columns)
    sampled_df = _locate_draws(draws, candidates, strata, row_struct)
    return sampled_df.select("_stretch.*", "weight").drop("_order")


def _draw_positions(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return one row per draw with its stratum, ``_position`` within the stratum and ``weight``."""
    row_count = F.col("_rows")

    def seeded_hash(tag: str, value: Column) -> Column:
        return F.xxhash64(F.lit(f"{seed}:{tag}"), *strata, value)

    # In a small stratum every position is a candidate. A large one is oversampled, so that too few
    # distinct positions is far less likely than a hardware fault.
    tries = 4 * size + 64
    candidates = F.transform(
        F.sequence(F.lit(0), F.least(row_count, F.lit(tries)) - 1),
        lambda i: F.when(row_count <= tries, i).otherwise(
            F.pmod(seeded_hash("offer", i), row_count)
        ),
    )
    keyed_positions = F.transform(
        F.array_distinct(candidates),
        lambda position: F.struct(
            seeded_hash("lot", position), position.alias("position")
        ),
    )
    positions = F.slice(F.sort_array(keyed_positions), 1, size)["position"]
    weight = F.greatest(row_count / size, F.lit(1.0))
    counts = df.groupBy(*strata).agg(F.count("*").alias("_rows"))
    return counts.select(
        *strata, F.explode(positions).alias("_position"), weight.alias("weight")
    )


def _locate_draws(
    draws: DataFrame, df: DataFrame, strata: Sequence[str], subrange: Column
) -> DataFrame:
    """Narrow each draw's hash range (``_stretch``) to the ``subrange`` containing its position."""
    window = Window.partitionBy(*strata, "_stretch").rowsBetween(
        Window.unboundedPreceding, 0
    )
    start_offset = F.sum("_rows").over(window.orderBy("_part")) - F.col("_rows")
    subranges_df = (
        df.groupBy(*strata, "_stretch", subrange.alias("_part"))
        .agg(F.count("*").alias("_rows"))
        .withColumn("_position", start_offset)
        .select(
            *strata,
            "_stretch",
            "_position",
            F.struct("_position", "_part").alias("_home"),
        )
    )
    # Each draw sorts after the start of its own subrange, so a forward fill finds that subrange.
    is_draw = F.col("weight").isNotNull()
    matched_subrange = F.last("_home", ignorenulls=True).over(
        window.orderBy("_position", is_draw)
    )
    return (
        subranges_df.unionByName(draws, allowMissingColumns=True)
        .withColumn("_home", matched_subrange)
        .filter(is_draw)
        .select(
            *strata,
            F.col("_home._part").alias("_stretch"),
            (F.col("_position") - F.col("_home._position")).alias("_position"),
            "weight",
        )
    )
