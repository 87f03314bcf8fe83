"""Skew-resistant alternatives to window functions whose partitions are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.operators.relational import null_safe_join
from bidloom.storage import checkpoint

SALT_BUCKETS = 1024


def lane(*columns: Column | str, lanes: int = SALT_BUCKETS) -> Column:
    """Hash ``columns`` into one of ``lanes`` salt buckets. Deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), lanes)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, Column], spread_by: str
) -> DataFrame:
    """Add the per-group sum of each expression in ``totals`` to every row.

    Groups are salted by the ``spread_by`` column. Only the bucket subtotals are shuffled to one
    task, and each salt bucket joins to its own copy of the result.
    """
    salted_df = df.withColumn("_lane", lane(spread_by))
    group_window = Window.partitionBy(*keys)
    totals_df = (
        salted_df.groupBy(*keys, "_lane")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .withColumns({name: F.sum(name).over(group_window) for name in totals})
    )
    return null_safe_join(salted_df, totals_df, [*keys, "_lane"]).drop("_lane")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` for each of ``totals``, within each group.

    ``order`` must not have ties within a group. Rows are split into range partitions of similar
    size; each computes a local running sum, offset by the total of the preceding partitions. With
    no ``keys`` the whole DataFrame is one group, but each task still sees only its own partitions.
    """
    # Range bounds are sampled, so checkpoint them before two branches depend on them. Combining the
    # group keys and partition id in one column lets the join and window below share one shuffle.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumn("_part", F.struct(*keys, "_slice"))
    group_window = Window.partitionBy(*keys)
    preceding = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            F.struct(*keys, "_slice").alias("_part"),
            *(
                F.zeroifnull(F.sum(name).over(preceding)).alias(f"running_{name}")
                for name in totals
            ),
            *(
                F.sum(name).over(group_window).alias(f"overall_{name}")
                for name in totals
            ),
        )
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": F.col(f"running_{name}")
        + F.zeroifnull(F.sum(value).over(window))
        for name, value in totals.items()
    }
    return (
        partitioned_df.join(offsets_df, "_part")
        .withColumns(running_cols)
        .drop("_part", "_slice")
    )
