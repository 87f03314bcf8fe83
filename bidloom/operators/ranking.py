"""Sorting and top-k. Strings sort in code point order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.operators.skew import lane

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def ascending(*columns: str) -> list[Column]:
    """Return an ascending sort order with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def descending_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Return a sort order of ``measure`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [F.desc_nulls_last(measure), *ascending(*tiebreakers)]


def top_n(
    df: DataFrame, order: Sequence[Column], limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(row_number.alias(rank_col), "*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    A large group is never shuffled to one task in full. Up to its window group limit threshold,
    Spark applies the limit before the shuffle; above it, the limit is first applied per salt bucket.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(df, *keys, lane(*df.columns))
    return rank_and_limit(df, *keys)
