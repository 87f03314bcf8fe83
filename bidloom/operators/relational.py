"""Filter, join and union helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_equal(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep rows where each column in ``filters`` equals the given value. Nulls never match."""
    for name, value in filters.items():
        df = df.filter(F.col(name) == F.lit(value))
    return df


def where_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on newly parsed columns without predicate pushdown. Use when most rows match.

    Spark pushes a plain filter below the projection by inlining the parse expressions, so each
    string is parsed up to three times. A filter on a generator's output is not pushed down.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Output key columns come from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def query_view(df: DataFrame, view_name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view_name`` and run ``sql``."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql)
