"""Deduplication of records that were delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from bidloom.schema import RAW_FIELDS

_SEPARATOR = "\x1f"
_NULL_SENTINEL = "\x00"


def deduplicate_records(
    df: DataFrame,
    keys: Sequence[str] = RAW_FIELDS,
    arrival_cols: Sequence[str] = ("arrived_at", "load_id"),
) -> DataFrame:
    """Deduplicate on ``keys``, returning the earliest ``arrival_cols`` and a ``copies`` count.

    Uses an aggregation rather than a window, so duplicates are combined map-side before the shuffle
    and a heavily duplicated record causes no skew.

    Spark uses eight bytes per column of a shuffled row and pads strings, which doubles the size of
    a record of short values. String and long columns are therefore packed into one delimited
    grouping key. This blocks predicate pushdown, so filter ``df`` rather than the result.
    """
    dtypes = dict(zip(keys, (f.dataType for f in df.select(*keys).schema), strict=True))
    str_cols = [name for name in keys if dtypes[name] == StringType()]
    packed_cols = [name for name in keys if dtypes[name] in (StringType(), LongType())]
    other_cols = [name for name in keys if name not in packed_cols]
    deduped_df = (
        df.withColumn(
            "_unjoined", F.when(_is_unsafe_to_concat(str_cols), F.struct(*packed_cols))
        )
        .withColumn(
            "_line", F.when(F.col("_unjoined").isNull(), _concat_fields(packed_cols))
        )
        .groupBy("_line", "_unjoined", *other_cols)
        .agg(
            F.min(F.struct(*arrival_cols)).alias("_first"), F.count("*").alias("copies")
        )
    )
    restored_df = _restore_fields(deduped_df, df.select(*packed_cols).schema)
    return restored_df.select(*keys, "_first.*", "copies")


def _concat_fields(fields: Sequence[str]) -> Column:
    parts = (
        F.coalesce(F.col(name).cast("string"), F.lit(_NULL_SENTINEL)) for name in fields
    )
    return F.concat_ws(_SEPARATOR, *parts)


def _is_unsafe_to_concat(str_cols: Sequence[str]) -> Column:
    """Check whether the values would fail to round-trip byte for byte through concat and split."""
    text = F.concat_ws(" ", *str_cols)
    return (
        text.contains(_SEPARATOR)
        | text.contains(_NULL_SENTINEL)
        | ~F.is_valid_utf8(text)
    )


def _restore_fields(df: DataFrame, packed_schema: StructType) -> DataFrame:
    """Restore the packed fields from ``_line``, or from ``_unjoined`` where ``_line`` is null."""
    restored = {}
    for index, field in enumerate(packed_schema):
        fallback = F.col("_unjoined")
        part = F.col("_parts")[index]
        value = F.when(part != _NULL_SENTINEL, part.cast(field.dataType))
        restored[field.name] = F.when(fallback.isNull(), value).otherwise(
            fallback[field.name]
        )
    return df.withColumn("_parts", F.split("_line", _SEPARATOR)).withColumns(restored)
