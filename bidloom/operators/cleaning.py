"""Parse raw bid records and conform them to the bid schema. No step drops rows or shuffles."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from bidloom.functions.parsing import (
    parse_currency,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from bidloom.schema import BID_SCHEMA, TYPE_DEFAULTS

_PARSERS = {
    "datetime": parse_timestamp,
    "traderid": parse_integer,
    "requests": parse_integer,
    "bids": parse_integer,
    "timeouts": parse_integer,
    "revenue": parse_currency,
    "avg_time": parse_number,
}


def clean(df: DataFrame) -> DataFrame:
    """Parse the timestamps, amounts and numbers in raw records; unparseable values become null.

    Already typed fields and columns that are not bid fields pass through unchanged.
    """
    str_cols = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {field: _parse_field(field) for field in _PARSERS if field in str_cols}
    )


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Select and cast exactly the twelve ``BID_SCHEMA`` fields from clean records, by name.

    Missing columns get their type's default value. Nulls in existing columns are preserved.
    """
    source_cols = {name.lower(): name for name in df.columns}
    if "avg_time" in source_cols:
        source_cols.setdefault("avgtime", source_cols["avg_time"])

    def cast_field(field: StructField) -> Column:
        if field.name in source_cols:
            value = F.col(source_cols[field.name])
        else:
            value = F.lit(TYPE_DEFAULTS[field.dataType.simpleString()])
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, BID_SCHEMA))


@cache
def _parse_field(field: str) -> Column:
    """Build a parse expression. Cached, as it takes many JVM calls and nearly every job uses it."""
    return _PARSERS[field](F.col(field))
