"""Read and write headerless CSV files that hold the twelve typed fields by position.

Every non-blank line is a record. Empty, missing and unparseable fields become null, and extra
fields are ignored. Strings are not trimmed or cleaned, so a revenue with ``$`` fails to parse.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.parsing import PARSERS_BY_TYPE, is_blank
from bidloom.schema import BID_SCHEMA, TYPED_FIELDS
from bidloom.sources.inbox import BATCH_BYTES, build_stream_reader

_DIALECT = {"sep": ",", "quote": '"', "escape": "\\", "header": "false"}
# Set lineSep explicitly, or Spark would mistake a quoted carriage return for the line separator.
_MULTI_LINE_OPTIONS = {**_DIALECT, "multiLine": "true", "lineSep": "\n"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Fields are read as strings and then converted by the library's parsers, so CSV follows the same
# parsing rules as every other source format.
_TEXT_SCHEMA = ", ".join(f"{name} string" for name in TYPED_FIELDS)


def read_csv(
    spark: SparkSession, folder: str, *, multi_line: bool = False
) -> DataFrame:
    """Read a directory of CSV files as typed records.

    ``multi_line`` allows line breaks in quoted fields. Records must then end in LF, as written by
    ``publish_csv``, and files can no longer be split across tasks.
    """
    if multi_line:
        return _parse_records(
            spark.read.schema(_TEXT_SCHEMA).options(**_MULTI_LINE_OPTIONS).csv(folder)
        )
    return parse_csv_lines(spark.read.text(folder), "value")


def stream_csv(
    spark: SparkSession,
    folder: str,
    *,
    multi_line: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream typed records from existing and newly arriving CSV files in a directory."""
    if multi_line:
        return _parse_records(
            build_stream_reader(spark, _TEXT_SCHEMA, batch_bytes)
            .options(**_MULTI_LINE_OPTIONS)
            .csv(folder)
        )
    return parse_csv_lines(
        build_stream_reader(spark, "value string", batch_bytes).text(folder), "value"
    )


def parse_csv_lines(lines_df: DataFrame, column: str) -> DataFrame:
    """Parse typed records from a landing table that holds one CSV line per row in ``column``."""
    fields = F.from_csv(column, _TEXT_SCHEMA, _DIALECT)
    return _parse_records(
        lines_df.filter(~is_blank(F.col(column))).select(F.inline(F.array(fields)))
    )


def publish_csv(
    typed_df: DataFrame, folder: str, files: int, *, multi_line: bool = False
) -> None:
    """Append typed records to a directory as at least ``files`` CSV files, given enough rows.

    Spark stages the files and moves them into place on commit, so streaming readers never see a
    partial file. The file count is controlled by ``maxRecordsPerFile``, which avoids a shuffle.
    A line break in a string would split its record, so it is rejected unless ``multi_line`` is
    set, in which case readers must set it too.
    """
    if files < 1:
        raise ValueError(f"files must be at least 1, not {files}")
    combined_text = F.concat_ws(
        "", *(f.name for f in BID_SCHEMA if f.dataType.typeName() == "string")
    )
    has_invalid_newline = F.lit(not multi_line) & (
        combined_text.contains("\n") | combined_text.contains("\r")
    )
    row_count, invalid_count = typed_df.agg(
        F.count("*"), F.count_if(has_invalid_newline)
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} records hold a line break, which needs multi_line"
        )
    rows_per_file = max(1, row_count // files)
    writer = typed_df.select(*TYPED_FIELDS).write.mode("append")
    writer.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(folder)


def _parse_records(text_df: DataFrame) -> DataFrame:
    return text_df.select(*_build_typed_columns())


@cache
def _build_typed_columns() -> list[Column]:
    return [
        PARSERS_BY_TYPE[field.dataType.simpleString()](F.col(field.name)).alias(
            field.name
        )
        for field in BID_SCHEMA
    ]
