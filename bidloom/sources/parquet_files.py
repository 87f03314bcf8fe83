"""Read and write plain Parquet files, with support for files from legacy writers."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidloom.functions.parsing import decode_utf8
from bidloom.operators.relational import union_by_name
from bidloom.session import session_settings
from bidloom.sources.inbox import BATCH_BYTES, build_stream_reader


def read_parquet(spark: SparkSession, path: str, *extra_paths: str) -> DataFrame:
    """Read Parquet files into one DataFrame, merging schemas and decoding binary columns as UTF-8.

    Columns are matched by name and are null for files that lack them.
    """
    return union_by_name(
        _read_as_text(spark, input_path) for input_path in (path, *extra_paths)
    )


def _read_as_text(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.option("mergeSchema", True)
    try:
        return _decode_utf8_columns(reader.parquet(path), "binary")
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    # A column may be binary in some files and string in others. This is only a fallback because
    # every string column must then be validated, which prevents predicate pushdown on it.
    with session_settings(spark, {"spark.sql.parquet.binaryAsString": "true"}):
        return _decode_utf8_columns(reader.parquet(path), "binary", "string")


def _decode_utf8_columns(df: DataFrame, *dtypes: str) -> DataFrame:
    column_names = (name for name, dtype in df.dtypes if dtype in dtypes)
    return df.withColumns({name: decode_utf8(df[f"`{name}`"]) for name in column_names})


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a directory."""
    return build_stream_reader(spark, schema, batch_bytes).parquet(folder)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new, unpartitioned Parquet directory and read it back.

    If the path already exists, the write fails and leaves it unchanged.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
