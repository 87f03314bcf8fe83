"""Column expressions for documents, and helpers to pass input columns through an operator."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key used to identify and sort documents.
DOCUMENT_KEY = ("id", "variant")

_MAX_ID = 2**63 - 1
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(documents: DataFrame) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    The default batch size is much larger, and several copies of each batch are held off-heap.
    Spark reads the setting at execution time, so it is left set on the session.
    """
    conf = documents.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "4m")


def once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, so the optimiser cannot inline it into a filter or lambda."""
    return F.explode(F.array(expr))


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def in_fold(doc_id: Column, fold: int, folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``folds`` equals ``fold``; false for null."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % folds).eqNullSafe(fold)


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. Null ids sort last, and a hash of the text breaks ties."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64("text").alias("variant"),
    ]


def pack_columns(documents: DataFrame, *working_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``working_cols``."""
    return documents.select(F.struct("*").alias("row"), *working_cols)


def unpack_columns(df: DataFrame, output_cols: Mapping[str, Column]) -> DataFrame:
    """Undo ``pack_columns`` and add ``output_cols``, replacing any columns of the same name."""
    columns = {
        name.lower() if name.lower() in output_cols else name: F.col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(column.alias(name) for name, column in {**columns, **output_cols}.items())
    )
