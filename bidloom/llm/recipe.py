"""Corpus table schemas, loaders and settings shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm.bpe import Vocabulary
from bidloom.llm.documents import in_fold
from bidloom.tables import get_table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# Assigned to sources round-robin. Their mean weights are 3, 1 and 2: the first decays, the second
# ramps up, and the third peaks halfway through training.
SOURCE_SCHEDULES = ((4.0, 2.0), (0.25, 1.75), (1.5, 2.5, 1.5))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``CORPUS_SCHEMAS`` from the data directory."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def held_out_for_quality() -> Column:
    """Check whether a document is in the quality classifier's test fold (one of three)."""
    return in_fold(F.col("doc_id"), fold=1, folds=3)


def standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.read(Path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
