"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the operators use for intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "id",
        "variant",
        "node",
        "size",
        "root",
        "kept",
        "lines",
        "spans",
        "start",
        "lane",
    ),
    *(
        "score",
        "rank",
        "vector",
        "shard",
        "label",
        "n_removed",
        "n_tokens",
        "Target",
        "a.b",
    ),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def generate_words(seed: int, length: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(words: Sequence[str], seed: int, n_edits: int) -> list[str]:
    """Apply ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        new_word = f"x{rng.randrange(50)}"
        words[i : i + 1] = rng.choice([[new_word], [new_word, words[i]], []])
    return words


def assign_random_ids(
    texts: Iterable[Sequence[str]], seed: int = 0
) -> list[tuple[int, str]]:
    """Join each word sequence with spaces and return (id, text) rows with shuffled ids."""
    texts = [" ".join(words) for words in texts]
    return list(
        zip(
            random.Random(seed).sample(range(len(texts)), len(texts)),
            texts,
            strict=True,
        )
    )
