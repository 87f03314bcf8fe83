"""A document quality classifier using boosted trees over full-text statistics."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.llm.boosting import BoostingConfig, Forest, grow_forest
from bidloom.llm.documents import pack_columns, unpack_columns, use_small_batches
from bidloom.llm.words import (
    Words,
    compute_fingerprints,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_row_indices,
    value_counts_per_text,
    slice_text_batches,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_feeds": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_|~",
    "beyond_ascii": bytes(range(128, 256)),
}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a classifier on the binary ``quality`` column of ``labels``, joined on ``doc_id``.

    Features come from the text only. The model is fitted on at most ``max_examples`` labelled
    documents, sampled by a hash of their ids; only their features leave the executors. Null,
    out-of-range and unmatched labels are ignored, multiple labels for one id are averaged, and
    duplicate rows count once. Without training examples, every score is 0.5.
    """
    use_small_batches(documents)
    sample_order = (F.xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_examples)
    )

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .distinct()
        .orderBy(*sample_order, "features")
        .limit(max_examples)
        .toArrow()
    )
    features = np.array(list(examples["features"].to_numpy()))
    return grow_forest(features, examples["label"].to_numpy(), boosting)


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if score >= 0.5.

    Existing columns with those names are replaced, and others pass through. Each row is scored
    independently on its full text; a null text is treated as empty.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    use_small_batches(documents)
    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it again.
    scored = documents.withColumn("score", predict_proba.asNondeterministic()("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    scored = score_quality(pack_columns(documents, F.col("text")), model)
    return unpack_columns(scored.filter(F.col("score") >= min_score), {})


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute lengths, byte class ratios and repetition metrics for each text."""
    words = Words.of(texts)
    n_bytes = np.diff(words.text_offsets)
    n_words = np.diff(words.offsets)

    def compute_ratio(
        row_indices: np.ndarray, weights: np.ndarray | None, totals: np.ndarray
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)) / np.maximum(totals, 1)

    def measure_repetition(
        name: str, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        row_indices, _, counts = value_counts_per_text(hashes, offsets)
        totals = np.diff(offsets)
        return {
            f"repeated_{name}": compute_ratio(row_indices, counts - 1, totals),
            f"matching_{name}": compute_ratio(
                row_indices, counts * (counts - 1), totals * (totals - 1)
            ),
        }

    byte_freqs = (
        np.array(
            [
                np.bincount(words.data[a:b], minlength=256)
                for a, b in pairwise(words.text_offsets)
            ]
        )
        / np.maximum(n_bytes, 1)[:, None]
    )
    lines = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), b"\n")
    n_lines = lines.value_lengths().to_numpy()
    hashes = words.fingerprints()
    row_indices = offsets_to_row_indices(words.offsets)
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    return {
        "bytes": n_bytes,
        "words": n_words,
        "lines": n_lines,
        "words_per_line": n_words / n_lines,
        "word_length": compute_ratio(row_indices, lengths, n_words),
        "short_words": compute_ratio(row_indices, lengths <= 3, n_words),
        "long_words": compute_ratio(row_indices, lengths > 20, n_words),
        "capitalised_words": compute_ratio(
            row_indices, (first_bytes >= 0x41) & (first_bytes <= 0x5A), n_words
        ),
        "doubled_words": compute_ratio(row_indices[1:], repeats_previous, n_words),
        "byte_entropy": -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-300))).sum(
            axis=1
        ),
        **{
            name: byte_freqs[:, list(byte_class)].sum(axis=1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        **measure_repetition("words", hashes, words.offsets),
        **measure_repetition("trigrams", *hash_ngrams(hashes, words.offsets, 3)),
        **measure_repetition(
            "lines", compute_fingerprints(lines.flatten()), lengths_to_offsets(n_lines)
        ),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    batches = slice_text_batches([pa.record_batch({"text": texts})])
    return np.hstack(
        [list(text_statistics(batch["text"]).values()) for batch in batches]
    ).T
