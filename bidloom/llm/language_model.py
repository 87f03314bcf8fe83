"""Score documents with a hidden Markov language model trained on the corpus itself.

Hidden states emit symbols. Each frequent token has a dedicated symbol. Every other token is hashed
by shape into a bucket symbol, and gets a share of that symbol's probability proportional to its
count plus one. This keeps the model size fixed while the vocabulary table grows with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.hmm import SYMBOL_DTYPE, train_hmm
from bidloom.llm.scratch import stored, stored_result
from bidloom.llm.words import (
    Words,
    to_binary_array,
    to_byte_buffer,
    compute_fingerprints,
    slice_text_batches,
)

_SHAPE_BUCKETS = 2048
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and number of training iterations.

    The ``own_symbols`` most frequent tokens get dedicated symbols. Counts for the
    ``shipped_counts`` most frequent tokens are sent to every task, and the rest are looked up with
    a join. That limit keeps hot keys out of the join and never changes the result.
    """

    states: int = 16
    iterations: int = 5
    own_symbols: int = 4096
    shipped_counts: int = 2**18

    def __post_init__(self):
        max_symbols = min(self.shipped_counts, 2**16 - _SHAPE_BUCKETS)
        if self.states < 1 or not 1 <= self.own_symbols <= max_symbols:
            raise ValueError(
                f"states must be positive, and own_symbols from 1 to {max_symbols}"
            )


@stored_result
def score_language(
    documents: DataFrame,
    held_out: Column,
    shape: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Each text is tokenized into ASCII-lowercased words followed by an end token. A null or empty
    text has only the end token. Rows are scored independently, even if their ids are null or
    duplicated. With no training rows, the model is uniform. Extra input columns are ignored.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``train_tokens`` (total tokens in the training corpus) for each row, plus two log10
    probabilities of the whole text: ``base_score`` under a unigram model with add-one smoothing,
    and ``score`` under the HMM.
    """
    texts = documents.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    vocabulary = stored(_build_vocabulary(texts.filter("NOT held_out")), "vocabulary")
    frequent = _most_frequent_tokens(vocabulary, shape.shipped_counts)
    weights, train_tokens, vocab_size = _symbol_weights(
        vocabulary, frequent[: shape.own_symbols]
    )

    encode = partial(
        _encode, frequent=frequent.drop_columns("shape"), own=shape.own_symbols
    )
    schema = "symbols binary, n_tokens long, n_known long, log_counts double, rare array<binary>"
    encoded = texts.mapInArrow(encode, f"{texts.drop('text').schema.toDDL()}, {schema}")
    encoded = stored(
        encoded.withColumn("row", F.monotonically_increasing_id()), "encoded"
    )
    model = train_hmm(
        encoded.filter("NOT held_out"),
        weights / weights.sum(),
        shape.states,
        shape.iterations,
    )
    # Multiplying these emissions by a token's count plus one gives its emission probability.
    scaled_model = replace(model, emissions=model.emissions / weights[:, None])

    @F.arrow_udf("double")
    def log_likelihood_udf(sequences: pa.Array) -> pa.Array:
        return pa.array(scaled_model.log10_likelihoods(sequences))

    rare_token_stats = (
        encoded.select("row", F.explode("rare").alias("token"))
        .join(vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.expr("sum(log10(count + 1))").alias("rare_logs"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
    log_total = math.log10(train_tokens + vocab_size + 1)
    return (
        encoded.withColumn("likelihood", log_likelihood_udf("symbols"))
        .join(rare_token_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("likelihood")).alias("score"),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded tokens and per-text offsets.

    The end token is the empty string, so it cannot collide with a word.
    """
    words = Words.of(pc.ascii_lower(texts))
    data, word_offsets = to_byte_buffer(words.values)
    text_ends = words.offsets[1:]
    tokens = to_binary_array(
        data, np.insert(word_offsets, text_ends, word_offsets[text_ends])
    )
    return tokens.dictionary_encode(), words.offsets + np.arange(len(texts) + 1)


def _hash_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's first two bytes and last byte into a shape bucket."""
    prefixes = pc.binary_slice(tokens, 0, 2)
    suffixes = pc.binary_slice(tokens, -1)
    keys = pc.binary_join_element_wise(prefixes, suffixes, pa.scalar(b"", tokens.type))
    keys = keys.dictionary_encode()
    buckets = (
        compute_fingerprints(keys.dictionary) % np.uint64(_SHAPE_BUCKETS)
    ).astype(np.int32)
    return buckets[keys.indices.to_numpy()]


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return one row per distinct ``token``, with its ``shape`` and ``count``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            tokens, _ = _tokenize(batch["text"])
            vocab = tokens.dictionary
            counts = np.bincount(tokens.indices.to_numpy())
            yield pa.record_batch(
                {
                    "token": vocab.cast(pa.binary()),
                    "shape": _hash_token_shapes(vocab),
                    "count": counts,
                }
            )

    counts = texts.select("text").mapInArrow(
        count_tokens, "token binary, shape int, count long"
    )
    return counts.groupBy("token", "shape").agg(F.sum("count").alias("count"))


def _most_frequent_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the ``limit`` most frequent tokens to the driver.

    A histogram of counts filters out the long tail first, so that not every task contributes
    ``limit`` candidates.
    """
    magnitude = F.floor(F.log2("count"))
    histogram = vocabulary.groupBy(magnitude).agg(F.count("*")).collect()
    cutoffs = (
        low for low, _ in histogram if sum(n for m, n in histogram if m >= low) >= limit
    )
    candidates = vocabulary.filter(magnitude >= max(cutoffs, default=0))
    return candidates.orderBy(F.desc("count"), "token").limit(limit).toArrow()


def _symbol_weights(
    vocabulary: DataFrame, own: pa.Table
) -> tuple[np.ndarray, int, int]:
    """Return the symbol weights, total token count and vocabulary size.

    A symbol's weight is the sum of its tokens' add-one smoothed counts. Shape buckets come first,
    each reserving weight for one unseen token, followed by a symbol for each token in ``own``.
    """
    by_shape = vocabulary.groupBy("shape").agg(F.sum("count"), F.count("*")).toArrow()
    shapes, counts, distinct_counts = (column.to_numpy() for column in by_shape.columns)
    dedicated_weights = own["count"].to_numpy() + 1
    weights = np.ones(_SHAPE_BUCKETS, np.int64)
    weights[shapes] += counts + distinct_counts
    np.subtract.at(weights, own["shape"].to_numpy(), dedicated_weights)
    return (
        np.append(weights, dedicated_weights),
        int(counts.sum()),
        int(distinct_counts.sum()),
    )


def _encode(
    batches: Iterator[pa.RecordBatch], frequent: pa.Table, own: int
) -> Iterator[pa.RecordBatch]:
    """Encode each text as symbols, aggregate its frequent tokens and list its ``rare`` tokens.

    The first ``own`` tokens in ``frequent`` get dedicated symbols; all others use shape buckets.
    """
    top_tokens = frequent["token"].cast(pa.large_binary()).combine_chunks()
    log_counts = np.log10(np.append(frequent["count"].to_numpy(), 0) + 1)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        tokens, offsets = _tokenize(batch["text"])
        vocab = tokens.dictionary
        codes = tokens.indices.to_numpy()
        ranks = pc.index_in(vocab, top_tokens).fill_null(len(top_tokens)).to_numpy()
        has_symbol = ranks < min(own, len(top_tokens))
        symbols = np.where(
            has_symbol, _SHAPE_BUCKETS + ranks, _hash_token_shapes(vocab)
        ).astype(SYMBOL_DTYPE)[codes]
        rare_indices = np.flatnonzero((ranks == len(top_tokens))[codes])
        rare_offsets = rare_indices.searchsorted(offsets)
        rare_tokens = vocab.cast(pa.binary()).take(codes[rare_indices])
        columns = {
            "symbols": to_binary_array(symbols, offsets * SYMBOL_DTYPE.itemsize).cast(
                pa.binary()
            ),
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets - rare_offsets),
            "log_counts": np.add.reduceat(log_counts[ranks][codes], offsets[:-1]),
            "rare": pa.ListArray.from_arrays(rare_offsets, rare_tokens),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "held_out": batch["held_out"], **columns}
        )
