"""Substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own dictionary. It is partitioned into reference blocks, each block is
indexed, and text is parsed greedily into factors: copies of earlier text in the block. Factors at
least one window of words long are the duplicate spans.

Parsing all text against all blocks would be quadratic and would rarely find a match. Instead, each
window is assigned an anchor (its minimizer: the shorter n-gram with the smallest hash), and each
repeated anchor is assigned to the block where it first occurs. A passage is parsed against the
block of its anchors and then added to it. Identical windows have identical anchors, so no other
block could have produced a long factor.

To limit skew, passages with a very frequent anchor are salted across several lanes. Windows with
no earlier match in their lane are then compared across lanes by digest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from bidloom.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    pack_columns,
    unpack_columns,
    use_small_batches,
)
from bidloom.llm.scratch import stored, stored_result
from bidloom.llm.words import (
    Words,
    ngram_positions,
    hash_ngrams,
    offsets_to_row_indices,
    run_starts,
    slice_text_batches,
)

_ANCHOR_WORDS = 8
# Documents are assigned to blocks in chunks of this many words, to spread out long documents.
_CHUNK_WORDS = 512
_BLOCK_WORDS = 250_000
# A longer match continues as the next factor.
_MAX_EXTENSION = 4096

_POSITION_FIELDS = {"id": pa.int64(), "variant": pa.int64(), "start": pa.int32()}
_ANCHOR_SCHEMA = pa.schema(
    _POSITION_FIELDS | {"windows": pa.int32(), "anchor": pa.int64(), "uses": pa.int8()}
)
_PASSAGE_SCHEMA = pa.schema(
    _POSITION_FIELDS | {"block": pa.int64(), "laned": pa.bool_(), "text": pa.binary()}
)
_MATCH_SCHEMA = pa.schema(_POSITION_FIELDS | {"end": pa.int32(), "digest": pa.binary()})
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, lane_size: int = 512
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same text. Returns
    every row with its ``text`` rewritten, ``n_words`` (before removal), ``n_removed`` and the
    removed ``spans`` (zero-based word indices, end exclusive). Existing columns with those names
    are replaced; others pass through. Whitespace following a removed word is also removed. Null
    texts and texts shorter than a window are unchanged; long texts are not truncated. Null ids
    sort last. Rows with the same id and text are one document and get the same result; different
    texts with the same id are separate documents.

    ``lane_size`` is the approximate limit on occurrences of one anchor per task. It does not
    affect the result.
    """
    if window < 1 or lane_size < 1:
        raise ValueError("window and lane_size must be positive")
    use_small_batches(documents)
    spans = _duplicate_spans(
        documents.select(*key_columns(), "text"), window, lane_size
    )
    rows = pack_columns(documents, *key_columns()).join(
        spans, list(DOCUMENT_KEY), "left"
    )
    rows = rows.select(
        F.col("row").withField("text", F.lit("")).alias("row"), "row.text", "spans"
    )
    schema = StructType([rows.schema["row"], *from_arrow_schema(_RESULT_SCHEMA)])
    result_columns = {name: F.col(name) for name in _RESULT_SCHEMA.names}
    return unpack_columns(
        rows.mapInArrow(_remove_spans, schema),
        {**result_columns, "text": F.col("text").cast("string")},
    )


def factorize(words: Words, window: int) -> Iterator[tuple[int, int, int]]:
    """Parse the passages of a block in order; yield each long factor's start, source and length.

    Each window's first occurrence is looked up in an index, and the match is extended greedily
    word by word. A standard parse could miss a repeated window that straddles the end of a factor,
    so parsing resumes at the first window that crosses this boundary.
    """
    codes = words.values.dictionary_encode().indices.to_numpy()
    positions, offsets = ngram_positions(words.offsets, window)
    hashes, _ = hash_ngrams(codes.astype(np.uint64), words.offsets, window)
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    earliest = first_indices[inverse]
    max_lengths = np.minimum(
        words.offsets[1:][offsets_to_row_indices(offsets)] - positions,
        window + _MAX_EXTENSION,
    )

    repeated = np.flatnonzero(earliest < np.arange(len(positions)))
    starts = positions[repeated]
    sources = positions[earliest[repeated]]
    limits = np.minimum(max_lengths[repeated], max_lengths[earliest[repeated]])
    cursor = 0
    while cursor < len(starts):
        start = int(starts[cursor])
        source = int(sources[cursor])
        limit = int(limits[cursor])
        mismatches = codes[start : start + limit] != codes[source : source + limit]
        length = int(mismatches.argmax()) if mismatches.any() else limit
        if length >= window:
            yield start, source, length
        cursor = starts.searchsorted(start + max(length - window + 1, 1))


@stored_result
def _duplicate_spans(texts: DataFrame, window: int, lane_size: int) -> DataFrame:
    """Return the sorted duplicate spans of each document that has any. Spans may overlap."""
    routes = _routes(texts, window, lane_size)
    total_words = routes.agg(F.sum("words")).first()[0] or 1
    extract_passages = partial(
        _extract_passages, window=window, blocks=math.ceil(total_words / _BLOCK_WORDS)
    )
    matches = (
        texts.dropDuplicates(list(DOCUMENT_KEY))
        .join(routes, list(DOCUMENT_KEY))
        .mapInArrow(extract_passages, from_arrow_schema(_PASSAGE_SCHEMA))
        .groupBy("block")
        .applyInArrow(
            lambda block: _parse_block(block, window), from_arrow_schema(_MATCH_SCHEMA)
        )
    )
    matches = stored(matches, "findings")

    position = F.struct(*DOCUMENT_KEY, "start")
    unresolved = matches.where("digest IS NOT NULL")
    first_occurrences = unresolved.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    cross_lane_matches = unresolved.join(
        stored(first_occurrences.where("n > 1"), "firsts"), "digest"
    )
    return (
        matches.where("digest IS NULL")
        .union(
            cross_lane_matches.where(position > F.col("first")).select(*matches.columns)
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


@stored_result
def _routes(texts: DataFrame, window: int, lane_size: int) -> DataFrame:
    """Return each document's window runs with a repeated anchor, and their routing key ``home``."""
    anchors = texts.mapInArrow(
        partial(_find_anchors, window=window), from_arrow_schema(_ANCHOR_SCHEMA)
    )
    anchors = stored(anchors, "anchors")
    chunk_hash = F.xxhash64(*DOCUMENT_KEY, F.floor(F.col("start") / _CHUNK_WORDS))
    # Round up to a power of two so that adjacent anchors in a passage usually share a lane.
    num_lanes = F.pow(2, F.ceil(F.log2(F.ceil(F.col("uses") / lane_size)))).cast("long")
    anchor_routes = (
        anchors.groupBy("anchor")
        .agg(F.min_by(chunk_hash, "id").alias("stretch"), F.sum("uses").alias("uses"))
        .where("uses > 1")
        .select("anchor", "stretch", num_lanes.alias("lanes"))
    )
    routing_key = F.xxhash64("stretch", "lanes", F.pmod(chunk_hash, "lanes")).alias(
        "home"
    )
    run = F.struct("start", "windows", routing_key, (F.col("lanes") > 1).alias("laned"))
    word_count = F.aggregate(
        "runs", F.lit(window).cast("long"), lambda total, r: total + r["windows"]
    )
    return (
        anchors.join(stored(anchor_routes, "homes"), "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
        .withColumn("words", word_count)
    )


def _find_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows sharing an anchor; ``uses`` is 2 if it recurs in the run."""
    anchor_words = min(_ANCHOR_WORDS, window)
    ngrams_per_window = window - anchor_words + 1
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        ngram_hashes, ngram_offsets = hash_ngrams(
            words.fingerprints(), words.offsets, anchor_words
        )
        positions, offsets = ngram_positions(ngram_offsets, ngrams_per_window)
        anchor_positions = _sliding_argmin(ngram_hashes, ngrams_per_window)[positions]
        row_indices, anchors = (
            offsets_to_row_indices(offsets),
            ngram_hashes[anchor_positions],
        )
        run_offsets = run_starts(row_indices, anchors)
        run_lengths = np.diff(run_offsets, append=len(positions))
        columns = [
            *(batch[name].take(row_indices[run_offsets]) for name in DOCUMENT_KEY),
            run_offsets - offsets[row_indices[run_offsets]],
            run_lengths,
            anchors[run_offsets].view(np.int64),
            1
            + (
                anchor_positions[run_offsets]
                != anchor_positions[run_offsets + run_lengths - 1]
            ),
        ]
        yield pa.record_batch(columns, schema=_ANCHOR_SCHEMA)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` values."""
    positions = np.arange(len(values), dtype=np.int32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        right_is_smaller = values[step:] < values[:-step]
        positions = positions[:-step] + right_is_smaller * (
            positions[step:] - positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        covered += step
    return positions


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same routing key into passages and extract their text."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        row_indices = batch["runs"].value_parent_indices().to_numpy()
        starts, run_lengths, routing_keys, is_salted = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["runs"].flatten().flatten()
        )
        skipped_windows = starts - (np.cumsum(run_lengths) - run_lengths)
        first_runs = run_starts(row_indices, routing_keys, skipped_windows)
        first_word = words.offsets[row_indices[first_runs]] + starts[first_runs]
        last_word = first_word + np.add.reduceat(run_lengths, first_runs) + window - 2
        byte_ranges = zip(words.starts[first_word], words.ends[last_word], strict=True)
        columns = [
            *(batch[name].take(row_indices[first_runs]) for name in DOCUMENT_KEY),
            starts[first_runs],
            routing_keys[first_runs] % blocks,
            is_salted[first_runs],
            [words.data[start:end].tobytes() for start, end in byte_ranges],
        ]
        yield pa.record_batch(columns, schema=_PASSAGE_SCHEMA)


def _parse_block(block: pa.Table, window: int) -> pa.Table:
    """Return a block's factor spans, plus salted windows new to their lane, with a ``digest``."""
    block = block.sort_by([(name, "ascending") for name in _POSITION_FIELDS])
    words = Words.of(block["text"].combine_chunks())
    factors = np.array(list(factorize(words, window)), np.int64).reshape(-1, 3)

    row_indices = offsets_to_row_indices(words.offsets)
    is_unresolved = block["laned"].to_numpy()[row_indices]
    for start, _, length in factors.tolist():
        is_unresolved[start : start + length - window + 1] = False
    positions, _ = ngram_positions(words.offsets, window)
    unresolved = positions[is_unresolved[positions]]
    tokens = (
        words.values.to_numpy(zero_copy_only=False).tolist() if len(unresolved) else []
    )
    digests = [
        xxh3_128_digest(b" ".join(tokens[pos : pos + window]))
        for pos in unresolved.tolist()
    ]

    span_positions = np.concatenate([factors[:, 0], unresolved])
    passage_indices = row_indices[span_positions]
    starts = (
        block["start"].to_numpy()[passage_indices]
        + span_positions
        - words.offsets[passage_indices]
    )
    columns = [
        *(block[name].take(passage_indices) for name in DOCUMENT_KEY),
        starts,
        starts + np.concatenate([factors[:, 2], np.full(len(unresolved), window)]),
        [None] * len(factors) + digests,
    ]
    return pa.table(columns, schema=_MATCH_SCHEMA)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and remove their words."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        spans = [
            _merge_spans(row_spans or []) for row_spans in batch["spans"].to_pylist()
        ]
        for row in (row for row, row_spans in enumerate(spans) if row_spans):
            word_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
            boundaries = np.append(
                word_starts - words.text_offsets[row], len(texts[row])
            )
            split_points = [0, *boundaries[np.ravel(spans[row])], len(texts[row])]
            retained_ranges = zip(split_points[::2], split_points[1::2], strict=True)
            texts[row] = b"".join(
                texts[row][start:end] for start, end in retained_ranges
            )
        removed_counts = [
            sum(end - start for start, end in row_spans) for row_spans in spans
        ]
        result = pa.record_batch(
            [texts, np.diff(words.offsets), removed_counts, spans],
            schema=_RESULT_SCHEMA,
        )
        yield result.add_column(0, batch.schema.field("row"), batch["row"])


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged
