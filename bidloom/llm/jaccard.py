"""Exact Jaccard similarity join of word n-gram sets using vertical partitioning.

The n-gram fingerprint space is split into equal ranges, called fragments. Each set has one segment
per fragment, so the overlap of two sets is the sum of their segment overlaps, which are computed
independently (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data
Analytics", 2017). Three filters select the candidate pairs, with no false negatives:

1. A text is pruned if its leading fragments alone contain too many n-grams unique to it to reach
   the threshold. The remaining texts are the candidates.
2. Similar sets share one of their rarest n-grams, so those n-grams serve as blocking keys.
3. Set sizes, positions in frequency order and parity bits give an upper bound on a pair's overlap.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    pack_columns,
    unpack_columns,
    use_small_batches,
)
from bidloom.llm.linking import linked_groups, find_candidate_pairs
from bidloom.llm.scratch import stored, stored_result
from bidloom.llm.words import (
    Words,
    hash_ngrams,
    lengths_to_offsets,
    value_counts_per_text,
    slice_text_batches,
)

_PARITY_WORDS = tuple(f"parity_{i}" for i in range(4))


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Texts match if the Jaccard similarity of their ``n``-word shingles is at least ``threshold``.

    The threshold is rounded to six decimals. The number of ``fragments`` never affects the result.
    """

    n: int = 5
    threshold: float = 0.8
    fragments: int = 10

    def __post_init__(self):
        if self.n < 1 or self.fragments < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "n and fragments must be positive, and the threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that all comparisons use integer arithmetic."""
        return Fraction(round(self.threshold * 10**6), 10**6)

    def reached(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return (
            overlap * self.ratio.denominator
            >= (size_sum - overlap) * self.ratio.numerator
        )


def find_similar_groups(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Assign each row to a connected component of similar texts.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``component_size``. ASCII letters are lowercased. A text with fewer than ``n`` words forms one
    shingle; a null text or one without words has none and matches nothing. Every row is included
    regardless of its id: duplicate rows match each other, and a component whose ids are all null
    has a null id. Texts of any length are compared in full using 64-bit fingerprints. Other columns
    are ignored.
    """
    return _memberships(documents, join).select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


@stored_result
def similar_pairs(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return the matching pairs as ``doc_id_a``, ``doc_id_b``, ``overlap`` and ``similarity``.

    Each distinct text is represented by its first row, and each matching pair of representatives
    is listed once. Other rows with the same text are paired only with their representative. Edge
    cases are handled as in ``find_similar_groups``, which is far cheaper for large groups of
    near-duplicates.
    """
    rows, sets = _rows_and_candidate_sets(documents, join)
    rows = rows.filter("size > 0")
    representatives = stored(
        rows.groupBy("node").agg(F.min("document").alias("first")), "firsts"
    )
    matches = (
        _verify_pairs(
            sets,
            join,
            find_candidate_pairs(
                _postings(sets, join), partial(_is_candidate_pair, join)
            ),
        )
        .join(representatives.toDF("a", "first"), "a")
        .join(representatives.toDF("b", "document"), "b")
        .select("first", "document", "overlap", "sizes")
    )
    duplicates = rows.join(representatives, "node").filter("document != first")
    return matches.union(
        duplicates.selectExpr("first", "document", "size", "2 * size")
    ).select(
        F.least("first", "document")["doc_id"].alias("doc_id_a"),
        F.greatest("first", "document")["doc_id"].alias("doc_id_b"),
        "overlap",
        (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias("similarity"),
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_similar_groups``.

    The row with the smallest id is kept, with nulls ordered last. Rows with the same id and text
    are deduplicated.
    """
    leader_keys = _memberships(documents, join).select(
        *(f"leader.{name}" for name in DOCUMENT_KEY)
    )
    rows = pack_columns(documents, *key_columns()).dropDuplicates(list(DOCUMENT_KEY))
    return unpack_columns(rows.join(leader_keys.distinct(), list(DOCUMENT_KEY)), {})


def _rows_and_candidate_sets(
    documents: DataFrame, join: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``node`` (text hash), and the shingle sets of candidate nodes."""
    texts = documents.select(
        F.struct(*key_columns(), "doc_id").alias("document"),
        F.xxhash64("text").alias("node"),
        "text",
    )
    rows = _screened(texts, join)
    candidates = stored(rows.filter("suspect").select("node").distinct(), "suspects")
    candidates = (
        texts.select("node", "text").dropDuplicates(["node"]).join(candidates, "node")
    )
    return rows.drop("suspect"), stored(
        _segment_shingle_sets(candidates, join, join.fragments), "sets"
    )


@stored_result
def _memberships(documents: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Label each row with its group's representative (``leader``) and size."""
    rows, sets = _rows_and_candidate_sets(documents, join)
    roots = linked_groups(
        _postings(sets, join),
        partial(_is_candidate_pair, join),
        partial(_verify_pairs, sets, join),
    )

    members = rows.filter("size > 0").join(roots, "node", "left")
    members = stored(members.withColumn("root", F.coalesce("root", "node")), "members")
    groups = members.groupBy("root").agg(
        F.min("document").alias("leader"), F.count("*").alias("component_size")
    )
    empty_docs = rows.filter("size = 0").withColumns(
        {"leader": F.col("document"), "component_size": F.lit(1)}
    )
    columns = (
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        "leader",
        "component_size",
    )
    grouped = members.join(stored(groups, "groups"), "root")
    return grouped.select(*columns).union(empty_docs.select(*columns))


def _segment_shingle_sets(
    texts: DataFrame, join: JaccardJoinConfig, n_segments: int
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size`` and first ``n_segments`` ``segments``."""
    use_small_batches(texts)
    passthrough_schema = texts.drop("text").schema

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            row_indices, ngrams = _distinct_ngrams(batch["text"], join.n)
            fragment = (
                (ngrams >> np.uint64(32)).astype(np.int64) * join.fragments
            ) >> 32
            mask = fragment < n_segments
            lengths = np.bincount(
                (row_indices * n_segments + fragment)[mask],
                minlength=len(batch) * n_segments,
            )
            segments = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), ngrams[mask].view(np.int64)
            )
            segments_per_text = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * n_segments, segments
            )
            yield (
                batch.drop_columns("text")
                .append_column(
                    "size", pa.array(np.bincount(row_indices, minlength=len(batch)))
                )
                .append_column("segments", segments_per_text)
            )

    return texts.mapInArrow(
        segment_batches,
        f"{passthrough_schema.toDDL()}, size long, segments array<array<long>>",
    )


def _distinct_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    counts = np.diff(words.offsets)
    padding = np.where(counts > 0, np.maximum(n - counts, 0), 0)
    hashes = np.insert(words.fingerprints(), np.repeat(words.offsets[1:], padding), 0)
    row_indices, ngrams, _ = value_counts_per_text(
        *hash_ngrams(hashes, lengths_to_offsets(counts + padding), n)
    )
    return row_indices, ngrams


def _explode_ngrams(sets: DataFrame) -> DataFrame:
    return sets.select("node", "size", F.explode(F.flatten("segments")).alias("gram"))


@stored_result
def _screened(texts: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size`` and a candidate flag, ``suspect``."""
    # Scanning twice the allowed fraction of unmatched n-grams is enough to prune a typical text.
    n_leading = min(
        max(math.ceil(2 * (1 - join.ratio) * join.fragments), 1), join.fragments
    )
    rows = stored(_segment_shingle_sets(texts, join, n_leading), "leading")
    unshared_counts = (
        _explode_ngrams(rows)
        .groupBy("gram")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter("node = last")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("size") - F.zeroifnull("private")
    is_candidate = (F.col("size") > 0) & join.reached(
        max_overlap, F.col("size") + max_overlap
    )
    rows_with_counts = rows.join(stored(unshared_counts, "private"), "node", "left")
    return rows_with_counts.withColumn("suspect", is_candidate).drop(
        "segments", "private"
    )


@stored_result
def _postings(sets: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Index each set by every n-gram that could be the rarest one it shares with a match."""
    shared_ngrams = (
        _explode_ngrams(sets)
        .groupBy("gram")
        .agg(F.count("*").alias("holders"), F.min("size").alias("smallest"))
        .filter("holders > 1")
    )
    bit_mask = F.expr("shiftleft(1L, int(gram >> 16 & 63))")
    word_index = F.pmod(F.shiftright("gram", 22), len(_PARITY_WORDS))
    sorted_sets = (
        _explode_ngrams(sets)
        .join(stored(shared_ngrams, "grams"), "gram")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "gram", "smallest"))).alias(
                "grams"
            ),
            F.count("*").alias("shared"),
            *(
                F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
                for i, name in enumerate(_PARITY_WORDS)
            ),
        )
    )
    # If this is the rarest n-gram that two sets share, only it and later n-grams can overlap.
    max_overlap = F.col("shared") - F.col("place")
    entry = F.struct(
        (F.col("size") - max_overlap).alias("rarer"),
        "node",
        "size",
        (F.col("size") - F.col("shared")).alias("private"),
        *_PARITY_WORDS,
    )
    return (
        sorted_sets.select("*", F.posexplode("grams").alias("place", "at"))
        .filter(
            join.reached(
                max_overlap, F.col("size") + F.greatest(max_overlap, "at.smallest")
            )
        )
        .select(F.col("at.gram").alias("bucket"), entry.alias("entry"))
    )


def _is_candidate_pair(join: JaccardJoinConfig, a: Column, b: Column) -> Column:
    """Check whether two sets can match, assuming their bucket is their rarest shared n-gram."""
    size_sum = a["size"] + b["size"]
    # Each differing parity bit implies an n-gram that is in only one of the two sets.
    hamming_distances = (
        F.bit_count(a[name].bitwiseXOR(b[name])) for name in _PARITY_WORDS
    )
    min_difference = sum(hamming_distances, a["private"] + b["private"])
    max_overlap = F.least(
        a["size"] - a["rarer"],
        b["size"] - b["rarer"],
        F.shiftright(size_sum - min_difference, 1),
    )
    return join.reached(max_overlap, size_sum)


def _verify_pairs(
    sets: DataFrame, join: JaccardJoinConfig, pairs: DataFrame
) -> DataFrame:
    """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""

    def explode_segments(side: str, how: str) -> DataFrame:
        side_sets = sets.withColumnsRenamed({"node": side, "size": f"size_{side}"})
        return (
            side_sets.join(pairs, side, how)
            .select("*", F.posexplode("segments").alias("fragment", f"segment_{side}"))
            .filter(F.size(f"segment_{side}") > 0)
            .drop("segments")
        )

    pairs = stored(pairs, "candidates")
    return (
        explode_segments("a", "inner")
        .join(explode_segments("b", "left_semi"), ["b", "fragment"])
        .groupBy(*pairs.columns, (F.col("size_a") + F.col("size_b")).alias("sizes"))
        .agg(
            F.sum(F.size(F.array_intersect("segment_a", "segment_b"))).alias("overlap")
        )
        .filter(join.reached(F.col("overlap"), F.col("sizes")))
    )
