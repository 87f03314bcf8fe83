"""Exact and fuzzy line deduplication using only built-in Spark expressions.

Lines are matched by edit distance. ``segments`` generates candidate pairs with no false negatives,
so the groups are the same as for an all-pairs comparison. Lines that share a frequent substring
would all be candidates for each other, so ``families`` matches those separately.

Callers can also require similar fingerprints: 64-bit SimHashes of each line's distinct words. If
two differ in at most ``d`` bits and are split into ``b`` blocks, then ``b - d`` blocks are equal,
so lines are joined on every combination of that many blocks (Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007). This join shuffles only fingerprints; text is fetched
afterwards for the candidates.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    once,
    pack_columns,
    unpack_columns,
)
from bidloom.llm.families import family_links, family_members, family_candidate_pairs
from bidloom.llm.linking import linked_groups
from bidloom.llm.scratch import stored, stored_result
from bidloom.llm.segments import candidate_pairs
from bidloom.operators.components import connected_nodes
from bidloom.session import session_settings

_WORD_CHARACTERS = r"\p{L}\p{N}\p{M}"

# [a-z]*+ does not change what matches; it avoids a Unicode table lookup for most letters.
_WORD = f"[{_WORD_CHARACTERS}][a-z]*+[{_WORD_CHARACTERS}]*+"

# Masks for the lowest bit of each packed counter: sixteen 4-bit or two 32-bit counters per long.
_NARROW_ONES = 0x1111_1111_1111_1111
_WIDE_ONES = 0x1_0000_0001
# Maximum number of hashes the narrow counters can sum without overflowing into the sign bit.
_CHUNK_SIZE = 7

# Extra join key bits beyond log2(line count), to keep random collisions rare.
_SPARE_KEY_BITS = 3

# Long lines are first compared in pieces of about this many characters.
_PIECE_LENGTH = 1024

# Length and minimum spacing of anchors, the shared substrings at which near-duplicates are split.
_ANCHOR, _ANCHOR_STEP = 14, 32

# Search radii around an anchor's expected position, limited by the distance to the last anchor.
_ANCHOR_REACHES = (0, 4, 16, 64, 256)

# Lines that share a prefix or suffix of this length are likely near-duplicates.
_AFFIX_LENGTH = 24

# Up to this many allowed edits, comparing prefixes is a cheap way to reject a pair.
_QUICK_CHECK_EDITS = 512

# Allowed edits above which the snippet filter is worth running, and the snippet length.
_SNIPPET_EDITS, _SNIPPET = 256, 6

# Each verification batch may shuffle half the total text or this many characters, if greater.
_LEAST_PASS_CHARACTERS = 300_000_000

_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class LineMatchConfig:
    """Two normalized lines match if their edit similarity is at least ``min_similarity``.

    Edit similarity is ``1 - edit_distance / max_length``.

    If ``max_bits`` is set, their fingerprints must also be within that Hamming distance. This is
    cheaper but misses most edited lines: changing one word in 100 flips about 3 bits, one in 40
    about 4.5 and one in 12 about 8, and each additional bit roughly triples the join size.
    """

    max_bits: int | None = None
    min_similarity: float = 0.9

    def __post_init__(self):
        if not 0 <= (self.max_bits or 0) <= 8 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "max_bits must be from 0 to 8, and min_similarity in (0, 1]"
            )

    def close(self, a: Column, b: Column) -> Column:
        """Return whether two fingerprints differ in at most ``max_bits`` bits."""
        return F.bit_count(a.bitwiseXOR(b)) <= self.max_bits

    def allowed_edits(self, length_a: Column, length_b: Column) -> Column:
        """Return the maximum edit distance at which lines of these lengths match."""
        max_edit_ratio = F.lit(1 - self.min_similarity).cast("decimal(10, 9)")
        return F.floor(F.greatest(length_a, length_b) * max_edit_ratio).cast("int")


def remove_similar_lines(
    documents: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep only the first line, by id and position, in each connected component of matching lines.

    Returns every row with its ``text`` rewritten, plus ``n_lines`` (before deduplication) and
    ``n_removed``. Existing columns with those names are replaced; others pass through.

    Text is split on line feeds, and lines are compared in full, regardless of length, as lowercase
    alphanumeric tokens. Lines with no tokens, such as blank lines, are always kept. Null or empty
    text has no lines and is unchanged; text whose lines are all removed becomes empty.

    Null ids sort last. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are separate documents.
    """
    rows = pack_columns(documents, *key_columns()).join(
        _kept_lines(documents, match), list(DOCUMENT_KEY), "left"
    )

    def should_keep(line: Column, line_number: Column) -> Column:
        return F.get("kept", line_number).eqNullSafe(True) | ~line.rlike(
            f"[{_WORD_CHARACTERS}]"
        )

    text = F.col("row.text")
    lines = F.when(text != "", F.split(text, "\n")).otherwise(F.array())
    rows = rows.withColumn("lines", lines).withColumn(
        "left", F.filter("lines", should_keep)
    )
    return unpack_columns(
        rows,
        {
            "text": F.when(text.isNotNull(), F.array_join("left", "\n")),
            "n_lines": F.size("lines").cast("long"),
            "n_removed": (F.size("lines") - F.size("left")).cast("long"),
        },
    )


def normalized_words(line: Column) -> Column:
    """Split a line into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(line), F.lit(_WORD), 0)


def _normalize_line(line: Column) -> Column:
    """Return the ``normalized_words`` joined by spaces, without splitting single-spaced runs."""
    phrases = F.regexp_extract_all(F.lower(line), F.lit(f"{_WORD}(?: {_WORD})*+"), 0)
    return F.array_join(phrases, " ")


def compute_simhash(rows: DataFrame) -> DataFrame:
    """Replace a non-empty ``hashes`` array with ``simhash``, the bits set in over half the hashes.

    Rows that are equal in the other columns must have the same hashes, and may be deduplicated.
    Counters are packed into integers so that each addition counts several bits. This aggregates
    over array chunks because Spark compiles aggregations but interprets higher-order functions.
    """
    keys = rows.drop("hashes").columns
    chunk_starts = F.sequence(F.lit(0), F.size("hashes") - 1, F.lit(_CHUNK_SIZE))
    chunk = {
        f"hash_{n}": F.zeroifnull(F.get("hashes", F.col("start") + n))
        for n in range(_CHUNK_SIZE)
    }
    narrow_counters = {
        f"narrow_{bit}": sum(
            F.shiftright(name, bit).bitwiseAND(_NARROW_ONES) for name in chunk
        )
        for bit in range(4)
    }
    wide_counters = [
        F.sum(
            F.shiftright(f"narrow_{bit % 4}", bit - bit % 4).bitwiseAND(15 * _WIDE_ONES)
        )
        for bit in range(32)
    ]
    bit_counts = (
        rows.withColumn("start", F.explode(chunk_starts))
        .withColumns(chunk)
        .withColumns(narrow_counters)
        # Sum duplicates only within a partition, so their total count cannot overflow a counter.
        .withColumn("partition", F.spark_partition_id())
        .groupBy(*keys, "partition")
        .agg(
            F.sum(F.least(F.size("hashes") - F.col("start"), F.lit(_CHUNK_SIZE))).alias(
                "size"
            ),
            *(
                counters.alias(f"wide_{bit}")
                for bit, counters in enumerate(wide_counters)
            ),
        )
        .withColumn("halves", F.shiftright("size", 1) * _WIDE_ONES + 2**31)
    )

    # Half the size minus a majority count is negative, which flips that counter's sign bit. The low
    # counter starts with this bit set so that it never borrows from the high counter.
    def extract_sign_bits(bit: int) -> Column:
        margins = F.col("halves") - F.col(f"wide_{bit}")
        return F.shiftleft(F.shiftright(margins, 31).bitwiseAND(_WIDE_ONES), bit)

    majority = reduce(
        lambda a, b: a.bitwiseXOR(b),
        map(extract_sign_bits, range(32)),
        F.lit(2**32 - 1),
    )
    return bit_counts.select(*keys, majority.alias("simhash"))


@stored_result
def _kept_lines(documents: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Flag the lines in each document that are the first of their duplicate group."""
    texts = documents.select(*key_columns(), "text")
    dedupe = _dedupe_by_edit_distance if match.max_bits is None else _dedupe_by_simhash
    return (
        dedupe(texts, match)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("number")).alias("numbers"))
        .select(*DOCUMENT_KEY, once(F.col("numbers")).alias("numbers"))
        .select(*DOCUMENT_KEY, _positions_to_flags(F.col("numbers")).alias("kept"))
    )


def _dedupe_by_edit_distance(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the first line of each group, matching on edit similarity alone."""
    with session_settings(texts.sparkSession, _COMPRESSION_CONF):
        lines = _roughly_grouped(texts, match)
    by_family = lines.withColumn("root", F.coalesce("family", "root"))
    pairs = candidate_pairs(by_family, round(1 - match.min_similarity, 9))
    known_edges = lines.filter("node != root").select("node", "root")
    family_edges = family_links(
        lines.filter("family IS NOT NULL"), match.min_similarity
    )
    edges = (
        _verify_pairs_in_batches(lines, match, pairs)
        .union(known_edges)
        .union(family_edges)
    )
    return _first_line_per_group(lines.drop("root"), connected_nodes(edges, "a", "b"))


@stored_result
def _roughly_grouped(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return distinct lines, with obvious near-duplicates sharing a ``root`` to skip their pairs.

    They also share their ``family``, if any. Lines too long to compare directly have no family.
    """
    lines = stored(_distinct_normalized_lines(texts), "lines")
    members = family_members(lines)
    family_pairs = family_candidate_pairs(members, match.min_similarity)
    pairs = stored(_pairs_by_affix(lines, match).union(family_pairs), "pairs")
    roots = connected_nodes(_verify_pairs_in_batches(lines, match, pairs), "a", "b")
    labels = roots.join(members, "node", "full").withColumn(
        "root", F.coalesce("root", "node")
    )
    families = labels.groupBy("root").agg(F.min("family").alias("family"))
    labels = stored(labels.select("node", "root").join(families, "root"), "labels")
    max_edits = match.allowed_edits(F.col("length"), F.col("length"))
    return (
        lines.join(labels, "node", "left")
        .withColumns({"edits": max_edits, "root": F.coalesce("root", "node")})
        .withColumn(
            "family", F.when(F.col("edits") <= _QUICK_CHECK_EDITS, F.col("family"))
        )
        .sortWithinPartitions("length")
    )


def _dedupe_by_simhash(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the first line of each group, matching only lines with similar fingerprints."""
    lines = stored(_distinct_fingerprinted_lines(texts), "lines")
    masks = block_masks(lines.count(), match.max_bits)
    candidates = stored(
        _with_normalized_text(_find_candidate_lines(lines, masks, match), texts),
        "suspects",
    )

    # Use each bucket's most frequent line as its hub, since it is likely the original.
    entry = F.struct((-F.col("copies")).alias("rarity"), "node", "simhash", "length")
    postings = candidates.select(_explode_bucket_keys(masks), entry.alias("entry"))
    roots = linked_groups(
        postings,
        partial(_is_candidate_pair, match),
        partial(_verify_pairs, candidates, match),
    )

    singletons = lines.join(candidates, "node", "left_anti").select("first.*")
    return singletons.union(_first_line_per_group(candidates, roots))


def _first_line_per_group(lines: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lines.join(roots, "node", "left")
        .groupBy(F.coalesce("root", "node"))
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _distinct_normalized_lines(texts: DataFrame) -> DataFrame:
    """Return one ``node`` per normalized line, with its ``length`` and ``first`` occurrence."""
    normalized = once(_normalize_line(F.col("line")))
    return (
        texts.select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .select(*DOCUMENT_KEY, "number", normalized.alias("normal"))
        .filter("normal != ''")
        .groupBy(F.xxhash64("normal").alias("node"))
        .agg(
            F.any_value("normal").alias("normal"),
            F.min(F.struct(*DOCUMENT_KEY, "number")).alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("length", F.length("normal"))
    )


def _pairs_by_affix(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Pair each line with the most frequent line in its prefix bucket and in its suffix bucket."""
    affix_hashes = (
        F.xxhash64(affix("normal", F.lit(_AFFIX_LENGTH))) for affix in (F.left, F.right)
    )
    postings = lines.select(
        F.explode(F.array(*affix_hashes)).alias("bucket"), "node", "length", "copies"
    )
    postings = stored(postings, "ends")
    # Selecting a hub requires a sort, so filter out the many single-line buckets first.
    shared_buckets = (
        postings.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    postings = postings.join(stored(shared_buckets, "shared"), "bucket")
    hub = F.min(F.struct((-F.col("copies")).alias("rarity"), "node", "length"))
    hubs = postings.groupBy("bucket").agg(hub.alias("hub"))
    line_length = F.col("length")
    hub_length = F.col("hub.length")
    return (
        postings.join(hubs, "bucket")
        .filter("node != hub.node")
        .filter(
            F.abs(line_length - hub_length)
            <= match.allowed_edits(line_length, hub_length)
        )
        .select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
        .distinct()
    )


def _positions_to_flags(positions: Column) -> Column:
    """Convert ascending positions to a boolean mask that ends at the last position."""

    def build_segment(position: Column, index: Column) -> Column:
        gap = position - F.coalesce(F.get(positions, index - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))

    return F.flatten(F.transform(positions, build_segment))


def _distinct_fingerprinted_lines(texts: DataFrame) -> DataFrame:
    """Return one ``node`` per normalized line, with its fingerprint and ``first`` occurrence."""
    hashes = once(
        F.transform(normalized_words(F.col("line")), lambda word: F.xxhash64(word))
    )
    lines = (
        texts.select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .select(*DOCUMENT_KEY, "number", hashes.alias("hashes"))
        .filter(F.size("hashes") > 0)
        .withColumns(
            {"node": F.xxhash64("hashes"), "hashes": F.array_distinct("hashes")}
        )
    )
    return (
        compute_simhash(lines)
        .groupBy("node", "simhash")
        .agg(
            F.min(F.struct(*DOCUMENT_KEY, "number")).alias("first"),
            F.count("*").alias("copies"),
        )
    )


def block_masks(lines: int, max_bits: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_bits`` are equal under at least one.

    Larger line counts use more blocks and longer keys. This affects the cost but not the result.
    """
    key_bits = math.log2(max(lines, 1)) + _SPARE_KEY_BITS
    num_blocks = max(math.ceil(64 * max_bits / (64 - key_bits)), max_bits + 1)
    boundaries = (64 * i // num_blocks for i in range(num_blocks + 1))
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(blocks, num_blocks - max_bits))
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def _explode_bucket_keys(masks: list[int]) -> Column:
    """Emit one bucket key per mask. Key collisions across masks only add extra candidates."""
    keys = (F.col("simhash").bitwiseAND(mask) for mask in masks)
    return F.explode(F.array(*keys)).alias("bucket")


def _find_candidate_lines(
    lines: DataFrame, masks: list[int], match: LineMatchConfig
) -> DataFrame:
    """Return the lines whose fingerprint is within ``max_bits`` of another line's.

    Near-duplicates have few distinct fingerprints, and the semi join stops at the first match.
    """
    fingerprints = stored(lines.groupBy("simhash").count(), "fingerprints")
    postings = fingerprints.select("simhash", _explode_bucket_keys(masks))
    bucket_condition = F.expr(
        "one.bucket = other.bucket AND one.simhash != other.simhash"
    )
    near_matches = postings.alias("one").join(
        postings.alias("other"),
        bucket_condition & match.close(F.col("one.simhash"), F.col("other.simhash")),
        "left_semi",
    )
    matched = near_matches.select("simhash").union(
        fingerprints.filter("count > 1").select("simhash")
    )
    return lines.join(stored(matched.distinct(), "close"), "simhash")


def _with_normalized_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the normalized text (``normal``) and its ``length`` to the given distinct lines."""
    lines_by_document = lines.groupBy(
        *(F.col("first")[name].alias(name) for name in DOCUMENT_KEY)
    ).agg(F.collect_list(F.struct(*lines.columns)).alias("wanted"))
    with_raw = F.transform(
        "wanted",
        lambda line: line.withField("raw", F.get("lines", line["first"]["number"])),
    )
    return (
        texts.dropDuplicates(list(DOCUMENT_KEY))
        .join(lines_by_document, list(DOCUMENT_KEY))
        .select("wanted", once(F.split("text", "\n")).alias("lines"))
        .select(F.inline(with_raw))
        .withColumn("normal", F.array_join(normalized_words(F.col("raw")), " "))
        .withColumn("length", F.length("normal"))
        .drop("raw")
    )


def _is_candidate_pair(match: LineMatchConfig, a: Column, b: Column) -> Column:
    max_edits = match.allowed_edits(a["length"], b["length"])
    return match.close(a["simhash"], b["simhash"]) & (
        F.abs(a["length"] - b["length"]) <= max_edits
    )


def _verify_pairs_in_batches(
    lines: DataFrame, match: LineMatchConfig, pairs: DataFrame
) -> DataFrame:
    """Verify materialized pairs in batches, since each pair is shuffled with a line's text."""
    shuffle_chars = pairs.join(lines.selectExpr("node AS a", "length"), "a").agg(
        F.sum("length")
    )
    batch_chars = max(
        (lines.agg(F.sum("length")).first()[0] or 0) / 2, _LEAST_PASS_CHARACTERS
    )
    num_batches = math.ceil((shuffle_chars.first()[0] or 1) / batch_chars)
    batch_id = F.pmod(F.xxhash64("a", "b"), F.lit(num_batches))
    batches = (
        _verify_pairs(lines, match, pairs.filter(batch_id == n))
        for n in range(num_batches)
    )
    stored_batches = (stored(batch.select("a", "b"), "links") for batch in batches)
    return reduce(lambda acc, df: acc.union(df), stored_batches)


def _verify_pairs(
    suspects: DataFrame, match: LineMatchConfig, pairs: DataFrame
) -> DataFrame:
    """Return the pairs of lines that are within the allowed edit distance."""

    def select_side(side: str) -> DataFrame:
        return suspects.select("node", "normal").toDF(side, f"line_{side}")

    lines = pairs.join(select_side("a"), "a").join(select_side("b"), "b")
    return filter_by_edit_distance(
        lines, match.allowed_edits(F.length("line_a"), F.length("line_b"))
    )


def filter_by_edit_distance(pairs: DataFrame, allowed_edits: Column) -> DataFrame:
    """Keep rows where ``line_a`` is within ``allowed_edits`` of ``line_b``, dropping both columns.

    Edit distance takes quadratic time, so common leading and trailing words are stripped, which
    does not change it. Any alignment gives an upper bound, so three cheaper alignments are tried
    first and accept most near-duplicates. Prefilters reject most unrelated lines before that.
    """
    output_columns = pairs.drop("line_a", "line_b").columns
    a = F.col("middles")[0]
    b = F.col("middles")[1]
    max_edits = F.col("allowed")
    max_length = F.greatest(F.length(a), F.length(b))

    def split_into_pieces(line: Column) -> Column:
        size = F.greatest(
            F.ceil(F.length(line) / F.ceil(max_length / _PIECE_LENGTH)), F.lit(1)
        )
        return F.regexp_extract_all(line, F.format_string(".{1,%d}", size), 0)

    word_match = _edits_part_by_part(F.split(a, " "), F.split(b, " ")) <= max_edits
    anchor_match = _anchored_edit_upper_bound(a, b) <= max_edits
    piece_match = (
        _edits_part_by_part(split_into_pieces(a), split_into_pieces(b)) <= max_edits
    )
    levenshtein_match = F.call_function("levenshtein", a, b, max_edits) >= 0
    fast_match = (
        word_match | anchor_match | (max_length > 2 * _PIECE_LENGTH) & piece_match
    )
    is_candidate = _passes_snippet_filter(max_edits) & (
        _likely_similar() | _passes_prefix_filter(max_edits)
    )
    pairs = _strip_common_affixes(
        pairs.withColumn("allowed", allowed_edits).filter(is_candidate)
    )
    return pairs.filter(F.when(fast_match, True).otherwise(levenshtein_match)).select(
        *output_columns
    )


def _likely_similar() -> Column:
    """Return whether two lines share enough sampled substrings that prefiltering rarely helps."""

    def contains_sample(fifths: int) -> Column:
        sample = F.expr(
            f"substr(line_a, length(line_a) DIV 5 * {fifths} + 1, {_AFFIX_LENGTH})"
        )
        return F.contains("line_b", sample).cast("int")

    return sum(map(contains_sample, range(1, 5))) >= 3


def _passes_snippet_filter(max_edits: Column) -> Column:
    """Prefilter a pair: each snippet of ``line_a`` missing from ``line_b`` requires an edit."""

    def extract_snippets(column_name: str, offset: int) -> Column:
        suffix = F.substr(column_name, F.lit(offset + 1))
        return F.regexp_extract_all(suffix, F.lit(f"(?s).{{{_SNIPPET}}}"), 0)

    # Make line_b hashes even and line_a hashes odd, so line_a snippets sort just after their match.
    ngrams_b = F.array_distinct(
        F.concat(*(extract_snippets("line_b", n) for n in range(_SNIPPET)))
    )
    hashes_b = F.transform(ngrams_b, lambda snippet: F.xxhash64(snippet).bitwiseAND(-2))
    hashes_a = F.transform(
        extract_snippets("line_a", 0), lambda snippet: F.xxhash64(snippet).bitwiseOR(1)
    )

    def count_missing(acc: Column, snippet_hash: Column) -> Column:
        last_hash_b = F.when(snippet_hash.bitwiseAND(1) == 0, snippet_hash).otherwise(
            acc["offer"]
        )
        num_missing = acc["lacking"] + (
            snippet_hash.bitwiseAND(-2) != last_hash_b
        ).cast("int")
        return F.struct(last_hash_b.alias("offer"), num_missing.alias("lacking"))

    initial = F.expr("named_struct('offer', 1L, 'lacking', 0)")
    num_missing = F.aggregate(
        F.sort_array(F.concat(hashes_b, hashes_a)), initial, count_missing
    )["lacking"]
    return (max_edits <= _SNIPPET_EDITS) | (num_missing <= max_edits)


def _passes_prefix_filter(max_edits: Column) -> Column:
    """Prefilter a pair by prefix: removing equal-length suffixes never increases edit distance."""
    lines = F.col("line_a"), F.col("line_b")
    suffix_length = F.greatest(F.least(*map(F.length, lines)) - 2 * max_edits, F.lit(0))
    prefixes = (F.left(line, F.length(line) - suffix_length) for line in lines)
    return (max_edits > _QUICK_CHECK_EDITS) | (
        F.call_function("levenshtein", *prefixes, max_edits) >= 0
    )


def _strip_common_affixes(pairs: DataFrame) -> DataFrame:
    """Add ``middles``: both lines without their common leading and trailing words.

    Each remaining word is followed by a space.
    """
    a, b, head, tail = map(F.col, ("line_a", "line_b", "head", "tail"))

    def common_prefix_length(left: Column, right: Column) -> Column:
        is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
        return (F.array_position(F.array_append(is_equal, False), False) - 1).cast(
            "int"
        )

    def extract_middle(words: Column) -> Column:
        middle_words = F.slice(words, head + 1, F.size(words) - head - tail)
        return F.array_join(F.array_append(middle_words, ""), " ")

    max_tail = F.least(F.size(a), F.size(b)) - head
    return (
        pairs.withColumns({"line_a": F.split(a, " "), "line_b": F.split(b, " ")})
        .withColumn("head", common_prefix_length(a, b))
        .withColumn(
            "tail", F.least(common_prefix_length(F.reverse(a), F.reverse(b)), max_tail)
        )
        .withColumn("middles", once(F.array(extract_middle(a), extract_middle(b))))
    )


def _anchored_edit_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on edit distance by summing the edits between shared anchors.

    Unlike fixed split points, anchors stay aligned when words are inserted or deleted.
    """

    def make_split_point(pos_a: Column, pos_b: Column) -> Column:
        return F.struct(pos_a.alias("a"), pos_b.alias("b"), F.lit(0).alias("edits"))

    def extend_alignment(acc: Column, end: Column) -> Column:
        size_a = end["a"] - acc["a"]
        size_b = end["b"] - acc["b"]
        segment_a = F.substr(a, acc["a"], size_a)
        segment_b = F.substr(b, acc["b"], size_b)
        max_length = F.greatest(size_a, size_b)
        fast_path = F.when(segment_a == segment_b, 0).when(
            max_length > _PIECE_LENGTH, max_length
        )
        edits = acc["edits"] + fast_path.otherwise(F.levenshtein(segment_a, segment_b))
        return F.when(end["b"].isNull(), acc).otherwise(end.withField("edits", edits))

    def align_anchor(acc: Column, position: Column) -> Column:
        anchor = F.substr(a, position, F.lit(_ANCHOR))
        expected = acc["b"] + position - acc["a"]

        def find_anchor(radius: int) -> Column:
            start = F.greatest(expected - radius, acc["b"])
            offset = F.position(anchor, F.substr(b, start, F.lit(2 * radius + _ANCHOR)))
            return F.when(
                (position - acc["a"] >= radius) & (offset > 0), start + offset - 1
            )

        # An anchor can match many positions in repetitive text, so try the smallest radius first.
        nearest = F.coalesce(*map(find_anchor, _ANCHOR_REACHES))
        return F.aggregate(
            F.array(make_split_point(position, nearest)), acc, extend_alignment
        )

    # Indexing into a string takes linear time, so anchors are spaced further apart in long lines.
    step = F.greatest(F.sqrt(F.length(a)).cast("int"), F.lit(_ANCHOR_STEP))
    positions = F.sequence(F.lit(1), F.greatest(F.length(a) - _ANCHOR, F.lit(1)), step)
    start = make_split_point(F.lit(1), F.lit(1))
    end = make_split_point(F.length(a) + 1, F.length(b) + 1)
    return F.aggregate(
        positions, start, align_anchor, lambda acc: extend_alignment(acc, end)["edits"]
    )


def _edits_part_by_part(parts_a: Column, parts_b: Column) -> Column:
    """Sum the edit distances of parts at the same index, inserting or deleting unmatched parts."""

    def count_edits(a: Column, b: Column) -> Column:
        unmatched_cost = F.length(F.coalesce(a, b)) + 1
        return F.when(a == b, 0).otherwise(
            F.coalesce(F.levenshtein(a, b), unmatched_cost)
        )

    return F.aggregate(
        F.zip_with(parts_a, parts_b, count_edits), F.lit(0), lambda total, n: total + n
    )
