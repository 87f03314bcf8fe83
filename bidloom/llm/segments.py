"""Candidate generation for an edit-distance join, with full recall and only built-in expressions.

Split a line into segments numbered 0 to ``k`` and apply at most ``k`` edits. Consider the last
segment ``i`` preceded by at least ``i`` edits. It is unedited and preceded by exactly ``i`` edits,
which bounds its shift (Li et al., "Pass-Join", 2011). In addition, the next ``n`` segments
contain at most ``n`` edits (Kärkkäinen and Na, "Faster Filters for Approximate String
Matching", 2007). Unrelated lines often share a segment, but rarely pass this suffix filter.

The segments of each line are therefore joined to the substrings of lines at most ``k`` characters
shorter, and each match is filtered by its surrounding text. Every segment belongs to one cell: a
band of line lengths and a zone of segment indices. Lines are shuffled to cells as search windows
and only exploded there, so the substrings (one per character) are never shuffled. Text is encoded
as one byte per character for fast slicing. Encoding collisions can only add candidates.

A single edit in the next segment leaves its head or its tail intact. Each cell builds a Bloom
filter of its segments combined with either half, and only substrings that pass it enter the join.

Lines with the same root need not be paired, but match on most segments. A root that is a hot key
within a band gets dedicated cells, which are probed only by lines with other roots.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.documents import once
from bidloom.llm.scratch import stored, stored_result
from bidloom.llm.sieves import build_bloom_filters, might_contain
from bidloom.session import session_settings

Cell = dict[str, int | list[int]]

# Tuning parameters: these affect performance but not recall.
_BAND_RATIO = 1.11
_MIN_ZONES = 4
_SELECTIVE_SIZE = 6
_FOLLOWING_SEGMENTS = 5
_NEAREST_SEGMENTS = 2
_LEAST_PASS_CHARACTERS = 600_000_000

# Segments per task. They are briefly in memory twice: in the sort and in the join's hash table.
_TASK_SEGMENTS = 425_000

# A root is a hot key if its pair count in a band exceeds this many per line of that band.
_HOT_KEY_PAIRS = 25

# Shuffle overhead of a search window's other columns, in characters.
_ROW_CHARACTERS = 80

# Matches all but the last byte of a UTF-8 character.
_LEADING_BYTES = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"
_SINGLE_BYTE_CHARSET = "ISO-8859-1"

# Sizes of a segment's halves. One character is left out so that the tail has room to shift.
_HEAD = "shiftright(size, 1)"
_TAIL = "shiftright(size - 1, 1)"
_TAIL_SHIFTS = (-1, 0, 1)

# Masks for the bits of ``marks`` taken from the head hash and from each tail hash.
_MARK_MASKS = [0x7FFF << 16 * slot for slot in range(1 + len(_TAIL_SHIFTS))]

# Whole-stage codegen reads a Bloom filter in place; otherwise it is copied for every substring.
_COPARTITIONED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.codegen.wholeStage": "true",
}

# Offsets within a line cannot overflow, and ANSI overflow checks cost more than the lookups.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}


@stored_result
def candidate_pairs(lines: DataFrame, share: float) -> DataFrame:
    """Return distinct node pairs ``a``, ``b``, including all within the longer line's ``edits``.

    ``lines`` has a ``node``, a unique text ``normal``, its ``length``, the allowed ``edits`` (at
    most ``share`` of that length) and a ``root``. Lines with the same root are not paired. Input is
    scanned one length range at a time, which is fastest if its files are sorted by length.
    """
    lines = lines.select("node", "root", "normal", "length", "edits")
    bands = _build_length_bands(lines, share)
    if not bands:
        return lines.selectExpr("node AS a", "node AS b").limit(0)
    cells = [
        cell
        for sub_band in _split_by_hot_keys(lines, bands)
        for cell in _split_band_into_cells(sub_band, bands)
    ]

    # Each pass shuffles about twice the input text, then releases its shuffle files.
    chars_per_pass = max(
        2 * sum(band["characters"] for band in bands), _LEAST_PASS_CHARACTERS
    )
    with session_settings(
        lines.sparkSession, _COPARTITIONED_JOIN_CONF | _ANSI_DISABLED_CONF
    ):
        pair_dfs = [
            _find_candidate_pairs(lines, batch)
            for batch in _batch_cells(cells, itemgetter("shuffled"), chars_per_pass)
        ]
    return reduce(lambda acc, df: acc.union(df), pair_dfs).distinct()


def _find_candidate_pairs(lines: DataFrame, cells: list[Cell]) -> DataFrame:
    """Return the candidate pairs generated by the segments in a batch of cells."""
    length_range = min(cell["least"] for cell in cells), max(
        cell["longest"] for cell in cells
    )
    lines = lines.filter(F.col("length").between(*length_range)).withColumn(
        "codes", once(_character_codes())
    )
    windows = _route_search_windows(lines, *_assign_tasks(lines, cells))
    # Sort for memory locality: segments that match the same substring end up adjacent.
    segments = _select_join_columns(_extract_segments(windows)).sortWithinPartitions(
        "key"
    )
    segments = (
        segments.withColumn("key", _optimizer_barrier(F.col("key")))
        .hint("shuffle_hash")
        .alias("a")
    )
    matches = segments.join(
        _select_join_columns(_extract_probe_substrings(windows)).alias("b"),
        ["key", "task"],
    )
    pairs = matches.filter(_promising()).select("a.node", "b.node").toDF("a", "b")
    return stored(pairs.distinct(), "candidates")


def _character_codes() -> Column:
    """Encode a line as the last UTF-8 byte of each character."""
    utf8 = F.col("normal").cast("binary")
    last_bytes = F.regexp_replace(
        F.decode(utf8, _SINGLE_BYTE_CHARSET), _LEADING_BYTES, ""
    )
    is_ascii = F.octet_length("normal") == F.col("length")
    return F.when(is_ascii, utf8).otherwise(F.encode(last_bytes, _SINGLE_BYTE_CHARSET))


def _promising() -> Column:
    """Build the filter for matches of segment ``a`` and substring ``b``, cheapest checks first."""
    marks_match = F.expr(
        " OR ".join(f"(a.marks ^ b.marks) & {mask} = 0" for mask in _MARK_MASKS)
    )
    segment_index = F.expr("int(a.start DIV b.size)")
    edits_after = F.col("a.edits") - segment_index
    length_diff = F.expr("a.length - b.length")
    shift = F.expr("b.start - a.start")
    valid_shift = (F.abs(shift) <= segment_index) & (
        F.abs(length_diff + shift) <= edits_after
    )
    is_ordered = F.expr(
        "a.length > b.length OR a.length = b.length AND a.node < b.node"
    )

    # A single edit leaves the next segment's head in place, or shifts its tail by at most one.
    head_size = "shiftright(b.size + 1, 1)"
    tail_size = "shiftright(b.size, 1)"
    suffix_a = "binary(a.sequel)"
    suffix_b = "binary(b.sequel)"
    half_matches = F.expr(
        f"startswith({suffix_a}, substr({suffix_b}, 1, {head_size})) OR "
        f"contains(substr({suffix_b}, {head_size}, {tail_size} + 2), substr({suffix_a}, {head_size} + 1, {tail_size}))"
    )
    # In a run of unedited segments, keep only the first with a valid shift.
    is_first = (F.abs(shift) == segment_index) | F.expr("a.previous != b.previous")

    # Both suffixes are truncated to the same length, so an insertion or deletion may count twice.
    def within_edit_distance(count: int) -> Column:
        max_distance = 2 * F.least(edits_after, F.lit(count))
        suffixes = (
            F.expr(f"substr({codes}, 1, {count} * b.size)")
            for codes in (suffix_a, suffix_b)
        )
        texts = (F.decode(codes, _SINGLE_BYTE_CHARSET) for codes in suffixes)
        return F.call_function("levenshtein", *texts, max_distance) >= 0

    # Block pushdown of the other predicates, or the join would read their columns for every match.
    roots_differ = _optimizer_barrier(F.col("a.root")) != F.col("b.root")
    suffix_matches = within_edit_distance(_NEAREST_SEGMENTS) & within_edit_distance(
        _FOLLOWING_SEGMENTS
    )
    return marks_match & F.when(
        roots_differ & is_ordered & valid_shift & is_first & half_matches,
        suffix_matches,
    )


def _build_length_bands(lines: DataFrame, share: float) -> list[dict[str, int]]:
    """Bucket the lines that allow edits into length bands, each with a segment ``size``.

    Every such line fits more segments than edits, and two more if segments stay long enough, so
    that the last one also has a suffix. ``least`` is the minimum length of a matching line.
    """
    ranges, shortest, max_length = [], 1, lines.agg(F.max("length")).first()[0] or 1
    while shortest <= max_length:
        longest = int(shortest * _BAND_RATIO)
        size_one_extra, size_two_extra = (
            int(shortest / (share * shortest + extra)) for extra in (1, 2)
        )
        size = max(size_two_extra, min(size_one_extra, _SELECTIVE_SIZE), 1)
        ranges.append({"shortest": shortest, "longest": longest, "size": size})
        shortest = longest + 1
    bands = (
        _join_length_bands(
            lines.groupBy("length", "edits").count(), _inline_table(lines, ranges)
        )
        .groupBy("shortest", "size")
        .agg(
            F.max("length").alias("longest"),
            F.min(F.expr("length - edits")).alias("least"),
            F.max("edits").alias("most_edits"),
            F.sum("count").alias("lines"),
            F.sum(F.expr("count * length")).alias("characters"),
        )
    )
    return [band.asDict() for band in sorted(bands.collect())]


def _split_by_hot_keys(lines: DataFrame, bands: list[dict[str, int]]) -> Iterator[Cell]:
    """Split each band into one sub-band per hot root (``inside``) and one for all other lines."""
    root_counts = (
        _join_length_bands(lines, _inline_table(lines, bands))
        .groupBy("shortest", "lines", "root")
        .count()
    )
    # Safe to collect: a band of n lines has fewer than sqrt(n) hot keys.
    hot_keys = root_counts.filter(
        F.col("count") > F.sqrt(_HOT_KEY_PAIRS * F.col("lines"))
    ).collect()
    for band in bands:
        hot_counts = {
            row.root: row["count"]
            for row in hot_keys
            if row.shortest == band["shortest"]
        }
        if remaining := band["lines"] - sum(hot_counts.values()):
            yield band | {
                "lines": remaining,
                "inside": False,
                "crowds": sorted(hot_counts),
            }
        for root, count in sorted(hot_counts.items()):
            yield band | {"lines": count, "inside": True, "crowds": [root]}


def _split_band_into_cells(band: Cell, bands: list[dict[str, int]]) -> Iterator[Cell]:
    """Split a band into zones that fit in memory, salting single-index zones into ``lanes``."""
    num_indices = band["most_edits"] + 1
    num_lines = band["lines"]
    max_zone_width = max(
        min(math.ceil(num_indices / _MIN_ZONES), _TASK_SEGMENTS // num_lines), 1
    )
    num_zones = math.ceil(num_indices / max_zone_width)
    num_lanes = math.ceil(num_lines / _TASK_SEGMENTS)
    num_probe_lines = sum(
        b["lines"] for b in bands if band["least"] <= b["longest"] <= band["longest"]
    )
    for first, end in pairwise(
        num_indices * zone // num_zones for zone in range(num_zones + 1)
    ):
        window_chars = (end - first + 1 + _FOLLOWING_SEGMENTS) * band[
            "size"
        ] + _ROW_CHARACTERS
        yield band | {
            "first": first,
            "last": end - 1,
            "lanes": num_lanes,
            "segments": num_lines * (end - first),
            "shuffled": num_probe_lines * num_lanes * (window_chars + num_indices // 2),
        }


def _batch_cells(
    cells: Iterable[Cell], weight: Callable[[Cell], int], max_weight: float
) -> list[list[Cell]]:
    """Batch consecutive cells up to ``max_weight``. An oversized cell gets its own batch."""
    batches, remaining = [], 0
    for cell in cells:
        if weight(cell) > remaining:
            batches.append([])
            remaining = max_weight
        batches[-1].append(cell)
        remaining -= weight(cell)
    return batches


def _assign_tasks(lines: DataFrame, cells: list[Cell]) -> tuple[DataFrame, int]:
    """Assign cell and task ids. Small cells share a task, preferably across different bands."""
    segment_count = itemgetter("segments")
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    segments_per_task = min(
        sum(map(segment_count, cells)) / (2 * parallelism), _TASK_SEGMENTS
    )
    by_zone = sorted(cells, key=lambda cell: cell["first"] / cell["most_edits"])
    assignments, num_tasks = [], 0
    for batch in _batch_cells(by_zone, segment_count, segments_per_task):
        for cell in batch:
            assignments.append(
                cell | {"cell": len(assignments), "first_task": num_tasks}
            )
        num_tasks += batch[0]["lanes"]
    return _inline_table(lines, assignments), num_tasks


def _inline_table(df: DataFrame, rows: list[Cell]) -> DataFrame:
    def to_sql_literal(value: int | list[int]) -> str:
        if isinstance(value, int):
            return str(value)
        return f"CAST(array({', '.join(map(str, value))}) AS array<bigint>)"

    values = ", ".join(
        f"({', '.join(map(to_sql_literal, row.values()))})" for row in rows
    )
    return df.sparkSession.sql(
        f"SELECT * FROM VALUES {values} AS bands({', '.join(rows[0])})"
    )


def _join_length_bands(lines: DataFrame, bands: DataFrame) -> DataFrame:
    in_band = F.expr("shortest <= length AND length <= longest")
    return lines.filter("edits > 0").join(F.broadcast(bands), in_band)


def _route_search_windows(
    lines: DataFrame, cells: DataFrame, num_tasks: int
) -> DataFrame:
    """Shuffle to each lane of a cell the ``part`` of a line where the cell's segments can match.

    Start offsets range from ``low`` to ``high``. A line's segments are on the build side
    (``held``) in one lane, and its substrings are on the probe side (``sought``) in all lanes.
    """
    min_shift = "greatest(-first, length - longest - most_edits + first)"
    max_shift = "least(last, length - least - last, most_edits - last)"
    is_hot_key = "array_contains(crowds, root)"
    in_cell = (
        f"length >= shortest AND edits >= greatest(first, 1) AND inside = {is_hot_key}"
    )
    window_length = f"high - low + {2 + _FOLLOWING_SEGMENTS} * size"
    window_struct = F.struct(
        *("cell", "size", "first", "last", "node", "root", "length", "edits"),
        *("low", "high", "held", "sought", "capacity", "part"),
    )
    return (
        lines.join(F.broadcast(cells), F.expr("least <= length AND length <= longest"))
        # As a generator output, this is only evaluated for the cells that a line joins to.
        .withColumn("low", once(F.expr(f"first * size + {min_shift}")))
        .withColumn("high", F.expr(f"least(last * size + {max_shift}, length - size)"))
        .withColumn("lane", F.expr("explode(sequence(0, lanes - 1))"))
        .withColumn("held", F.expr(f"{in_cell} AND lane = pmod(node, lanes)"))
        .withColumn("sought", F.expr(f"NOT (inside AND {is_hot_key})"))
        .filter("low <= high AND (held OR sought)")
        .withColumn(
            "capacity", F.expr(f"{1 + len(_MARK_MASKS)} * (segments DIV lanes)")
        )
        .withColumn(
            "part",
            F.expr(
                f"substr(concat(binary(space(size)), codes), low + 1, {window_length})"
            ),
        )
        # Pack into a struct so that every consumer reads the same columns and reuses one shuffle.
        .select(
            once(F.expr("int(first_task + lane)")).alias("task"),
            window_struct.alias("stretch"),
        )
        .repartitionById(num_tasks, "task")
        .select("task", F.inline(F.array("stretch")))
    )


def _extract_segments(windows: DataFrame) -> DataFrame:
    """Return each segment with ``halves``: hashes of the next segment's head and shifted tails."""
    segments = _explode_segment_hashes(
        windows.filter("held"), "first * size, least(last, edits) * size, size"
    )
    return segments.withColumn(
        "halves", F.array(_head_hash(), *map(_tail_hash, _TAIL_SHIFTS))
    )


def _extract_probe_substrings(windows: DataFrame) -> DataFrame:
    """Return substrings that pass their lane's Bloom filter, alone and with one of ``halves``."""
    lane_keys = ["task", "cell"]
    segment_hash = F.col("segment")
    segments = _extract_segments(windows).withColumn(
        "half", F.expr("explode_outer(halves || array(0))")
    )
    bloom_filters = build_bloom_filters(
        segments.withColumn("hash", segment_hash + F.col("half")), lane_keys
    )
    probe_windows = windows.filter("sought").join(
        bloom_filters.hint("shuffle_hash"), lane_keys
    )

    def passes_filter(half_hash: Column | int) -> Column:
        return might_contain(F.col("sieve"), segment_hash + half_hash)

    return (
        _explode_segment_hashes(probe_windows, "low, high")
        .filter(passes_filter(0))
        .withColumns(
            {
                "head": _optimizer_barrier(_head_hash()),
                "tail": _optimizer_barrier(_tail_hash(0)),
            }
        )
        .filter(passes_filter(F.col("head")) | passes_filter(F.col("tail")))
        .withColumn("halves", F.array("head", *["tail"] * len(_TAIL_SHIFTS)))
    )


def _explode_segment_hashes(windows: DataFrame, sequence_args: str) -> DataFrame:
    """Explode to one row per ``start`` offset, with the hash of the ``segment`` at that offset."""
    exploded = windows.withColumn(
        "start", F.expr(f"explode(sequence({sequence_args}))")
    )
    return exploded.withColumn(
        "segment", _optimizer_barrier(F.xxhash64(_substring_at("0", "size")))
    )


def _select_join_columns(rows: DataFrame) -> DataFrame:
    """Select the join keys and filter columns. Collisions in ``key`` or ``marks`` only add matches.

    Bytes are cast to string because the join reads strings in place, but would copy a binary
    column for every match.
    """
    marks = " | ".join(
        f"shiftleft(bigint(halves[{n}]), {16 * n}) & {mask}"
        for n, mask in enumerate(_MARK_MASKS)
    )
    return rows.select(
        *("task", "node", "root", "length", "edits", "start", "size"),
        F.hash("cell", "segment").alias("key"),
        F.expr(marks).alias("marks"),
        F.xxhash64(_substring_at("-size", "size")).alias("previous"),
        _substring_at("size", f"{_FOLLOWING_SEGMENTS} * size")
        .cast("string")
        .alias("sequel"),
    )


def _substring_at(offset: str, count: str) -> Column:
    """Return ``count`` characters of the search window, at ``offset`` from the row's start."""
    return F.expr(f"substr(part, start - low + size + {offset} + 1, {count})")


def _head_hash() -> Column:
    """Hash the next segment's head, inverting the bits to distinguish it from an identical tail."""
    return F.bitwise_not(F.hash(_substring_at("size", _HEAD)))


def _tail_hash(move: int) -> Column:
    return F.hash(_substring_at(f"size + {_HEAD} + {move}", _TAIL))


def _optimizer_barrier(number: Column) -> Column:
    """Act as ``once`` without a per-row array: Catalyst won't move nondeterministic expressions."""
    return number + 0 * F.spark_partition_id()
