"""Link near-duplicate lines that share a frequent passage, using only built-in expressions.

Such lines form a family. They match on long runs of segments, so only edit distance can determine
whether the rest is similar enough. Rather than materializing all candidate pairs, the lines are
bucketed and compared in the join condition, which emits only links. The number of comparisons is
still quadratic in the number of unlinked lines of similar length in a family, but the work is
distributed across all tasks. Long lines are prefiltered by bigram counts, which prunes many pairs
at a constant cost per pair.

Family assignment affects the cost, but never the resulting connected components.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.scratch import stored, stored_result

# Length of a segment plus its continuation: sharing this many characters can make a candidate pair.
_PASSAGE_LENGTH = 54

# A passage is frequent if it occurs in at least _FREQUENT lines of a 1-in-_COUNTED_ONE_IN sample.
_FREQUENT, _COUNTED_ONE_IN = 8, 32

_TASKS_PER_CORE = 4

# Number of bigram hash buckets, and the minimum line length at which counting bigrams is worthwhile.
_BIGRAM_CLASSES, _COUNTED_LENGTH = 128, 400


@stored_result
def family_members(lines: DataFrame) -> DataFrame:
    """Return ``node``, ``length`` and ``family`` for lines with a frequent passage in ``normal``."""
    sampled_lines = lines.filter(F.pmod("node", F.lit(_COUNTED_ONE_IN)) == 0)
    sampled_passages = stored(
        _hash_passages(sampled_lines, f"(?=(.{{{_PASSAGE_LENGTH}}}))"), "passages"
    )
    frequent_passages = (
        sampled_passages.groupBy("passage").count().filter(F.col("count") >= _FREQUENT)
    )
    frequent_passages = stored(frequent_passages, "frequent")
    if frequent_passages.isEmpty():
        return lines.select("node", "length", F.col("node").alias("family")).limit(0)

    # A long passage yields many overlapping substrings. Use the most frequent as their family id.
    rank_key = F.struct("count", "passage")
    occurrences = sampled_passages.join(frequent_passages, "passage")
    top_passages = occurrences.groupBy("node").agg(
        F.max_by("passage", rank_key).alias("best")
    )
    votes = occurrences.join(top_passages, "node").groupBy("passage", "best").count()
    passage_families = votes.groupBy("passage").agg(
        F.max_by("best", F.struct("count", "best")).alias("family"),
        F.sum("count").alias("count"),
    )
    return (
        _hash_passages(lines, f"(.{{{_PASSAGE_LENGTH}}})")
        .join(stored(passage_families, "names"), "passage")
        .groupBy("node", "length")
        .agg(F.max_by("family", rank_key).alias("family"))
    )


def family_candidate_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Pair each member ``a`` with the shortest member ``b`` of its length tier and the tier below."""
    members = members.withColumn("tier", _length_tier(similarity))
    shortest_node = F.min_by("node", F.struct("length", "node"))
    representatives = members.groupBy("family", "tier").agg(shortest_node.alias("b"))
    return (
        members.withColumn("tier", F.expr("explode(array(tier - 1, tier))"))
        .join(representatives, ["family", "tier"])
        .filter("node != b")
        .select(F.col("node").alias("a"), "b")
    )


@stored_result
def family_links(lines: DataFrame, similarity: float) -> DataFrame:
    """Return pairs of roots ``a`` and ``b`` that have matching lines in the same family.

    ``lines`` has a ``node``, the normalized text ``normal``, its ``length``, the maximum ``edits``
    allowed at ``similarity``, a ``root`` and a ``family``. Two lines match if their edit distance is
    at most the longer line's ``edits``. The root with the most lines is the family's core: its
    lines are not compared with each other, and any other line needs only one link to them.
    """
    if lines.isEmpty():
        return lines.selectExpr("root AS a", "root AS b")
    members = _orient_families(lines).withColumn("tier", _length_tier(similarity))
    root_sizes = lines.groupBy("family", "root").count()
    core_roots = root_sizes.groupBy("family").agg(
        F.max_by("root", F.struct("count", "root")).alias("core")
    )
    members = members.join(core_roots, "family").join(
        _bigram_counts(lines), "node", "left"
    )
    members = stored(members, "members")

    tier_keys = ["family", "tier"]
    join_keys = ["family", "tier", "lane"]
    bucket_counts = members.groupBy(*tier_keys).agg(
        F.ceil(F.sqrt(F.count("*")) / 4).alias("lanes")
    )
    bucketed_members = members.join(bucket_counts, tier_keys).withColumn(
        "lane", F.pmod("node", "lanes")
    )
    non_core = (
        members.filter("root != core")
        .withColumn("tier", F.expr("explode(sequence(tier - 1, tier + 1))"))
        .join(bucket_counts, tier_keys)
        .withColumn("lane", F.expr("explode(sequence(0, lanes - 1))"))
    )
    # This join is CPU-heavy for its input size, so set the partition count rather than rely on AQE.
    spark = lines.sparkSession
    num_partitions = max(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    non_core = non_core.repartition(num_partitions, *join_keys).alias("a")
    keys_match = F.expr(" AND ".join(f"a.{name} = b.{name}" for name in join_keys))

    def join_similar_lines(right_filter: str, pair_filter: str, how: str) -> DataFrame:
        right_df = (
            bucketed_members.filter(right_filter)
            .repartition(num_partitions, *join_keys)
            .hint("merge")
            .alias("b")
        )
        max_edits = F.greatest("a.edits", "b.edits")
        is_candidate = F.expr(pair_filter) & (
            F.expr("abs(a.length - b.length)") <= max_edits
        )
        distance = F.call_function(
            "levenshtein", F.col("a.normal"), F.col("b.normal"), max_edits
        )
        bigrams_similar = _passes_bigram_filter(
            F.col("a.bigrams"), F.col("b.bigrams"), max_edits
        )
        return non_core.join(
            right_df,
            keys_match & F.when(is_candidate & bigrams_similar, distance >= 0),
            how,
        )

    core_links = join_similar_lines("root = core", "true", "left_semi").select(
        "root", "core"
    )
    non_core_links = join_similar_lines(
        "root != core", "a.root < b.root", "inner"
    ).select("a.root", "b.root")
    return core_links.toDF("a", "b").union(non_core_links.toDF("a", "b")).distinct()


def _bigram_counts(lines: DataFrame) -> DataFrame:
    """Return ``node`` and ``bigrams``, the character bigram counts per hash bucket, for long lines."""
    counts = (
        lines.filter(F.col("length") >= _COUNTED_LENGTH)
        .select("node", "length", F.encode("normal", "UTF-32").alias("wide"))
        .withColumn("at", F.expr("explode(sequence(0, length - 2))"))
        .withColumn(
            "class",
            F.expr(f"pmod(hash(substr(wide, 4 * at + 1, 8)), {_BIGRAM_CLASSES})"),
        )
        .groupBy("node", "class")
        .agg(F.count("*").cast("int").alias("count"))
        .groupBy("node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("class", "count"))).alias(
                "counts"
            )
        )
    )
    buckets = F.sequence(F.lit(0), F.lit(_BIGRAM_CLASSES - 1))
    bigrams = F.transform(
        buckets, lambda bucket: F.zeroifnull(F.try_element_at("counts", bucket))
    )
    return counts.select("node", bigrams.alias("bigrams"))


def _passes_bigram_filter(a: Column, b: Column, max_edits: Column) -> Column:
    """Return whether two lines could be within ``max_edits``; an edit replaces at most two bigrams."""
    differences = F.zip_with(a, b, lambda x, y: F.abs(x - y))
    l1_distance = F.aggregate(differences, F.lit(0), lambda acc, x: acc + x)
    return F.zeroifnull(l1_distance) <= 4 * max_edits


def _hash_passages(lines: DataFrame, pattern: str) -> DataFrame:
    """Hash each line's suffix and the passages that ``pattern`` captures at the start of a word."""
    matches = F.regexp_extract_all(
        F.concat(F.lit(" "), "normal"), F.lit(f" {pattern}"), 1
    )
    passages = F.array_distinct(
        F.array_append(matches, F.right("normal", F.lit(_PASSAGE_LENGTH)))
    )
    return (
        lines.filter(F.col("length") >= _PASSAGE_LENGTH).select(
            "node", "length", F.explode(passages).alias("text")
        )
        # Salt the hash so a family id does not collide with the node id of a line with the same text.
        .select("node", "length", F.xxhash64(F.lit("passage"), "text").alias("passage"))
    )


def _length_tier(similarity: float) -> Column:
    """Return a line's log-scale length tier. Linked lines fall in the same or adjacent tiers."""
    return F.floor(F.log("length") / math.log(1.01 / similarity))


def _orient_families(lines: DataFrame) -> DataFrame:
    """Reverse text in families with more distinct suffixes than prefixes, so comparisons exit early."""
    distinct_prefixes, distinct_suffixes = (
        F.approx_count_distinct(slice_fn("normal", F.lit(_PASSAGE_LENGTH)), 0.2)
        for slice_fn in (F.left, F.right)
    )
    reverse_flags = lines.groupBy("family").agg(
        (distinct_suffixes > distinct_prefixes).alias("turn")
    )
    oriented_text = F.when(F.col("turn"), F.reverse("normal")).otherwise(
        F.col("normal")
    )
    return lines.join(reverse_flags, "family").select(
        "family", "node", "root", "length", "edits", oriented_text.alias("normal")
    )
