"""Clustering of similar items without comparing all pairs in each candidate bucket.

Each item is first compared with one hub in each of its buckets, which connects most of a group of
near-duplicates at linear cost. Any other pair matters only if its items are still in different
components, in which case at least one is unmatched, meaning outside its hub's component. Only
unmatched items are therefore compared with the rest of their bucket. The resulting components are
identical to those of an all-pairs comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.scratch import stored, stored_result
from bidloom.operators.components import connected_nodes

CandidatePredicate = Callable[[Column, Column], Column]

# Target number of members per salt in the bucket self-join, so large buckets do not cause skew.
_MEMBERS_PER_SALT = 512


@stored_result
def linked_groups(
    postings: DataFrame,
    plausible: CandidatePredicate,
    verified: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the smallest node in its component.

    ``postings`` has a ``bucket`` column and an ``entry`` struct with a ``node`` field. Matching
    nodes must share a bucket in which their entries satisfy ``plausible``; the smallest entry in a
    bucket is its hub. ``verified`` filters distinct pairs of nodes ``a`` and ``b`` to the true
    matches, preserving any other columns.
    """
    members = _bucket_members(postings)
    roots = connected_nodes(
        verified(_hub_candidate_pairs(members, plausible).distinct()), "a", "b"
    )

    remaining_pairs = stored(_cross_component_pairs(members, roots, plausible), "pairs")
    if remaining_pairs.isEmpty():
        return roots
    merged = connected_nodes(verified(remaining_pairs), "root_a", "root_b")
    remapped = roots.join(merged.toDF("root", "merged"), "root", "left")
    return remapped.select(
        "node", F.coalesce("merged", "root").alias("root")
    ).unionByName(merged)


def find_candidate_pairs(
    postings: DataFrame, plausible: CandidatePredicate
) -> DataFrame:
    """Return all candidate pairs ``a`` < ``b``, for callers that need edges, not just groups."""
    members = _bucket_members(postings)
    empty_roots = members.selectExpr("entry.node", "entry.node AS root").limit(0)
    member_pairs = _cross_component_pairs(members, empty_roots, plausible).select(
        "a", "b"
    )
    return _hub_candidate_pairs(members, plausible).union(member_pairs).distinct()


def _bucket_members(postings: DataFrame) -> DataFrame:
    """Return the non-hub postings, each with its bucket's ``hub`` and size (``crowd``)."""
    hubs = postings.groupBy("bucket").agg(
        F.min("entry").alias("hub"), F.count("*").alias("crowd")
    )
    members = postings.join(stored(hubs.filter("crowd > 1"), "hubs"), "bucket")
    return stored(members.filter("entry.node != hub.node"), "members")


def _hub_candidate_pairs(
    members: DataFrame, plausible: CandidatePredicate
) -> DataFrame:
    return members.filter(plausible(F.col("entry"), F.col("hub"))).select(
        F.least("entry.node", "hub.node").alias("a"),
        F.greatest("entry.node", "hub.node").alias("b"),
    )


def _cross_component_pairs(
    members: DataFrame, roots: DataFrame, plausible: CandidatePredicate
) -> DataFrame:
    """Return the candidate pairs that would merge two of the current components."""
    labelled = (
        members.select(
            "bucket", "entry", "crowd", "entry.node", F.col("hub.node").alias("hub")
        )
        .join(roots, "node", "left")
        .join(roots.toDF("hub", "hub_root"), "hub", "left")
        .select(
            "bucket",
            "entry",
            F.coalesce("root", "node").alias("root"),
            F.coalesce("hub_root", "hub").alias("hub_root"),
            F.ceil(F.col("crowd") / _MEMBERS_PER_SALT).alias("lanes"),
        )
    )
    labelled = stored(labelled, "labelled")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    unmatched = (
        labelled.filter("root != hub_root").withColumn("lane", all_salts).alias("stray")
    )
    salted = labelled.withColumn(
        "lane", F.pmod(F.xxhash64("entry.node"), "lanes")
    ).alias("other")
    # A pair of unmatched members appears in both orders, so keep only one.
    pair_filter = F.expr("other.root = other.hub_root OR stray.root < other.root")
    endpoints = [
        F.struct(f"{side}.entry.node", f"{side}.root") for side in ("stray", "other")
    ]
    return (
        unmatched.join(salted, ["bucket", "lane"])
        .filter(pair_filter & plausible(F.col("stray.entry"), F.col("other.entry")))
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .select("a.*", "b.*")
        .toDF("a", "root_a", "b", "root_b")
        .distinct()
    )
