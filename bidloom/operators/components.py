"""Connected components using alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges
always point from a node to a smaller one. Each iteration applies pointer jumping and selects one
parent per node, so paths shrink geometrically and the number of edges never grows.
"""

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.operators.skew import SALT_BUCKETS, lane
from bidloom.storage import scratch_table

_POINTER_JUMPS_PER_PASS = 3


def connected_members(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Find the components of members connected transitively by shared ``group_col`` values.

    Neither column may be null. Returns ``member_col`` and ``root``, the smallest member of its
    component, for every member that is not itself a root.
    """
    initial_edges = (
        _link_siblings(memberships, group_col, member_col, SALT_BUCKETS)
        .filter(F.col("sibling") < F.col(member_col))
        .select(F.col(member_col).alias("node"), F.col("sibling").alias("parent"))
    )
    return _find_roots(initial_edges, SALT_BUCKETS).withColumnRenamed(
        "node", member_col
    )


def connected_nodes(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``node`` and ``root``, as in ``connected_members``, for edges with no self-loops."""
    edges = pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = scratch_table(edges, "links")
    # For n edges, sqrt(n) salt buckets cap each bucket and a node's bucket minima at sqrt(n) rows.
    return _find_roots(edges, max(isqrt(edges.count()), 1))


def _find_roots(edges: DataFrame, num_buckets: int) -> DataFrame:
    edges = scratch_table(_select_min_parent(edges, num_buckets), "links")
    while not _has_converged(edges):
        edges = scratch_table(
            _select_min_parent(_jump_pointers(edges), num_buckets), "links"
        )
    return edges.select("node", F.col("parent").alias("root"))


def _link_siblings(
    df: DataFrame, group_col: str, member_col: str, num_buckets: int
) -> DataFrame:
    """Assign each distinct pair a smaller ``sibling`` in its group; the smallest gets itself.

    Members point to the minimum of their salt bucket, and only those minima are shuffled together
    to find the group minimum. A group of any size is thus connected by one edge per member.
    """
    bucket_window = Window.partitionBy(group_col, lane(member_col, lanes=num_buckets))
    is_bucket_min = F.col(member_col) == F.col("sibling")
    minima_window = Window.partitionBy(
        group_col, F.when(~is_bucket_min, F.col(member_col))
    )
    return (
        df.select(group_col, member_col)
        .distinct()
        .withColumn("sibling", F.min(member_col).over(bucket_window))
        .withColumn("sibling", F.min("sibling").over(minima_window))
    )


def _select_min_parent(edges: DataFrame, num_buckets: int) -> DataFrame:
    """Mark each node's smallest parent as ``chosen`` and connect its other parents to that one."""
    is_min_parent = F.col("parent") == F.col("sibling")
    return _link_siblings(edges, "node", "parent", num_buckets).select(
        F.when(is_min_parent, F.col("node")).otherwise(F.col("parent")).alias("node"),
        F.col("sibling").alias("parent"),
        is_min_parent.alias("chosen"),
    )


def _grandparents(edges: DataFrame) -> DataFrame:
    return edges.filter("chosen").select(
        F.col("node").alias("parent"), F.col("parent").alias("grandparent")
    )


def _jump_pointers(edges: DataFrame) -> DataFrame:
    """Redirect edges to higher ancestors. AQE handles join skew from high-degree parents."""
    grandparents = _grandparents(edges)
    for _ in range(_POINTER_JUMPS_PER_PASS):
        edges = edges.join(grandparents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge, pointing directly to a root."""
    is_unresolved = ~F.col("chosen") | F.col("grandparent").isNotNull()
    return (
        edges.join(_grandparents(edges), "parent", "left")
        .filter(is_unresolved)
        .isEmpty()
    )
