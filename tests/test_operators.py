"""Tests comparing generic operators with brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from bidloom.operators.components import connected_members
from bidloom.operators.frequent import frequent_values
from bidloom.operators.ranking import top_n_per_group, descending_order
from bidloom.operators.sampling import stratified_sample
from bidloom.operators.skew import with_group_totals, with_running_totals
from bidloom.operators.statistics import exact_percentiles, sigma_clip
from bidloom.reports.overlap import compute_trader_overlap
from bidloom.session import session_settings
from tests.support import assert_rows, collect_rows


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large ones do."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_grouped_df(spark, groups: dict):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return spark.createDataFrame(rows, "key string, number double")


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group(spark, limit):
    groups = {"large": range(3000), None: range(2)}
    rows = [(key, i % 7, i) for key, ids in groups.items() for i in ids]
    df = spark.createDataFrame(rows, "key string, score long, id long")
    expected = [
        (key, i % 7, i, rank)
        for key, ids in groups.items()
        for rank, i in enumerate(
            sorted(ids, key=lambda i: (-(i % 7), i))[:limit], start=1
        )
    ]
    assert_rows(
        top_n_per_group(df, ["key"], descending_order("score", "id"), limit), expected
    )


def test_running_and_group_totals_span_partitions(spark):
    groups = {
        "large": [float(i) for i in range(-100, 400)],
        None: [1.0, 2.0],
        "one": [5.0],
    }
    df = make_grouped_df(spark, groups)
    totals = {"total": F.col("number")}
    expected = [
        (key, value, running_total, sum(values))
        for key, values in groups.items()
        for value, running_total in zip(values, accumulate(values), strict=True)
    ]
    assert_rows(with_running_totals(df, ["key"], [F.col("number")], totals), expected)
    expected_group_totals = [(key, value, total) for key, value, _, total in expected]
    assert_rows(
        with_group_totals(df, ["key"], totals, spread_by="number"),
        expected_group_totals,
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(1)
    groups = {
        str(n): [float(rng.randrange(-50, 400)) for _ in range(n)]
        for n in (1, 2, 100, 999)
    }
    percentiles = (1, 7, 50, 99, 100)
    expected = [
        (
            key,
            len(values),
            *(sorted(values)[-(-p * len(values) // 100) - 1] for p in percentiles),
        )
        for key, values in groups.items()
    ]
    df = make_grouped_df(spark, {**groups, None: [None, math.nan, -math.inf]})
    assert_rows(exact_percentiles(df, ["key"], "number", percentiles), expected)


def reference_sigma_clip(values: list[float], max_passes: int) -> tuple:
    inliers, passes = [Fraction(value) for value in values], 0
    while passes < max_passes:
        mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
        next_inliers = [
            value for value in inliers if (value - mean) ** 2 <= 9 * variance
        ]
        if next_inliers == inliers:
            break
        inliers, passes = next_inliers, passes + 1
    return (
        len(values),
        len(inliers),
        passes,
        float(statistics.mean(inliers)),
        statistics.pstdev(inliers),
    )


def test_sigma_clip_matches_exact_arithmetic(spark):
    rng = random.Random(2)
    groups = {
        None: [round(rng.lognormvariate(5, 0.5)) / 4 for _ in range(2000)],
        "single": [7.0],
        "equal": [0.1] * 7,
        "exactly on the limit": [100.1] * 9 + [733.3],
        "just beyond it": [100.1] * 10 + [733.3],
        "far from zero": [1e9 + i % 3 for i in range(50)] + [1e9 + 40],
        "one enormous outlier": [1e15] + [i / 7 for i in range(20)],
        "both sides": [-1e6, 1e6] + [float(i % 5) for i in range(60)],
        "never settles": [1.0, 2.0] * 10 + [20.0**power for power in range(1, 14)],
    }
    actual = sigma_clip(
        make_grouped_df(spark, groups), ["key"], "number", sigmas=3, max_passes=10
    )
    assert_rows(
        actual,
        [(key, *reference_sigma_clip(values, 10)) for key, values in groups.items()],
    )


def find_component_roots(memberships: list[tuple[int, str]]) -> list[tuple[int, int]]:
    neighbours = defaultdict(list)
    for member, shared_key in memberships:
        neighbours[member].append(shared_key)
        neighbours[shared_key].append(member)
    members = sorted({member for member, _ in memberships})
    roots = {}
    for start in members:
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack.extend(neighbours[node])
    return [(member, roots[member]) for member in members if roots[member] != member]


def test_connected_components_handle_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1400), 400)
    memberships = [
        *((i + step, f"sorted{i}") for i in range(-200, 200) for step in (0, 1)),
        *((shuffled[i + step], f"shuffled{i}") for i in range(399) for step in (0, 1)),
        *((member, "hub") for member in range(2000, 5000)),
        *((member, f"spoke{i}") for i in range(5000, 8000) for member in (i, 8000)),
        *(
            (rng.randrange(9000, 9600), f"random{rng.randrange(500)}")
            for _ in range(700)
        ),
        (20_000, "alone"),
    ]
    df = spark.createDataFrame(memberships, "member long, shared string")
    assert_rows(
        connected_members(df, "member", "shared"), find_component_roots(memberships)
    )


def test_trader_overlap_when_exchanges_and_sets_exceed_block_size(spark):
    rng = random.Random(4)
    pairs = {
        (f"X{rng.randrange(700)}", trader) for trader in range(3000) for _ in range(3)
    }
    traders_by_exchange = defaultdict(set)
    for exchange, trader in pairs:
        traders_by_exchange[exchange].add(trader)
    expected = [
        (name_a, name_b, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (name_a, a), (name_b, b) in combinations(
            sorted(traders_by_exchange.items()), 2
        )
        if a & b
    ]
    df = spark.createDataFrame(list(pairs), "exchange string, traderid long")
    assert_rows(compute_trader_overlap(df), expected)


@pytest.mark.parametrize("heavy_first", [True, False])
def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(
    spark, heavy_first
):
    total = 400_000
    true_counts = {-1: total // 3, -2: total // 200, -3: total // 250 - 1}
    frequent_df = spark.createDataFrame(list(true_counts.items()), "id long, n int")
    frequent_df = frequent_df.select(F.explode(F.array_repeat("id", "n")).alias("id"))
    rare_df = spark.range(total - sum(true_counts.values()))
    df = (
        frequent_df.union(rare_df) if heavy_first else rare_df.union(frequent_df)
    ).coalesce(2)
    actual = frequent_values(
        df.union(spark.sql("SELECT NULL")), "id", 0.005, 0.001
    ).collect()
    assert {row.id for row in actual} == {-1, -2}
    for value, estimate, reported_total in actual:
        assert abs(estimate - true_counts[value]) <= total / 1000
        assert reported_total == total


def test_stratified_sample_sizes_weights_and_determinism(spark):
    rows = [("large", i) for i in range(400)] + [(None, 1), (None, 1), (None, None)]
    rows += [("copies", 1)] * 300 + [("pairs", i // 2) for i in range(60)]
    df = spark.createDataFrame(rows, "stratum string, value long")
    sample = collect_rows(stratified_sample(df, ["stratum"], 50))
    sizes = Counter((stratum, weight) for stratum, _, weight in sample)
    assert sizes == {
        ("large", 8.0): 50,
        ("copies", 6.0): 50,
        ("pairs", 1.2): 50,
        (None, 1.0): 3,
    }
    assert Counter(row[:2] for row in sample) <= Counter(rows)
    assert_rows(stratified_sample(df.repartition(7), ["stratum"], 50), sample)
    assert Counter(
        collect_rows(stratified_sample(df, ["stratum"], 50, seed=1))
    ) != Counter(sample)


def test_stratified_sample_is_independent_of_sort_rows(spark):
    df = spark.range(30_000).select(
        (F.col("id") % 3 > 0).alias("stratum"), F.col("id") % 20_000
    )
    df = df.toDF("stratum", "value")
    sample_df = stratified_sample(df, ["stratum"], 40)
    assert_rows(stratified_sample(df, ["stratum"], 40, sort_rows=1), sample_df)


def test_duplicate_and_unique_rows_have_equal_inclusion_probability(spark):
    num_strata = 600
    stratum_size = 30
    num_copies = 10
    sample_size = 6
    df = spark.range(num_strata * stratum_size).select(
        (F.col("id") % num_strata).alias("stratum"),
        F.greatest(F.floor(F.col("id") / num_strata) - num_copies + 1, F.lit(0)).alias(
            "value"
        ),
    )
    sample_df = stratified_sample(df, ["stratum"], sample_size)
    counts_df = sample_df.groupBy("stratum").agg(F.count_if(sample_df.value == 0))
    duplicate_counts = [row[1] for row in counts_df.collect()]
    p = num_copies / stratum_size
    hypergeometric_variance = (
        sample_size * p * (1 - p) * (stratum_size - sample_size) / (stratum_size - 1)
    )
    assert statistics.mean(duplicate_counts) == pytest.approx(sample_size * p, abs=0.15)
    assert statistics.variance(duplicate_counts) == pytest.approx(
        hypergeometric_variance, abs=0.2
    )
