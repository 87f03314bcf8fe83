"""Tests comparing sketch and sampling estimates with exact results on the sample tables."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import isfinite

import pytest
from pyspark.sql import functions as F

from bidloom.operators.queries import stratified_bid_sample
from bidloom.plans.queries import approx_rolling_reach
from bidloom.reports import queries
from bidloom.reports.reach import (
    estimate_daily_reach,
    build_daily_trader_sketches,
    estimate_rolling_reach,
)
from bidloom.tables import load_clean_bids, load_table
from tests.support import collect_rows, utc


def collect_values_by_day_and_exchange(
    spark, data_dir: str, column: str
) -> dict[tuple, list]:
    groups = defaultdict(list)
    df = load_clean_bids(spark, data_dir).select("datetime", "exchange", column)
    for timestamp, exchange, value in collect_rows(df):
        groups[timestamp and timestamp.date().isoformat(), exchange].append(value)
    return groups


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_distinct_traders_is_within_tolerance(spark, any_dir):
    groups = collect_values_by_day_and_exchange(spark, any_dir, "traderid")
    result = queries.approx_distinct_traders(spark, any_dir).collect()
    assert len(result) == len(groups)
    for day, exchange, record_count, trader_count in result:
        assert record_count == len(groups[day, exchange])
        assert_close_count(trader_count, len(set(groups[day, exchange]) - {None}))


def test_hll_sketch_is_compact_and_accurate_at_high_cardinality(spark):
    traders_df = spark.range(500_000).toDF("traderid")
    df = traders_df.withColumns(
        {"exchange": F.lit("X"), "datetime": F.lit(utc("2025-03-03"))}
    )
    sketches_df = build_daily_trader_sketches(df)
    size, estimate = sketches_df.select(
        F.length("sketch"), F.hll_sketch_estimate("sketch")
    ).first()
    assert size < 17_000
    assert_close_count(estimate, 500_000)


def test_reach_estimates_are_independent_of_order_duplicates_and_partitioning(spark):
    traders_df = spark.range(20_000, numPartitions=1).toDF("traderid")
    bids_df = traders_df.withColumns(
        {"exchange": F.lit("X"), "datetime": F.lit(utc("2025-03-03"))}
    )
    variants = (
        bids_df,
        bids_df.sortWithinPartitions(F.desc("traderid")),
        bids_df.union(bids_df),
    )
    daily = {estimate_daily_reach(df).first().traders for df in variants}
    weekly = {
        estimate_rolling_reach(build_daily_trader_sketches(df)).first().traders_7d
        for df in variants
    }
    assert len(daily | weekly) == 1


def test_approx_rolling_reach_is_within_tolerance(spark, any_dir):
    groups = collect_values_by_day_and_exchange(spark, any_dir, "traderid")
    active = {
        key: ids
        for key, values in groups.items()
        if key[0] and (ids := {*values} - {None})
    }
    result = approx_rolling_reach(spark, any_dir).collect()
    assert Counter((row.day, row.exchange) for row in result) == Counter(active.keys())
    for exchange, day, days_with_data, trader_count in result:
        keys = [
            (str(date.fromisoformat(day) - timedelta(lag)), exchange)
            for lag in range(7)
        ]
        daily_trader_ids = [active[key] for key in keys if key in active]
        assert days_with_data == len(daily_trader_ids)
        assert_close_count(trader_count, len(set().union(*daily_trader_ids)))


def test_approx_latency_quantiles_are_within_rank_error(spark, any_dir):
    groups = {
        key: finite
        for key, values in collect_values_by_day_and_exchange(
            spark, any_dir, "avg_time"
        ).items()
        if key[0]
        and (finite := sorted(v for v in values if v is not None and isfinite(v)))
    }
    result = queries.approx_latency_quantiles(spark, any_dir).collect()
    assert len(result) == len(groups)
    for day, exchange, record_count, *estimates in result:
        values, rank_tolerance = groups[day, exchange], 0.001 * record_count + 1
        assert record_count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                bisect_left(values, estimate)
                <= quantile * record_count + rank_tolerance
            )
            assert (
                bisect_right(values, estimate)
                >= quantile * record_count - rank_tolerance
            )


def test_approx_heavy_traders_are_within_error_bounds(spark, data_dir):
    trader_ids_df = (
        load_table(spark, data_dir, "bid_records").select("traderid").dropna()
    )
    counts = Counter(row.traderid for row in trader_ids_df.collect())
    result = queries.approx_heavy_traders(spark, data_dir).collect()
    heavy_hitters = {
        trader for trader, count in counts.items() if count >= 0.005 * counts.total()
    }
    assert heavy_hitters <= {row.traderid for row in result}
    for trader, estimate, total in result:
        assert total == counts.total()
        assert counts[trader] >= 0.004 * total
        assert abs(estimate - counts[trader]) <= 0.001 * total


def test_stratified_sample_is_representative_of_each_exchange(spark, data_dir):
    bids_df = load_table(spark, data_dir, "bid_records")
    sample_df = stratified_bid_sample(spark, data_dir)
    assert sample_df.drop("weight").exceptAll(bids_df).isEmpty()

    predicates = [
        F.col("device").eqNullSafe("Handset"),
        F.col("arrived_at") < utc("2025-03-01"),
    ]
    shares = [F.avg(predicate.cast("double")) for predicate in predicates]
    population_stats_df = bids_df.groupBy("exchange").agg(F.count("*"), *shares)
    expected = {row[0]: row[1:] for row in population_stats_df.collect()}
    actual = (
        sample_df.groupBy("exchange")
        .agg(F.count("*"), F.sum("weight"), *shares)
        .collect()
    )
    assert len(actual) == len(expected)
    for exchange, sample_size, weight, *sample_shares in actual:
        stratum_size, *true_shares = expected[exchange]
        assert (sample_size, weight) == (
            min(stratum_size, 200),
            pytest.approx(stratum_size),
        )
        assert sample_shares == pytest.approx(true_shares, abs=0.15)
