"""Tests validating models against reference solutions and holdout data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidloom.models import queries
from bidloom.models.forecast import forecast_week
from bidloom.models.revenue import fit_revenue
from bidloom.models.segments import RATES, segment_traders
from bidloom.models.timeout_risk import fit_timeout_risk, filter_valid_records
from bidloom.operators.cleaning import clean
from bidloom.tables import load_clean_bids
from tests.support import assert_rows, make_raw_df, utc

FIRST_DAY = date(2025, 2, 3)
LAST_DAY = date(2025, 3, 23)
REVENUE_SCHEMA = (
    "exchange string, requests long, bids long, timeouts long, revenue double"
)
RISK_SCHEMA = (
    "exchange string, device string, avg_time double, requests long, timeouts long"
)


def compute_max_abs_error(model, df) -> float:
    return (
        model.score(df)
        .agg(F.expr("max(abs(p_timeout - timeouts / requests))"))
        .first()[0]
    )


def test_regression_matches_numpy_least_squares(spark, any_dir):
    columns = ["requests", "bids", "timeouts", "revenue"]
    df = (
        load_clean_bids(spark, any_dir)
        .select("exchange", *columns)
        .dropna(subset=columns)
    )
    groups = {}
    for exchange, *values in df.collect():
        if math.isfinite(values[-1]):
            groups.setdefault(exchange, []).append([1, *values])
    expected = []
    for exchange, rows in groups.items():
        if len(rows) >= 30:
            x = np.array(rows)[:, :-1]
            y = np.array(rows)[:, -1]
            scale = np.abs(x).max(axis=0)
            coefficients = np.linalg.lstsq(x / scale, y)[0] / scale
            r2 = 1 - np.var(y - x @ coefficients) / np.var(y)
            expected.append((exchange, len(rows), *coefficients.tolist(), float(r2)))
    assert_rows(queries.revenue_regression(spark, any_dir), expected)


def test_regression_handles_collinear_and_constant_columns(spark):
    rng = random.Random(5)
    points = [
        (rng.randrange(90), rng.randrange(50), rng.randrange(9)) for _ in range(30)
    ]
    rows = [
        *(("exact", a, b, c, 1.0 + 2 * a - 3 * b + c / 2) for a, b, c in points),
        *(("dependent", 3 * b + 7 * c + 1, b, c, a / 7) for a, b, c in points),
        *(("fixed predictor", a, b, 3, c / 7) for a, b, c in points),
        *((None, a, b, c, 0.1) for a, b, c in points),
        *(("too few", a, b, c, a / 7) for a, b, c in points[:29]),
        ("too few", 1, 1, 1, math.inf),
    ]
    expected = [
        ("exact", 30, 1.0, 2.0, -3.0, 0.5, 1.0),
        ("dependent", 30, *[None] * 5),
        ("fixed predictor", 30, *[None] * 5),
        (None, 30, 0.1, 0.0, 0.0, 0.0, None),
    ]
    assert_rows(
        fit_revenue(spark.createDataFrame(rows, REVENUE_SCHEMA).repartition(7)),
        expected,
    )


def test_collinearity_detection_is_robust_to_single_outlier(spark):
    rng = random.Random(5)
    points = [
        (rng.randrange(90), rng.randrange(50), rng.randrange(9)) for _ in range(100)
    ]
    outliers = [
        (10**5, 5 * 10**4, 10**4),
        (10**6, 5 * 10**5, 10**5),
        (3 * 10**9, 10**9, 3),
    ]
    rows, expected = [], []
    for outlier in outliers:
        for a, b, c in [*points, outlier]:
            rows.append((f"exact {outlier}", a, b, c, 1.0 + 2 * a + 3 * b + c / 2))
            rows.append((f"dependent {outlier}", a, b, a - b + 1, c / 7))
        expected.append((f"exact {outlier}", 101, 1.0, 2.0, 3.0, 0.5, 1.0))
        expected.append((f"dependent {outlier}", 101, *[None] * 5))
    assert_rows(fit_revenue(spark.createDataFrame(rows, REVENUE_SCHEMA)), expected)


def test_regression_handles_extreme_values(spark):
    rows = [("A", 2**63 - n**3, n, n % 7, n / 3) for n in range(1, 31)]
    rows += [("B", n * n, n, n % 7, n * 1e300) for n in range(30)]
    fits = fit_revenue(spark.createDataFrame(rows, REVENUE_SCHEMA)).collect()
    assert [row.records for row in fits] == [30, 30]


def test_segments_are_compact_and_deterministic(spark, data_dir):
    segments_df = queries.trader_segments(spark, data_dir)
    segments_pdf = segments_df.toPandas()
    rates = segments_pdf[list(RATES)].to_numpy()
    labels = segments_pdf["segment"].to_numpy()
    points = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (points**2).sum()
    assert_rows(
        segment_traders(load_clean_bids(spark, data_dir).repartition(9)), segments_df
    )


@pytest.mark.parametrize("bids", [[5], [5, 5, 5], [1, 9], [0] * 40 + [1, 2, 10**6]])
def test_segmentation_handles_few_distinct_feature_vectors(spark, bids):
    df = make_raw_df(
        spark, [{"traderid": i, "bids": count} for i, count in enumerate(bids)]
    )
    segments = [row.segment for row in segment_traders(clean(df)).collect()]
    assert len(segments) == len(bids)
    assert len(set(segments)) == len(set(bids))


def test_timeout_risk_outperforms_base_rate_on_holdout(spark, data_dir):
    valid_df = filter_valid_records(load_clean_bids(spark, data_dir))
    train_df = valid_df.where(F.col("datetime") < utc("2025-03-17"))
    base_rate = train_df.agg(F.sum("timeouts") / F.sum("requests")).first()[0]
    scored_pdf = queries.timeout_risk(spark, data_dir).toPandas()

    def log_loss(prob) -> float:
        non_timeouts = scored_pdf["requests"] - scored_pdf["timeouts"]
        return -(
            scored_pdf["timeouts"] * np.log(prob) + non_timeouts * np.log(1 - prob)
        ).sum()

    assert (
        len(scored_pdf)
        == valid_df.where(F.col("datetime") >= utc("2025-03-17")).count()
    )
    assert log_loss(scored_pdf["p_timeout"]) <= 0.95 * log_loss(base_rate)


def test_timeout_risk_recovers_known_effects(spark):
    rows = [
        (exchange, device, latency, 10**6, round(10**6 * odds / (1 + odds)))
        for exchange, exchange_odds in (("A", 1), ("B", 3))
        for device, device_odds in (("C", 1), ("D", 0.5))
        for latency in (64.0, 128.0, 512.0, 2048.0)
        if (odds := exchange_odds * device_odds * latency / 2000)
    ]
    df = spark.createDataFrame(rows, RISK_SCHEMA)
    assert compute_max_abs_error(fit_timeout_risk(df), df) < 0.001


def test_timeout_risk_fits_low_volume_exchanges_at_high_cardinality(spark):
    rows = [(f"X{n}", "C", 100.0, 10**6, 10**5 + 500 * n) for n in range(400)]
    rows += [("calm", "C", 100.0, 10**4, 200), ("", "C", 100.0, 10**4, 5000)]
    df = spark.createDataFrame([*rows, (None, "C", 100.0, 10**4, 7000)], RISK_SCHEMA)
    assert compute_max_abs_error(fit_timeout_risk(df), df) < 0.01


def test_timeout_risk_weights_requests_equally_regardless_of_group_size(spark):
    groups = [
        ("A", "C", 10**7, 10**6),
        ("A", "D", 10**5, 9 * 10**4),
        ("B", "C", 10**5, 8 * 10**4),
    ]
    rows = [
        (a, b, 100.0, n, timeouts)
        for a, b, n, timeouts in [*groups, ("B", "D", 10**5, 10**4)]
    ]
    df = spark.createDataFrame(rows, RISK_SCHEMA)
    scored_df = fit_timeout_risk(df).score(df)
    expected, actual = scored_df.agg(
        F.expr("sum(p_timeout * requests)"), F.sum("timeouts")
    ).first()
    assert expected == pytest.approx(actual, rel=0.001)


@pytest.mark.parametrize("avg_time", [None, 200.0])
def test_timeout_risk_is_robust_to_high_volume_outlier(spark, data_dir, avg_time):
    columns = ("exchange", "device", "avg_time", "requests", "timeouts")
    valid_df = filter_valid_records(load_clean_bids(spark, data_dir)).select(*columns)
    largest_group_df = (
        valid_df.groupBy(*columns[:2]).count().orderBy(F.desc("count")).limit(1)
    )
    half_total = valid_df.agg(F.sum("requests")).first()[0] // 2
    outlier_df = largest_group_df.select(
        *columns[:2], F.lit(avg_time), F.lit(half_total), F.lit(0)
    )
    baseline_model = fit_timeout_risk(valid_df, flood_share=0.02)
    outlier_model = fit_timeout_risk(valid_df.union(outlier_df), flood_share=0.02)
    scored_df = outlier_model.score(baseline_model.score(valid_df, "usual"), "flooded")
    assert scored_df.agg(F.expr("avg(abs(flooded - usual))")).first()[0] < 0.01


@pytest.mark.parametrize("timeouts", [[], [0, 0], [10], [0, 3, 10]])
def test_timeout_risk_scores_edge_cases_with_degenerate_training_data(spark, timeouts):
    model = fit_timeout_risk(
        clean(make_raw_df(spark, [{"timeouts": n} for n in timeouts]))
    )
    edge_cases = [
        {"avg_time": text} for text in (None, "NaN", "Infinity", "-Infinity", "0", "-5")
    ]
    df = clean(
        make_raw_df(spark, [*edge_cases, {"exchange": None, "device": "unseen"}])
    )
    assert [0 < row.p_timeout < 1 for row in model.score(df).collect()] == [True] * 7


def test_forecast_outperforms_seasonal_naive_baseline_without_data_leakage(
    spark, data_dir
):
    forecast_df = queries.daily_bids_forecast(spark, data_dir)
    errors = (
        F.sum(F.abs(F.col(c) - F.col("actual_bids"))) for c in forecast_df.columns[-2:]
    )
    baseline_error, forecast_error = forecast_df.agg(*errors).first()
    assert forecast_error < baseline_error

    history_df = load_clean_bids(spark, data_dir).where(
        F.col("datetime") < utc("2025-03-24")
    )
    history_only_forecast_df = forecast_week(history_df, FIRST_DAY, LAST_DAY)
    assert_rows(
        history_only_forecast_df.drop("actual_bids"), forecast_df.drop("actual_bids")
    )


def test_forecast_tracks_level_shift_and_fills_missing_days(spark):
    def make_record(exchange: str | None, day: int, bids: int) -> dict:
        return {
            "exchange": exchange,
            "datetime": str(FIRST_DAY + timedelta(day)),
            "bids": bids,
        }

    records = [
        *(make_record("grown", day, 100 if day < 28 else 1000) for day in range(56)),
        *(make_record("refunds", day, -5) for day in range(49)),
        *(
            make_record("once", 43, 7),
            make_record("too new", 50, 7),
            make_record("too old", -1, 7),
        ),
        make_record(None, 10, 7),
    ]
    forecast_df = forecast_week(clean(make_raw_df(spark, records)), FIRST_DAY, LAST_DAY)
    rows = forecast_df.sort("day").collect()
    level_shift_rows, refund_rows, sparse_rows = (
        [row for row in rows if row.exchange == name]
        for name in ("grown", "refunds", "once")
    )
    assert len(rows) == 21
    assert [row.forecast_bids for row in level_shift_rows] == pytest.approx(
        [1000] * 7, rel=0.01
    )
    assert [row.forecast_bids for row in refund_rows] == [0] * 7
    assert [(row.actual_bids, row.last_week_bids) for row in sparse_rows[:3]] == [
        (0, 0),
        (0, 7),
        (0, 0),
    ]


@pytest.mark.parametrize("burst_day", [10, 38, 45])
def test_forecast_is_robust_to_single_spike(spark, burst_day):
    records = [
        {
            "datetime": str(FIRST_DAY + timedelta(day)),
            "bids": 5000 if day == burst_day else 100,
        }
        for day in range(49)
    ]
    forecast_df = forecast_week(clean(make_raw_df(spark, records)), FIRST_DAY, LAST_DAY)
    normal_rows = forecast_df.where(F.col("last_week_bids") == 100).collect()
    assert len(normal_rows) >= 6
    assert [row.forecast_bids for row in normal_rows] == pytest.approx(
        [100] * len(normal_rows)
    )
