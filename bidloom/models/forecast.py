"""One-week forecast of daily bids per exchange."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.periods import DAYS_PER_WEEK, utc_date
from bidloom.operators.relational import where_parsed
from bidloom.storage import checkpoint

_LONG_TERM_WEEKS = 8
_SCORED_WEEKS = 2

# Fraction of the latest week-over-week change that is expected to continue.
_TREND_DAMPING = 0.5


def forecast_week(bids: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Forecast the week following the history from ``first_day`` to ``last_day``, inclusive.

    The forecast is an ensemble of four candidates: seasonal naive (the same day last week), and a
    weekday profile scaled by the long-term level, last week's level or its damped trend. Each uses
    only earlier weeks, so it can be backtested on the end of the history. Candidates are weighted
    per exchange by their inverse squared backtest error. Medians make the levels, profile and
    errors robust to a single spike. ``actual_bids`` and ``last_week_bids`` are included for
    comparison.
    """
    daily_df = checkpoint(_daily_bids(bids, first_day, last_day))
    history_df = daily_df.filter(F.col("day") <= last_day)
    exchange_window = Window.partitionBy("exchange")

    def forecast_from_weeks(first_week: int, last_week: int) -> Column:
        lookback_window = exchange_window.orderBy("week").rangeBetween(
            first_week, last_week
        )
        level = F.percentile_approx(F.try_divide("bids", "profile"), 0.5).over(
            lookback_window
        )
        return F.zeroifnull(level * F.col("profile"))

    recent = forecast_from_weeks(-1, -1)
    candidates = {
        "last_week": F.lag("bids", DAYS_PER_WEEK, 0).over(
            exchange_window.orderBy("day")
        ),
        "long_run": forecast_from_weeks(-_LONG_TERM_WEEKS, -1),
        "recent": recent,
        "trend": recent + _TREND_DAMPING * (recent - forecast_from_weeks(-2, -2)),
    }
    is_backtest_week = F.col("week").between(-_SCORED_WEEKS, -1)

    def weight(candidate: str) -> Column:
        squared_error = F.when(
            is_backtest_week, F.pow(F.col(candidate) - F.col("bids"), 2)
        )
        return 1 / (1 + F.median(squared_error).over(exchange_window))

    ensemble = sum(F.col(name) * weight(name) for name in candidates) / sum(
        map(weight, candidates)
    )
    return (
        daily_df.join(_weekday_profile(history_df), "weekday", "left")
        .withColumns(candidates)
        .withColumn("forecast_bids", F.greatest(ensemble, F.lit(0.0)))
        .filter(F.col("day") > last_day)
        .select(
            "exchange",
            F.col("day").cast("string"),
            F.col("bids").alias("actual_bids"),
            F.col("last_week").alias("last_week_bids"),
            "forecast_bids",
        )
    )


def _daily_bids(bids: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Sum bids for every history and forecast day, for each exchange seen in the history.

    Missing days are zero-filled. The forecast is ``week`` 0 and earlier weeks are negative.
    """
    forecast_end = last_day + timedelta(days=DAYS_PER_WEEK)
    day = utc_date(F.col("datetime"))
    valid_df = bids.filter(F.col("exchange").isNotNull() & F.col("bids").isNotNull())
    date_spine = F.transform(
        F.sequence(F.lit(0), F.lit((forecast_end - first_day).days)),
        lambda offset: F.date_add(F.lit(first_day), offset),
    )
    return (
        where_parsed(valid_df, day.between(first_day, forecast_end))
        .groupBy("exchange", day.alias("day"))
        .agg(F.sum("bids").alias("bids"))
        .groupBy("exchange")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "bids"))).alias(
                "bids_by_day"
            )
        )
        .filter(F.array_min(F.map_keys("bids_by_day")) <= last_day)
        .withColumn("day", F.explode(date_spine))
        .select(
            "exchange",
            "day",
            F.ceil(F.datediff("day", F.lit(forecast_end)) / DAYS_PER_WEEK).alias(
                "week"
            ),
            F.weekday("day").alias("weekday"),
            F.zeroifnull(F.try_element_at("bids_by_day", "day")).alias("bids"),
        )
    )


def _weekday_profile(history_df: DataFrame) -> DataFrame:
    """Return median bids per weekday, pooled across exchanges because small ones are too noisy."""
    totals = history_df.groupBy("weekday", "day").agg(F.sum("bids").alias("bids"))
    return totals.groupBy("weekday").agg(
        F.greatest(F.median("bids"), F.lit(0.0)).alias("profile")
    )
