"""Streaming alerts and rankings. Each publishes its full current result to a versioned table."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.operators.ranking import top_n, descending_order
from bidloom.reports.exchanges import (
    TIMEOUT_FACTOR,
    TIMEOUT_MIN_REQUESTS,
    hourly_timeouts,
    hours_above_baseline,
    timeout_totals,
)
from bidloom.reports.traders import aggregate_trader_totals
from bidloom.sources.versioned import VersionedTable
from bidloom.storage import scratch_table
from bidloom.streaming.sinks import (
    get_checkpoint_path,
    commit_batches,
    publish_complete,
)
from bidloom.streaming.state import large_state


def compute_timeout_baselines(history_df: DataFrame) -> DataFrame:
    """Materialize historical request and timeout totals per exchange for reuse across batches."""
    baselines_df = timeout_totals(
        history_df.filter(F.col("exchange").isNotNull()), "exchange"
    )
    return scratch_table(
        baselines_df.toDF("exchange", "base_requests", "base_timeouts"), "baselines"
    )


def start_timeout_alerts(
    feed_df: DataFrame,
    baselines_df: DataFrame,
    path: str,
    factor: int = TIMEOUT_FACTOR,
    min_requests: int = TIMEOUT_MIN_REQUESTS,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the hours in which an exchange's timeout rate exceeds ``factor`` times its baseline.

    ``baselines_df`` comes from ``compute_timeout_baselines``. All hours are re-evaluated after
    every batch, so an alert is retracted when later records invalidate it.
    """

    def compute_alerts(hourly_df: DataFrame) -> DataFrame:
        # Spark skips a join with an empty side, but the batch must run to update the state.
        joined_df = scratch_table(hourly_df, "hours").join(baselines_df, "exchange")
        return hours_above_baseline(joined_df, factor, min_requests)

    return publish_complete(
        hourly_timeouts(feed_df), path, prepare=compute_alerts, every=every
    )


def start_leaderboard(
    feed_df: DataFrame, path: str, limit: int = 10, *, every: str | None = None
) -> StreamingQuery:
    """Publish the ``limit`` traders with the most bids since the stream began.

    All totals are kept in state, but each batch emits only the updated ones, which are ranked with
    the previous leaderboard. No other trader can enter unless corrections lower the cutoff (the
    last entry of a full leaderboard). Only then is the entire state store read.
    """
    spark = feed_df.sparkSession
    order = descending_order("total_bids", "traderid")
    table = VersionedTable(spark, path)
    totals_df = aggregate_trader_totals(feed_df)

    def merge_and_rank(previous_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = previous_df.select(*totals_df.columns).join(
            updates_df, "traderid", "left_anti"
        )
        return top_n(unchanged_df.unionByName(updates_df), order, limit)

    def get_cutoff(leaderboard_df: DataFrame) -> list[Row]:
        last_place_df = leaderboard_df.filter(F.col("place") == limit)
        return last_place_df.select("total_bids", F.bitwise_not("traderid")).collect()

    def publish_leaderboard(updates_df: DataFrame, label: str) -> None:
        if not table.latest().number:
            table.replace(top_n(updates_df, order, limit), label)
            return
        updates_df = scratch_table(updates_df, "changed")
        previous_df = table.read()
        leaderboard_df = scratch_table(merge_and_rank(previous_df, updates_df), "board")
        if get_cutoff(leaderboard_df) < get_cutoff(previous_df):
            state_df = spark.read.format("statestore").load(get_checkpoint_path(path))
            leaderboard_df = merge_and_rank(
                state_df.select("key.*", "value.*").toDF(*totals_df.columns), updates_df
            )
        table.replace(leaderboard_df, label)

    return commit_batches(
        totals_df,
        table,
        publish_leaderboard,
        mode="update",
        state=large_state,
        every=every,
    )
