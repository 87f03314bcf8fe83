"""Trader reports over clean bid records.

Trader cardinality grows with the data, which may be heavily skewed toward one trader, so each
report reduces the records with a map-side aggregation before ranking or joining.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.periods import DAYS_PER_WEEK, utc_date
from bidloom.functions.ratios import share
from bidloom.operators.components import connected_members
from bidloom.operators.ranking import top_n_per_group, descending_order
from bidloom.operators.relational import null_safe_join, where_parsed
from bidloom.operators.skew import with_group_totals, with_running_totals
from bidloom.storage import scratch_table


def aggregate_trader_totals(bids: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_bids`` and ``records`` by ``keys`` and trader, in batch or streaming."""
    return (
        bids.filter(F.col("traderid").isNotNull() & F.col("bids").isNotNull())
        .groupBy(*keys, "traderid")
        .agg(F.sum("bids").alias("total_bids"), F.count("*").alias("records"))
    )


def get_top_traders_per_exchange(bids: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` traders by bids on each exchange, with their share of its bids."""
    trader_totals_df = aggregate_trader_totals(bids, "exchange").drop("records")
    exchange_totals_df = trader_totals_df.groupBy("exchange").agg(
        F.sum("total_bids").alias("exchange_bids")
    )
    sort_order = descending_order("total_bids", "traderid")
    top_traders_df = top_n_per_group(trader_totals_df, ["exchange"], sort_order, limit)
    return null_safe_join(top_traders_df, exchange_totals_df, ["exchange"]).select(
        "exchange",
        "traderid",
        "place",
        "total_bids",
        share(F.col("total_bids"), F.col("exchange_bids")).alias("share"),
    )


def concentration(bids: DataFrame) -> DataFrame:
    """Rank all traders by bids and compute their cumulative share of total bids."""
    ranked_df = with_running_totals(
        aggregate_trader_totals(bids).drop("records"),
        keys=[],
        order=descending_order("total_bids", "traderid"),
        totals={"traders": F.lit(1), "bids": F.col("total_bids")},
    )
    return ranked_df.select(
        "traderid",
        "total_bids",
        F.col("running_traders").alias("place"),
        F.col("running_bids").alias("cumulative_bids"),
        share(F.col("running_bids"), F.col("overall_bids")).alias("cumulative_share"),
    )


def compute_cohort_retention(bids: DataFrame) -> DataFrame:
    """Compute weekly trader retention, with cohorts defined by each trader's first active week."""
    week = F.trunc(utc_date(F.col("datetime")), "week").alias("week")
    active_weeks_df = (
        where_parsed(
            bids.filter(F.col("traderid").isNotNull()), F.col("datetime").isNotNull()
        )
        .select("traderid", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("traderid")))
    )
    week_offset = (F.datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    # Every member of a cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_traders").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks_df.groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(F.count("*").alias("active_traders"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_traders") / F.col("cohort_size"))
    )


def build_name_history(bids: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each trader's end-of-day name.

    ``valid_until`` is the next name's ``valid_from`` date, or null for the current name. Timestamp
    ties are broken by taking the first name in code point order.
    """
    named_df = bids.filter(F.col("traderid").isNotNull() & (F.col("trader") != ""))
    daily_names_df = (
        where_parsed(named_df, F.col("datetime").isNotNull())
        .groupBy("traderid", utc_date(F.col("datetime")).alias("valid_from"), "trader")
        .agg(F.max("datetime").alias("last_seen"))
        .groupBy("traderid", "valid_from")
        .agg(F.min(latest_name_sort_key("last_seen"))["trader"].alias("trader"))
    )
    trader_window = Window.partitionBy("traderid").orderBy("valid_from")
    valid_until = F.lead("valid_from").over(trader_window).alias("valid_until")
    return (
        daily_names_df.withColumn(
            "unchanged", F.lag("trader").over(trader_window).eqNullSafe(F.col("trader"))
        )
        .filter(~F.col("unchanged"))
        .select("traderid", "trader", "valid_from", valid_until)
    )


def latest_name_sort_key(timestamp_column: str) -> Column:
    """Build a struct that sorts the most recent trader name first, breaking ties by name."""
    return F.struct((-F.unix_micros(timestamp_column)).alias("age"), "trader")


def identity_groups(bids: DataFrame) -> DataFrame:
    """Group trader IDs into firms and sum each firm's bids.

    A firm is a connected component of IDs linked by shared names. Name matching ignores case and
    surrounding spaces. Null and empty names create no links.
    """
    name_totals_df = scratch_table(
        bids.filter(F.col("traderid").isNotNull())
        .groupBy("traderid", "trader")
        .agg(F.zeroifnull(F.sum("bids")).alias("bids")),
        "spellings",
    )
    names_df = name_totals_df.select(
        "traderid", F.lower(F.trim("trader")).alias("name")
    )
    components_df = connected_members(
        names_df.filter(F.col("name") != ""), "traderid", "name"
    )
    traders_df = (
        name_totals_df.groupBy("traderid")
        .agg(F.sum("bids").alias("bids"))
        .join(components_df, "traderid", "left")
        .select("traderid", F.coalesce("root", "traderid").alias("group_id"), "bids")
    )
    metrics = {"group_size": F.lit(1), "group_bids": F.col("bids")}
    return with_group_totals(
        traders_df, ["group_id"], metrics, spread_by="traderid"
    ).drop("bids")
