"""Predefined reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from bidloom.reports import deliveries, latency, overlap, quality, reach, star, traders
from bidloom.sources.xml_files import inspect_xml_documents, split_xml_documents
from bidloom.tables import load_clean_bids, load_star, load_table

# Default product category and supplier region filters for the order reports.
DEFAULT_CATEGORY = "MFGR#12"
DEFAULT_REGION = "AMERICA"


def exchange_trader_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traders shared by each pair of exchanges."""
    return overlap.compute_trader_overlap(load_table(spark, data_dir, "bid_records"))


def top_traders_per_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten traders by bids on each exchange, with their share of its bids."""
    return traders.get_top_traders_per_exchange(
        load_table(spark, data_dir, "bid_records")
    )


def trader_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all traders by bids, with a cumulative share to measure concentration."""
    return traders.concentration(load_table(spark, data_dir, "bid_records"))


def trader_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trader retention by weekly cohort."""
    return traders.compute_cohort_retention(load_clean_bids(spark, data_dir))


def trader_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader ID's names and their validity dates, for point-in-time reports."""
    return traders.build_name_history(load_clean_bids(spark, data_dir))


def trader_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each trader ID to a firm through shared names, and include the firm's total bids."""
    return traders.identity_groups(load_table(spark, data_dir, "bid_records"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per exchange and device."""
    return latency.percentiles(load_clean_bids(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per day and exchange, for monitoring."""
    return latency.estimate_daily_quantiles(load_clean_bids(spark, data_dir))


def clipped_latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline latency per exchange and device, excluding outliers."""
    return latency.compute_clipped_baseline(load_clean_bids(spark, data_dir))


def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and estimate distinct traders per day and exchange."""
    return reach.estimate_daily_reach(load_clean_bids(spark, data_dir))


def approx_heavy_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traders that account for at least 0.5% of all records, with estimated counts."""
    return reach.find_heavy_hitters(load_table(spark, data_dir, "bid_records"))


def profile_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable and distinct cleaned values of each bid field."""
    return quality.profile_fields(load_table(spark, data_dir, "bid_records"))


def unreadable_value_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable timestamp, revenue and latency values by pattern."""
    return quality.find_unparseable_patterns(load_table(spark, data_dir, "bid_records"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map exchange, domain, country and device spelling variants to their canonical spelling."""
    fields = ("exchange", "domain", "country", "device")
    return quality.find_spelling_variants(
        load_table(spark, data_dir, "bid_records"), fields
    )


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed completeness per exchange and hour, up to three days after the hour ends."""
    delay_minutes = (0, 15, 60, 2 * 60, 6 * 60, 24 * 60, 72 * 60)
    return deliveries.completeness(
        load_table(spark, data_dir, "bid_feed"), delay_minutes
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types observed in JSON deliveries, and when each appeared."""
    return deliveries.profile_json_fields(
        load_table(spark, data_dir, "bid_json_lines"), "line_text"
    )


def late_data_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published daily totals were changed by late-arriving data, and by how much."""
    return deliveries.find_restatements(load_clean_bids(spark, data_dir))


def widened_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize order lines with their year, product and supplier attributes."""
    return star.widened_lines(load_star(spark, data_dir))


def matching_order_lines(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Filter order lines by product category and supplier region."""
    filters = {"p_category": category, "s_region": region}
    return star.filter_order_lines(load_star(spark, data_dir), filters)


def brand_revenue(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    region: str = DEFAULT_REGION,
    limit: int = 1000,
) -> DataFrame:
    """Compute revenue by year and brand for one product category and supplier region."""
    return star.compute_revenue_by_brand(
        load_star(spark, data_dir), category, region, limit
    )


def first_revenue_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 rows of revenue by year and brand over all categories and regions."""
    return star.get_first_revenue_page(load_star(spark, data_dir))


def star_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the order lines and revenue that reports drop due to null or unmatched foreign keys."""
    return star.orphan_audit(load_star(spark, data_dir))


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate order lines overstate each year's revenue."""
    return star.repeated_lines(load_star(spark, data_dir))
