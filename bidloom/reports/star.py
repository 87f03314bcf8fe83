"""Reports on the order star schema: order line facts with date, product and supplier dimensions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.ratios import share
from bidloom.operators.ranking import ascending, top_n
from bidloom.operators.relational import where_equal
from bidloom.operators.star import StarSchema

_YEAR_AND_BRAND = ("d_year", "p_brand1")


def widened_lines(star: StarSchema) -> DataFrame:
    """Denormalize the order lines that match all dimensions, adding year, product and region."""
    fact_columns = (
        "lo_orderkey",
        "lo_linenumber",
        "lo_partkey",
        "lo_suppkey",
        "lo_revenue",
    )
    return star.joined().select(
        *fact_columns, "d_year", "p_category", "p_brand1", "s_region"
    )


def filter_order_lines(star: StarSchema, filters: Mapping[str, object]) -> DataFrame:
    """Return order lines matching the equality ``filters`` on fact, product or supplier columns."""
    key_columns = (
        "lo_orderkey",
        "lo_linenumber",
        "lo_orderdate",
        "lo_partkey",
        "lo_suppkey",
    )
    lines_df = where_equal(star.with_parts_and_suppliers(), filters)
    return lines_df.select(*key_columns, "p_brand1", "lo_revenue")


def compute_revenue_by_brand(
    star: StarSchema, category: str, region: str, limit: int = 1000
) -> DataFrame:
    """Sum revenue for one category and supplier region, grouped and sorted by year and brand."""
    lines_df = where_equal(star.joined(), {"p_category": category, "s_region": region})
    revenue_df = _aggregate_yearly_brand_revenue(lines_df).orderBy(
        *ascending(*_YEAR_AND_BRAND)
    )
    return revenue_df.select("revenue", *_YEAR_AND_BRAND).limit(limit)


def get_first_revenue_page(star: StarSchema, page_size: int = 1000) -> DataFrame:
    """Return the first page of unfiltered revenue by year and brand, numbered in ``row_no``."""
    revenue_df = _aggregate_yearly_brand_revenue(star.joined())
    return top_n(revenue_df, ascending(*_YEAR_AND_BRAND), page_size, "row_no")


def yearly_growth(star: StarSchema) -> DataFrame:
    """Compute year-over-year revenue growth per region, category and brand."""
    group_keys = ("s_region", "p_category", "p_brand1")
    previous_year_window = (
        Window.partitionBy(*group_keys).orderBy("d_year").rangeBetween(-1, -1)
    )
    revenue = F.col("revenue")
    previous_revenue = F.col("previous_revenue")
    return (
        star.joined()
        .groupBy(*group_keys, "d_year")
        .agg(F.count("*").alias("line_count"), F.sum("lo_revenue").alias("revenue"))
        .withColumn("previous_revenue", F.sum(revenue).over(previous_year_window))
        .withColumn("growth", share(revenue - previous_revenue, previous_revenue))
    )


def orphan_audit(star: StarSchema) -> DataFrame:
    """Aggregate line counts and revenue by foreign key status: matched, missing or unknown."""

    def classify_key(foreign_key: str, dimension_key: str) -> Column:
        when_missing = F.when(F.col(foreign_key).isNull(), "missing")
        return when_missing.when(F.col(dimension_key).isNull(), "unknown").otherwise(
            "matched"
        )

    return (
        star.joined("left")
        .groupBy(
            classify_key("lo_orderdate", "d_datekey").alias("date_status"),
            classify_key("lo_partkey", "p_partkey").alias("part_status"),
            classify_key("lo_suppkey", "s_suppkey").alias("supplier_status"),
        )
        .agg(F.count("*").alias("line_count"), F.sum("lo_revenue").alias("revenue"))
    )


def repeated_lines(star: StarSchema) -> DataFrame:
    """Count duplicate order lines and their revenue per year, alongside the yearly totals.

    The revenue reports do not deduplicate, so this shows how much they are overstated. Lines
    without a matching date are grouped under a null year.
    """
    occurrences = F.col("count")
    revenue = F.col("lo_revenue")
    metrics = {
        "line_count": occurrences,
        "repeated_lines": occurrences - 1,
        "revenue": occurrences * revenue,
        "repeated_revenue": (occurrences - 1) * revenue,
    }
    return (
        star.lines.groupBy(*star.lines.columns)
        .count()
        .groupBy("lo_orderdate")
        .agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
        .join(star.dates, F.col("lo_orderdate") == F.col("d_datekey"), "left")
        .groupBy("d_year")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def _aggregate_yearly_brand_revenue(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy(*_YEAR_AND_BRAND).agg(F.sum("lo_revenue").alias("revenue"))
