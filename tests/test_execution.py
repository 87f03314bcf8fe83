"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from bidloom.catalog import discover_queries
from bidloom.operators import components
from bidloom.plans.daily_table import store_by_day
from bidloom.reports import star
from bidloom.session import session_settings
from bidloom.tables import load_star
from tests.support import LARGE_CLUSTER_SETTINGS, get_physical_plan, utc

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("typed_bids", 0),
        ("archive_and_feed", 0),
        ("dedupe_bids", 1),
        ("revenue_regression", 1),
        ("approx_distinct_traders", 1),
    ],
)
def test_shuffles_match_expected_count_and_follow_partial_aggregation(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert (
        len(re.findall(r"\bExchange .*\n.*Aggregate.*partial_", plan_text)) == shuffles
    )


def test_dimension_filters_are_pushed_down(plan):
    plan_text = plan("brand_revenue")
    assert "EqualTo(p_category,MFGR#12)" in plan_text
    assert "EqualTo(s_region,AMERICA)" in plan_text
    assert "TakeOrderedAndProject" in plan_text


def test_filter_on_parsed_column_does_not_duplicate_parse_expression(plan):
    assert plan("revenue_regression").count("RLIKE") == 1


@pytest.mark.parametrize("name", ["typed_bids", "approx_latency_quantiles"])
def test_parsing_codegen_stays_under_jit_method_size_limit(
    spark, data_dir, capsys, name
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, data_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_ranking_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("top_traders_per_exchange"))


@pytest.mark.parametrize(
    "report", [star.widened_lines, star.yearly_growth, star.orphan_audit]
)
def test_uses_skew_joins_when_dimensions_are_too_large_to_broadcast(
    spark, data_dir, report
):
    tables = load_star(spark, data_dir)
    matched_row = tables.joined().first()
    hot_keys = {
        key: F.when(F.col("lo_orderkey") % 3 == i, matched_row[key]).otherwise(
            F.col(key)
        )
        for i, key in enumerate(("lo_partkey", "lo_suppkey", "lo_orderdate"))
    }
    with session_settings(spark, LARGE_CLUSTER_SETTINGS):
        result_df = report(
            replace(tables, lines=tables.lines.repartition(8).withColumns(hot_keys))
        )
        result_df.collect()
    assert get_physical_plan(result_df).count("SortMergeJoin(skew=true)") == 3


def test_pointer_jumping_uses_skew_joins_for_large_component(spark):
    edges_df = spark.range(1, 30_000, numPartitions=8).selectExpr(
        "id AS node", "if(id % 3 = 0, 1, id - 1) AS parent", "true AS chosen"
    )
    with session_settings(spark, LARGE_CLUSTER_SETTINGS):
        result_df = components._jump_pointers(edges_df)
        result_df.collect()
    assert get_physical_plan(result_df).count("SortMergeJoin(skew=true)") == 3


def test_skewed_day_partition_is_written_by_multiple_tasks(spark, tmp_path):
    day_offset = F.when(F.col("id") % 3 > 0, F.col("id") % 100).otherwise(0).cast("int")
    df = spark.range(30_000, numPartitions=8).withColumn(
        "datetime", F.lit(utc("2025-03-01")) + F.make_dt_interval(day_offset)
    )
    partition_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    with session_settings(spark, LARGE_CLUSTER_SETTINGS | partition_settings):
        store_by_day(df, f"{tmp_path}/days")
    num_files = {
        day.name: len(list(day.glob("*.parquet")))
        for day in tmp_path.glob("days/day=*")
    }
    assert num_files["day=2025-03-01"] > 1 == min(num_files.values())
