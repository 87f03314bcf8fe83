"""Compare catalog queries with their reference SQL on sample, edge-case and empty tables."""

import pytest

from bidloom.catalog import discover_queries
from bidloom.reference_sql import load_reference_sql
from bidloom.session import session_settings
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_dir, name):
    result_df = QUERIES[name](spark, any_dir)
    assert_matches_sql(result_df, load_reference_sql(QUERIES[name]), any_dir)
    assert not any(
        operator in get_physical_plan(result_df) for operator in UNSCALABLE_OPERATORS
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimate_or_model_query_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "clean_bids",
        "summary_cascade",
        "backfill_bid_days",
        "published_feed",
        "late_data_restatements",
        "trader_cohort_retention",
        "json_schema_drift",
    ],
)
def test_result_does_not_depend_on_session_timezone_or_ansi_mode(
    spark, awkward_dir, name
):
    overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, overrides):
        result_df = QUERIES[name](spark, awkward_dir)
        assert_matches_sql(result_df, load_reference_sql(QUERIES[name]), awkward_dir)
