"""Tests for deduplication, using a groupBy over all fields as the reference."""

import math
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from bidloom.operators.deduplication import deduplicate_records
from bidloom.schema import RAW_FIELDS
from tests.support import assert_rows, get_physical_plan, make_raw_df, utc

# Synthetic strings that contain control characters or resemble delimiters or nulls.
TEXTS = (
    None,
    "",
    " ",
    "a",
    "A",
    "null",
    "\x00",
    "\x1f",
    "a\x1f",
    "\x1fa",
    '",|\t\r\n',
    "商😀",
)


def assert_matches_group_by(df, fields=RAW_FIELDS):
    expected = (
        df.groupBy(*fields)
        .agg(
            F.min(F.struct("arrived_at", "load_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(*fields, "first.*", "copies")
    )
    actual = deduplicate_records(df, fields)
    assert actual.dtypes == expected.dtypes
    assert_rows(actual, expected)


def test_plan_shuffles_on_concatenated_key_and_splits_it_once(spark):
    deduplicated_df = deduplicate_records(make_raw_df(spark, [{}]))
    plan = get_physical_plan(deduplicated_df)
    [shuffle_keys] = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert re.findall(r"(\w+)#", shuffle_keys) == ["_line", "_unjoined"]
    assert plan.count("Scan") == 1
    assert "Broadcast" not in plan
    assert (
        deduplicated_df._jdf.queryExecution().optimizedPlan().toString().count("split(")
        == 1
    )


@pytest.mark.parametrize("fields", [RAW_FIELDS, ["exchange"]])
def test_preserves_strings_without_key_collisions(spark, fields):
    adjacent_fields = [("datetime", "exchange"), ("revenue", "avg_time")]
    overrides = [
        {a: x, b: y} for (a, b), x, y in product(adjacent_fields, TEXTS, TEXTS)
    ]
    assert_matches_group_by(make_raw_df(spark, overrides + overrides[::5]), fields)


def test_handles_nulls_extreme_integers_and_empty_input(spark):
    numbers = (None, 0, -1, 1, 11, 2**63 - 1, -(2**63))
    overrides = [{"requests": a, "bids": b} for a, b in product(numbers, numbers)]
    assert_matches_group_by(
        make_raw_df(spark, overrides + [dict.fromkeys(RAW_FIELDS)] * 2)
    )
    assert_matches_group_by(make_raw_df(spark, []))


def test_keeps_earliest_arrival_and_breaks_ties_by_lowest_load_id(spark):
    early = utc("2025-03-03 11:00")
    late = utc("2025-03-03 12:00")
    arrivals = [(late, 1), (early, 7), (early, 5), (early, 5)]
    df = make_raw_df(
        spark, [{"arrived_at": ts, "load_id": load_id} for ts, load_id in arrivals]
    )
    assert_rows(deduplicate_records(df).drop(*RAW_FIELDS), [(early, 5, 4)])


def test_preserves_invalid_utf8_bytes(spark):
    # Synthetic trader names with truncated and invalid UTF-8 sequences.
    hex_names = ["FF", "FE", "41E5", "F07C25", "EFBFBD"]
    df = make_raw_df(spark, [{"trader": name} for name in hex_names * 2])
    actual = deduplicate_records(
        df.withColumn("trader", F.unhex("trader").cast("string"))
    )
    expected = [(name, 1, 2) for name in hex_names]
    assert_rows(actual.select(F.hex("trader"), "traderid", "copies"), expected)


@pytest.mark.parametrize("fields", [["price"], ["price", "TRADER", "`a.b`", "device"]])
def test_respects_equality_semantics_of_doubles_and_collated_strings(spark, fields):
    prices = (0.0, -0.0, math.nan, 1.5)
    overrides = [
        {"revenue": str(x), "device": y} for x, y in product(prices, ("tv", "TV", None))
    ]
    derived_columns = {
        "price": F.col("revenue").cast("double"),
        "device": F.collate("device", "UTF8_LCASE"),
        "a.b": F.col("bids"),
    }
    df = make_raw_df(spark, overrides).coalesce(1).withColumns(derived_columns)
    assert_matches_group_by(df, fields)
