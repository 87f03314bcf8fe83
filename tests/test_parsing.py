"""Tests for parsers, time periods and cleaning. The malformed inputs are synthetic."""

import math
from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidloom.functions.parsing import (
    decode_utf8,
    parse_currency,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from bidloom.functions.periods import GRAIN_LABELS, period_label, period_start
from bidloom.functions.ratios import rate_exceeds
from bidloom.operators.cleaning import clean, conform_to_schema
from bidloom.schema import BID_SCHEMA
from bidloom.session import session_settings
from tests.support import assert_rows, make_raw_df, collect_rows, utc

TIMES = {
    "2025-03-09 02:30:00": utc("2025-03-09 02:30"),
    "2025-03-09T02:30:00": utc("2025-03-09 02:30"),
    "  2025-03-09 02:30:00 ": utc("2025-03-09 02:30"),
    "2025-03-09 02:30:00.5": utc("2025-03-09 02:30:00.500"),
    "2025-03-09 02:30:00.123456789Z": utc("2025-03-09 02:30:00.123456"),
    "2025-03-09T02:30:00+05:30": utc("2025-03-08 21:00"),
    "2025-03-09T02:30:00-0800": utc("2025-03-09 10:30"),
    "2025-03-09T02:30+01": utc("2025-03-09 01:30"),
    "2025-03-09 02:30": utc("2025-03-09 02:30"),
    "2025-03-09 02": utc("2025-03-09 02:00"),
    "2025-03-09": utc("2025-03-09"),
    "2025-03": utc("2025-03-01"),
    "2024-02-29": utc("2024-02-29"),
    **dict.fromkeys(
        ["2025-02-29", "2025-02-30 10:00:00", "2025-03-09 24:00:00", "2025-13-01"]
    ),
    **dict.fromkeys(
        ["0000-00-00 00:00:00", "0000-01-01 00:00:00", "09/03/2025 02:30", "12:30"]
    ),
    **dict.fromkeys(
        ["20255-3-09 02:30:00", "2025-03-09 02:30:0Z", "2025-03-09 02:3:0.5"]
    ),
    **dict.fromkeys(
        ["2025-03-09 02:30:00.", "2025-03-09 02:30:00.5 CET", "2025-03-09 02:30:001"]
    ),
    **dict.fromkeys(
        ["2025-03-09 02:30:00 PST", "2025-3-9", "now", "unknown", "", None]
    ),
}
NUMBERS = {
    "81": 81.0,
    " 81.5 ": 81.5,
    "-.5": -0.5,
    "+5.": 5.0,
    "8.1e+01": 81.0,
    "NaN": math.nan,
    "-Infinity": -math.inf,
    **dict.fromkeys(
        ["81 ms", "81,5", "81f", "5d", "0x1p3", "inf", ".", "e5", "n/a", "", None]
    ),
}
AMOUNTS = {
    "$12.50": 12.5,
    "12.50": 12.5,
    "US$7": 7.0,
    "$-5.00": -5.0,
    "-$5.00": 5.0,
    "$1$2": 2.0,
    "$ 7.5025": 7.5025,
    "$NaN": math.nan,
    **dict.fromkeys(["$1,234.50", "5$", "€7.50", "", None]),
}
INTEGERS = {
    "7": 7,
    " -7 ": -7,
    "+007": 7,
    str(2**63 - 1): 2**63 - 1,
    **dict.fromkeys([str(2**63), "7.0", "1e2", "7L", "n/a", "-", "", None]),
}

instants = st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_timestamp, TIMES),
        (parse_number, NUMBERS),
        (parse_currency, AMOUNTS),
        (parse_integer, INTEGERS),
    ],
)
def test_parses_valid_input_and_returns_null_for_malformed_input(
    spark, parse, cases, zone
):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.createDataFrame([(text,) for text in cases], "text string")
        assert_rows(df.withColumn("value", parse(F.col("text"))), cases.items())


@given(
    st.lists(
        st.tuples(instants, st.integers(-720, 840), st.sampled_from(" T")), min_size=40
    )
)
def test_iso_timestamps_round_trip(spark, cases):
    rows = [
        (ts.astimezone(timezone(timedelta(minutes=offset))).isoformat(separator), ts)
        for ts, offset, separator in cases
    ]
    df = spark.createDataFrame(rows, "text string, time timestamp")
    assert_rows(df.withColumn("time", parse_timestamp(F.col("text"))), rows)


@given(st.lists(instants, min_size=40))
def test_period_labels_use_utc(spark, timestamps):
    expected = [
        (
            f"{t:%F %H}:00",
            f"{t:%F}",
            f"{t - timedelta(t.weekday()):%F}",
            f"{t:%Y-%m}",
            f"{t:%Y}",
        )
        for t in timestamps
    ]
    labels = (
        period_label(period_start(F.col("time"), g), g).alias(g) for g in GRAIN_LABELS
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        df = spark.createDataFrame([(ts,) for ts in timestamps], "time timestamp")
        assert_rows(df.select(*labels), expected)


@given(
    st.lists(st.binary(max_size=8) | st.text(max_size=8).map(str.encode), min_size=60)
)
def test_decode_utf8_replaces_invalid_bytes(spark, values):
    values = [
        *values,
        b"\xff",
        b"a\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98a",
        b"\xc0\xaf",
    ]
    df = spark.createDataFrame([(value,) for value in values], "data binary")
    expected = [(value.decode(errors="replace"),) for value in values]
    assert_rows(df.select(decode_utf8(F.col("data"))), expected)


def test_rates_are_compared_exactly(spark):
    scale = 10**17
    cases = [
        (2, 3, 1, 3, False),
        (2 * scale + 1, 3 * scale, scale, 3 * scale, True),
        (1, 9, 0, 9, True),
    ]
    df = spark.createDataFrame(cases, "a long, b long, c long, d long, above boolean")
    assert_rows(
        df.withColumn("above", rate_exceeds(*map(F.col, "abcd"), factor=2)), cases
    )


def test_clean_is_idempotent_and_preserves_extra_columns(spark):
    raw_df = make_raw_df(spark, [{}]).withColumn("tags", F.array(F.lit("x")))
    cleaned_df = clean(raw_df)
    assert cleaned_df.columns == raw_df.columns
    assert collect_rows(clean(cleaned_df)) == collect_rows(cleaned_df)
    assert collect_rows(cleaned_df.select("revenue", "tags")) == [(2.5, ["x"])]


def test_conform_to_schema_matches_by_name_and_defaults_only_missing_columns(spark):
    schema = (
        "avg_time string, other string, exchange string, traderId int, dateTime string"
    )
    source_df = spark.createDataFrame([("81", "x", None, 7, "2025-03-09")], schema)
    typed_df = conform_to_schema(clean(source_df))
    assert typed_df.schema.simpleString() == BID_SCHEMA.simpleString()
    assert collect_rows(typed_df) == [
        (utc("2025-03-09"), None, "", 7, "", "", "", 0, 0, 0, 0.0, 81.0)
    ]
