"""Tests for reports on small, hand-checked inputs. Malformed files and strings are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from bidloom.operators.cleaning import clean
from bidloom.reports import deliveries, quality, traders
from bidloom.sources.xml_files import inspect_xml_documents
from tests.support import assert_rows, make_feed_df, make_raw_df, utc


def get_file_problems(spark, inspect_fn, files: list[tuple[str, str]]):
    files_df = spark.createDataFrame(files, "file_name string, text string")
    inspected_df = inspect_fn(
        files_df.withColumn("arrived_at", F.lit(utc("2025-03-03"))), "text"
    )
    return deliveries.find_problem_files(inspected_df, "text").drop(
        "first_arrived_at", "last_arrived_at"
    )


def test_truncated_xml_file_is_reported_as_broken_even_if_it_yields_records(spark):
    files = [
        ("cut", "<rows><row/>"),
        ("whole", "<rows><row/></rows>\n"),
        ("none", '<rows a="1"/>'),
    ]
    expected = [("cut", "broken", 1, 1), ("none", "no_records", 0, 1)]
    assert_rows(get_file_problems(spark, inspect_xml_documents, files), expected)


def test_completeness_includes_record_arriving_exactly_at_cutoff(spark):
    arrivals = (
        "2025-03-03 09:00",
        "2025-03-03 11:15",
        "2025-03-03 11:15:00.000001",
        "2025-03-09",
    )
    feed_df = make_feed_df(
        spark, [*({"arrived_at": utc(t)} for t in arrivals), {"datetime": None}]
    )
    expected = [("ALPHA", 0, 1, 4, 0.25), ("ALPHA", 15, 2, 4, 0.5)]
    assert_rows(deliveries.completeness(feed_df, [0, 15]), expected)


def test_spelling_variants_differ_only_in_case_padding_or_unicode_form(spark):
    canonical = "S\N{LATIN SMALL LETTER A WITH TILDE}o"
    decomposed = "Sa\N{COMBINING TILDE}o"
    variants = [decomposed, canonical.upper(), f" {canonical} "]
    countries = [canonical, canonical, *variants, "Sao", None]
    raw_df = make_raw_df(
        spark, [{"country": name, "device": decomposed} for name in countries]
    )
    assert_rows(
        quality.find_spelling_variants(raw_df, ["country", "device"]),
        [("country", variant, 1, canonical, 2) for variant in variants],
    )


def test_unparseable_values_are_counted_by_pattern(spark):
    amounts = ("$1,007.50", "$12,000.5", "$7", "", None)
    assert_rows(
        quality.find_unparseable_patterns(
            make_raw_df(spark, [{"revenue": text} for text in amounts])
        ),
        [("revenue", "$9,9.9", 2, "$1,007.50"), ("revenue", "", 1, "")],
    )


def test_reverting_to_previous_name_starts_new_validity_period(spark):
    events = [
        ("01", "A"),
        ("02 09", "B"),
        ("02 10", "A"),
        ("04", "B"),
        ("05", ""),
        ("07", "A"),
    ]
    raw_df = make_raw_df(
        spark, [{"datetime": f"2025-03-{t}", "trader": name} for t, name in events]
    )
    march_1, march_4, march_7 = (date(2025, 3, day) for day in (1, 4, 7))
    expected = [
        (1, "A", march_1, march_4),
        (1, "B", march_4, march_7),
        (1, "A", march_7, None),
    ]
    assert_rows(traders.build_name_history(clean(raw_df)), expected)
