"""Tests for file readers and writers. The malformed files and lines are synthetic."""

import gzip
import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from bidloom.plans.ingest import read_with_extra_fields
from bidloom.schema import TYPED_FIELDS
from bidloom.sources import synthetic
from bidloom.sources.csv_files import parse_csv_lines, publish_csv, read_csv
from bidloom.sources.parquet_files import read_parquet, write_parquet
from bidloom.sources.queries import generate_synthetic_feed
from bidloom.sources.xml_files import parse_xml_documents, read_xml_documents
from bidloom.tables import load_table
from tests.support import assert_rows, make_feed_df, collect_rows, utc


def write_text_files(directory: Path, texts: list[str]) -> str:
    for index, text in enumerate(texts):
        (directory / f"file{index}").write_bytes(text.encode())
    return str(directory)


def make_text_df(spark, texts: list[str]):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def test_xml_parses_all_complete_rows_from_files_and_dataframe(spark, tmp_path):
    documents = [
        "<rows><row><bids>1</bids><trader> a &amp; &#233; </trader></row><row><bids>9</bids>",
        '<rows>\n<row bids="9" note="a>b">\n<bids unit="n">2</bids><trader/></row></rows>',
        "<rows><!-- <row><bids>9</bids></row> --><row><x><bids>9</bids></x></row></rows>",
        "<rows><row><bids>3</bids><trader><![CDATA[</row>]]></trader></row><row/><",
        "<rows><row><bids>n/a</bids><trader>null</trader></row ><row><bids>9</bids></row",
        *("<rows/>", "", "export failed"),
    ]
    expected = [
        (1, "a & é"),
        (2, None),
        (3, "</row>"),
        (None, "null"),
        *[(None, None)] * 2,
    ]
    files_df = read_xml_documents(spark, write_text_files(tmp_path, documents))
    for df in (files_df, parse_xml_documents(make_text_df(spark, documents), "text")):
        assert_rows(df.select("bids", "trader"), expected)
        assert df.count() == len(expected)


def test_csv_parses_fields_independently_from_files_and_dataframe(spark, tmp_path):
    lines = [
        r'2025-04-01 10:00:00.000001, A ,"B, \"C\"",7,,,,1, 2 ,3,4.5,6,extra',
        'nope,"",,n/a,,,,1,2,3,$4.5,6 ms',
        "# not a comment,X",
        *("", "   "),
    ]
    expected = [
        (utc("2025-04-01 10:00:00.000001"), " A ", 'B, "C"', 7, 2, 4.5),
        (None, None, None, None, 2, None),
        (None, "X", None, None, None, None),
    ]
    files_df = read_csv(spark, write_text_files(tmp_path, ["\n".join(lines)]))
    for df in (files_df, parse_csv_lines(make_text_df(spark, lines), "text")):
        assert_rows(df.select(*TYPED_FIELDS[:4], "bids", "revenue"), expected)


tricky_text = st.text(st.sampled_from("a ,\"\\'#é\t\n\r"), min_size=1, max_size=6)


@given(st.lists(st.tuples(tricky_text, tricky_text, st.floats()), min_size=60))
def test_csv_round_trip_preserves_records(spark, tmp_path_factory, values):
    output_dir = str(tmp_path_factory.mktemp("csv"))
    overrides = [
        {"exchange": a, "trader": b, "revenue": revenue} for a, b, revenue in values
    ]
    typed_df = make_feed_df(spark, [*overrides, dict.fromkeys(TYPED_FIELDS)]).select(
        *TYPED_FIELDS
    )
    publish_csv(typed_df, output_dir, files=3, multi_line=True)
    assert_rows(read_csv(spark, output_dir, multi_line=True), typed_df)


@pytest.mark.parametrize("line_break", ["\n", "\r"])
def test_publish_csv_rejects_line_breaks_by_default(spark, tmp_path, line_break):
    with pytest.raises(ValueError, match="line break"):
        publish_csv(
            make_feed_df(spark, [{}, {"trader": f"a{line_break}b"}]),
            str(tmp_path),
            files=1,
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(("rows", "least_files"), [(3, 3), (10, 10), (37, 10)])
def test_publish_csv_appends_and_meets_minimum_file_count(
    spark, tmp_path, rows, least_files
):
    (tmp_path / "earlier.csv").write_text(",EARLIER\n")
    publish_csv(make_feed_df(spark, [{}] * rows), str(tmp_path), files=10)
    assert (
        sum(file.stat().st_size > 0 for file in tmp_path.glob("part-*")) >= least_files
    )
    assert read_csv(spark, str(tmp_path)).count() == rows + 1


def test_read_parquet_merges_schemas_and_reads_binary_as_string(spark, tmp_path):
    old = tmp_path / "old.parquet"
    new = tmp_path / "new.parquet"
    pq.write_table(
        pa.table({"name": [b"\xc3\xa9", b"\xff", b"", None], "a": [1, 2, 3, 4]}), old
    )
    pq.write_table(pa.table({"b": [[5]], "name": ["x"]}), new)
    expected = [
        ("é", 1, None),
        ("�", 2, None),
        ("", 3, None),
        (None, 4, None),
        ("x", None, [5]),
    ]
    for paths in ([old, new], [new, old], [tmp_path]):
        assert_rows(
            read_parquet(spark, *map(str, paths)).select("name", "a", "b"), expected
        )


def test_write_parquet_raises_without_overwriting_existing_target(spark, tmp_path):
    target = str(tmp_path / "table")
    write_parquet(spark.range(2), target)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_parquet(spark.range(5), target)
    assert spark.read.parquet(target).count() == 2


def test_synthetic_records_depend_on_seed_but_not_partitioning(spark):
    single_partition_df, multi_partition_df = (
        synthetic.generate_synthetic_bids(spark, 500, seed=1, partitions=n)
        for n in (1, 7)
    )
    assert_rows(single_partition_df, multi_partition_df)
    assert collect_rows(single_partition_df) != collect_rows(
        synthetic.generate_synthetic_bids(spark, 500, seed=2, partitions=1)
    )


def test_synthetic_feed_matches_source_row_count(spark, data_dir):
    num_rows = load_table(spark, data_dir, "bid_feed").count()
    assert_rows(
        generate_synthetic_feed(spark, data_dir).select("record_no"),
        zip(range(1, num_rows + 1)),
    )


def test_synthetic_fields_are_uniform_and_independent(spark):
    size = 30_000
    columns = synthetic.generate_synthetic_bids(spark, size).toArrow().to_pydict()
    assert columns["record_no"] == list(range(1, size + 1))
    start = utc("2017-01-01 00:05")
    end = utc("2017-01-01 23:05")
    assert start <= min(columns["datetime"]) < start + timedelta(minutes=1)
    assert end - timedelta(minutes=1) < max(columns["datetime"]) <= end

    # Expected distinct values for each field.
    expected_values = {
        "exchange": ["NASDAQ", "NYSE", "BSE", "LSE", "TSX"],
        "trader": ["ABC", "BCD", "CDE", "DEF", "EFG"],
        "traderid": range(1000, 1011),
        "domain": [".UK", ".US", ".LV", ".DE", ".FR"],
        "country": ["UK", "US", "Latvia", "Germany", "France"],
        "device": ["Desktop", "Mobile", "Tablet"],
        "requests": range(20, 41),
        "bids": range(10, 21),
        "timeouts": range(5, 11),
        "revenue": range(10, 201),
        "avgtime": range(100, 1001),
    }
    for name, values in expected_values.items():
        counts = Counter(columns[name])
        assert set(counts) == set(values)
        assert all(
            abs(n - size / len(values)) <= 3 * math.sqrt(size) for n in counts.values()
        )
    pair_counts = Counter(zip(columns["domain"], columns["country"], strict=True))
    assert len(pair_counts) == 25
    assert all(
        abs(count - size / 25) <= math.sqrt(size) for count in pair_counts.values()
    )
