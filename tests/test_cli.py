"""Test the command-line interface."""

import json
import os
import signal
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from bidloom.cli import main
from bidloom.plans.bid_star import read_bid_star
from bidloom.plans.daily_table import read_daily_table
from bidloom.plans.upserts import read_directory, read_summary
from bidloom.sources.versioned import VersionedTable, read_versioned
from tests.support import assert_rows, make_feed_df

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments) -> None:
    main([str(argument) for argument in arguments])


@pytest.fixture
def deliveries(tmp_path):
    json_dir = tmp_path / "json"
    json_dir.mkdir()
    records = [
        {"exchange": name, "bids": bids} for name, bids in zip("ABCA", (1, 5, 2, 2))
    ]
    (json_dir / "bids.json").write_text(json.dumps(records, indent=2))
    return json_dir


def test_top_exchanges_are_printed_in_order(deliveries, capsys):
    run("top-exchanges", deliveries, "--limit", 2)
    lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert [line for line in lines if line.startswith("|")][1:] == ["|B|5|", "|A|3|"]


def test_generated_files_are_counted_landed_and_ingested(spark, deliveries, tmp_path):
    input_dir = tmp_path / "inbox"
    run("generate", input_dir, 50, "--files", 5)
    run("running-count", input_dir)
    run("running-count", input_dir, "--path", tmp_path / "counts")
    run("land", input_dir, tmp_path / "landed")
    run(
        "ingest",
        tmp_path / "all",
        "--csv-folder",
        input_dir,
        "--json-folder",
        deliveries,
    )
    assert read_versioned(spark, f"{tmp_path}/counts").groupBy().sum().first()[0] == 50
    assert spark.read.parquet(f"{tmp_path}/landed").count() == 50
    assert spark.read.parquet(f"{tmp_path}/all").count() == 54


def test_ingest_outputs_all_control_totals(spark, tmp_path, capsys):
    (tmp_path / "years.csv").write_text(
        "".join(f"{year}-01-01\n" for year in range(1950, 2020))
    )
    source_args = ("--csv-folder", tmp_path / "years.csv")
    run("ingest", tmp_path / "first", *source_args)
    assert capsys.readouterr().out.count("-01-01") == 70
    run("ingest", tmp_path / "second", *source_args, "--totals", tmp_path / "totals")
    assert spark.read.parquet(f"{tmp_path}/totals").count() == 70


def test_extra_field_ingest_and_nightly_load_read_json_files(
    spark, deliveries, tmp_path
):
    (deliveries / "new.json").write_text(
        '{"dateTime": "2025-03-03", "at": {"slot": 4}}'
    )
    fields_path = tmp_path / "fields.json"
    fields_path.write_text(
        json.dumps({"slot": {"kind": "bigint", "path": ["at", "slot"]}})
    )
    run(
        "ingest-extra-fields",
        tmp_path / "all",
        "--json-folder",
        deliveries,
        "--fields",
        fields_path,
    )
    assert spark.read.parquet(f"{tmp_path}/all").groupBy().sum("slot").first()[0] == 4
    run(
        "nightly-load",
        deliveries,
        tmp_path / "warehouse",
        "--target",
        tmp_path / "changed",
    )
    changed_df = spark.read.parquet(f"{tmp_path}/changed")
    assert_rows(changed_df.select("day", "added"), [("2025-03-03", 1)])


def test_multiline_text_round_trips_through_publish_and_land(spark, tmp_path):
    feed_df = make_feed_df(spark, [{"trader": "first line\nsecond line"}])
    feed_df.write.parquet(f"{tmp_path}/records")
    run("publish", tmp_path / "records", tmp_path / "inbox", "--multi-line")
    run("land", tmp_path / "inbox", tmp_path / "landed", "--multi-line")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/landed"), feed_df.drop("file_id", "arrived_at")
    )


def test_summarize_aggregates_typed_records_using_spec_file(spark, tmp_path):
    records_path = tmp_path / "records"
    spec_path = tmp_path / "spec.json"
    make_feed_df(spark, [{"avgtime": 1.0}, {"avgtime": 2.0}]).write.parquet(
        str(records_path)
    )
    spec = {"time_column": "datetime", "grain": "year", "measures": {"avg_time": "avg"}}
    spec_path.write_text(json.dumps({**spec, "dimensions": ["country"]}))
    run(
        "summarize", records_path, "--spec", spec_path, "--target", tmp_path / "summary"
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/summary"), [("2025", "Utopia", 1.5)])


def test_marts_are_built_and_exported(spark, awkward_dir, tmp_path):
    records_path = f"{awkward_dir}/bid_records.parquet"
    run("summary-cascade", records_path, tmp_path / "summaries")
    run("trader-sketches", records_path, tmp_path / "sketches")
    run("revenue-mart", awkward_dir, tmp_path / "mart")
    for table_path in (
        tmp_path / "summaries" / "month",
        tmp_path / "sketches",
        tmp_path / "mart",
    ):
        run("show", table_path, "--target", f"{table_path}-plain")
        assert_rows(
            spark.read.parquet(f"{table_path}-plain"),
            read_versioned(spark, str(table_path)),
        )


def test_superseded_lists_only_unreferenced_folders(spark, tmp_path, capsys):
    table = VersionedTable(spark, str(tmp_path))
    for write in (table.replace, table.append, table.replace, table.append):
        write(spark.range(1))
    run("superseded", tmp_path)
    superseded_folders = capsys.readouterr().out.splitlines()
    assert len(superseded_folders) == 2
    assert not any(
        folder in file
        for folder in superseded_folders
        for file in table.read().inputFiles()
    )


@pytest.mark.parametrize(
    ("job", "arguments", "rows"),
    [
        ("live-summary", ["feed", "table"], 1),
        ("hourly-totals", ["feed", "table", "aside"], 1),
        ("sliding-load", ["feed", "table"], 4),
        ("deduplicate", ["feed", "table"], 2),
        ("sessions", ["feed", "table"], 2),
        ("timeout-alerts", ["feed", "feed", "table"], 0),
        ("leaderboard", ["feed", "table"], 2),
    ],
)
def test_streaming_jobs_process_available_data_and_terminate(
    spark, tmp_path, job, arguments, rows
):
    make_feed_df(spark, [{}, {}, {"traderid": 2}]).write.parquet(f"{tmp_path}/feed")
    run(job, *(tmp_path / argument for argument in arguments))
    assert read_versioned(spark, f"{tmp_path}/table").count() == rows
    assert spark.streams.active == []


def test_streaming_query_failure_fails_the_job(spark, tmp_path):
    # Simulate a corrupt input file.
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "broken.parquet").write_text("no Parquet")
    with pytest.raises(StreamingQueryException):
        run("hourly-totals", *(tmp_path / name for name in ("feed", "table", "aside")))
    assert spark.streams.active == []


def test_running_stream_stops_gracefully_on_sigterm(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    counts_path = tmp_path / "counts"

    def terminate_after_first_batch() -> None:
        while not (counts_path / "_checkpoint" / "commits" / "0").exists():
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    run("generate", input_dir, 20)
    threading.Thread(target=terminate_after_first_batch, daemon=True).start()
    run("running-count", input_dir, "--path", counts_path, "--every", "1 second")
    assert spark.streams.active == []
    assert read_versioned(spark, str(counts_path)).groupBy().sum().first()[0] == 20


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["query", "nope", "."],
        ["extract", "nope", "t", "."],
        ["--conf", "nope", "show", "."],
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert "usage: bidloom" in capsys.readouterr().err
