"""Tests for batch job outputs, idempotency and recovery after interruption."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bidloom.operators.cleaning import clean
from bidloom.plans import bid_star, daily_table, marts, upserts, validation
from bidloom.plans.compaction import compact_daily_partitions
from bidloom.plans.nightly import load_new_deliveries
from bidloom.sources.versioned import read_versioned
from bidloom.storage import scratch_table
from bidloom.tables import load_star, load_table
from tests.support import (
    assert_rows,
    make_raw_df,
    collect_rows,
    stopped_at_rename,
    utc,
)


def snapshot_parquet_files(directory: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in directory.rglob("*.parquet")}


def test_validation_writes_each_record_to_exactly_one_output(
    spark, awkward_dir, tmp_path
):
    raw_df = load_table(spark, awkward_dir, "bid_records")
    quarantine_df = validation.validate(
        raw_df, f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    )
    valid_df = spark.read.parquet(f"{tmp_path}/clean")
    assert not valid_df.isEmpty()
    assert_rows(valid_df.union(clean(quarantine_df.drop("reasons"))), clean(raw_df))


@pytest.mark.parametrize("stopped_at", ["clean", "quarantine"])
def test_validation_can_be_rerun_only_if_interrupted(spark, tmp_path, stopped_at):
    raw_df = make_raw_df(spark, [{}, {}, {"revenue": "pending"}])
    output_paths = (f"{tmp_path}/clean", f"{tmp_path}/elsewhere/quarantine")
    with stopped_at_rename(f"/{stopped_at}$"):
        validation.validate(raw_df, *output_paths)
    assert validation.validate(raw_df, *output_paths).count() == 1
    assert spark.read.parquet(output_paths[0]).count() == 2
    for rerun_paths in (output_paths, (output_paths[0], f"{tmp_path}/another")):
        with pytest.raises(FileExistsError):
            validation.validate(raw_df, *rerun_paths)


def test_nightly_load_writes_records_exactly_once_despite_interruptions(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    warehouse = f"{tmp_path}/warehouse"
    inbox.mkdir()

    def run_load():
        summary_df = load_new_deliveries(spark, str(inbox), warehouse)
        return summary_df.select("day", "records", "added", "bids")

    records = [{"dateTime": "2025-03-01", "bids": 1}] * 2 + [
        {"dateTime": "2025-03-02", "bids": 2}
    ]
    (inbox / "a.json").write_text(json.dumps(records))
    (inbox / "cut off.json").write_text('[{"dateTime": "2025-03-01", "bids": 9}')
    assert_rows(run_load(), [("2025-03-01", 1, 1, 1), ("2025-03-02", 1, 1, 2)])

    (inbox / "a.json").write_text('{"dateTime": "2025-03-09"}')
    duplicate = {"dateTime": "2025-03-01T00:00:00Z", "bids": "1"}
    (inbox / "b.json").write_text(
        json.dumps([duplicate, {**duplicate, "bids": 4}, {"dateTime": "soon"}])
    )
    for table in ("quarantine", "bids", "summary"):
        with stopped_at_rename(f"/{table}/_commits/", StreamingQueryException):
            run_load()
    assert_rows(run_load(), [("2025-03-01", 2, 1, 5), ("2025-03-02", 1, 0, 2)])
    assert_rows(run_load(), [("2025-03-01", 2, 0, 5), ("2025-03-02", 1, 0, 2)])
    assert_rows(
        read_versioned(spark, f"{warehouse}/quarantine").select("datetime"), [("soon",)]
    )
    assert read_versioned(spark, f"{warehouse}/bids").count() == 3


def test_nightly_load_reads_many_small_files_per_task(spark, tmp_path, monkeypatch):
    inbox, partition_counts = tmp_path / "inbox", []
    inbox.mkdir()
    for n in range(640):
        (inbox / f"{n}.json").write_text(
            json.dumps({"dateTime": "2025-03-01", "bids": n})
        )

    def spy_scratch_table(df, name):
        partition_counts.append(df.rdd.getNumPartitions())
        return scratch_table(df, name)

    monkeypatch.setattr("bidloom.plans.nightly.scratch_table", spy_scratch_table)
    summary_df = load_new_deliveries(spark, str(inbox), f"{tmp_path}/warehouse")
    assert_rows(summary_df.select("records", "bids"), [(640, sum(range(640)))])
    assert 0 < sum(partition_counts) <= 2 * spark.sparkContext.defaultParallelism


def test_surrogate_keys_are_stable_across_interrupted_and_repeated_loads(
    spark, tmp_path
):
    first_df = clean(make_raw_df(spark, [{"exchange": "M"}, {"exchange": None}]))
    second_df = clean(
        make_raw_df(spark, [{"exchange": x, "load_id": 2} for x in ("A", "M", None)])
    )
    bid_star.load_bid_star(first_df, str(tmp_path), "first")
    first_load_rows = collect_rows(bid_star.read_bid_star(spark, str(tmp_path)))
    with stopped_at_rename("/device/_commits/"):
        bid_star.load_bid_star(second_df, str(tmp_path), "second")
    for batch_df, label in (
        (second_df, "second"),
        (first_df, "first"),
        (second_df, "second"),
    ):
        bid_star.load_bid_star(batch_df, str(tmp_path), label)

    star_df = bid_star.read_bid_star(spark, str(tmp_path))
    assert_rows(star_df.filter("load_id = 1"), first_load_rows)
    second_keys_df = star_df.filter("load_id = 2").select(
        "exchange", "exchange_key", "site_key"
    )
    assert_rows(second_keys_df, [("M", 1, 1), (None, 2, 1), ("A", 3, 1)])
    assert "exchange" not in read_versioned(spark, f"{tmp_path}/facts").columns


@pytest.mark.parametrize(
    "stopped_at", ["/old/day=2025-03-02$", "table/day=2025-03-02$"]
)
def test_interrupted_compaction_preserves_rows_and_other_partitions(
    spark, tmp_path, stopped_at
):
    table_dir = tmp_path / "table"
    last_day = date(2025, 3, 2)
    df = spark.range(3000, numPartitions=6).select(
        F.expr("if(id % 3 = 0, hash(id), 0) AS value"),
        F.expr("'2025-03-0' || (id % 3 + 1) AS day"),
    )
    df.write.partitionBy("day").parquet(str(table_dir))
    open_partition_files = snapshot_parquet_files(table_dir / "day=2025-03-03")
    target_bytes = (
        sum(map(len, snapshot_parquet_files(table_dir / "day=2025-03-01").values()))
        // 2
        + 1
    )

    with stopped_at_rename(stopped_at):
        compact_daily_partitions(
            spark, str(table_dir), last_day=last_day, target_bytes=target_bytes
        )
    stats_df = compact_daily_partitions(
        spark, str(table_dir), last_day=last_day, target_bytes=target_bytes
    )
    assert [row.files_after for row in stats_df.sort("day").collect()] == [2, 1, 6]
    assert_rows(daily_table.read_daily_table(spark, str(table_dir)), df)
    assert snapshot_parquet_files(table_dir / "day=2025-03-03") == open_partition_files

    compacted_files = snapshot_parquet_files(table_dir)
    compact_daily_partitions(
        spark, str(table_dir), last_day=last_day, target_bytes=target_bytes
    )
    assert snapshot_parquet_files(table_dir) == compacted_files


def test_backfill_overwrites_only_its_date_range_and_is_idempotent(spark, tmp_path):
    def make_bids_df(bids: int, *timestamps: str | None):
        return clean(
            make_raw_df(spark, [{"datetime": ts, "bids": bids} for ts in timestamps])
        )

    table_dir = tmp_path / "days"
    daily_table.store_by_day(
        make_bids_df(1, "2025-03-01", "2025-03-02", "2025-03-03", None), str(table_dir)
    )
    out_of_range_files = snapshot_parquet_files(table_dir / "day=2025-03-01")
    corrected_df = make_bids_df(
        2, "2025-03-01", "2025-03-02", "2025-03-04 23:59:59.999999", "2025-03-05"
    )
    for _ in range(2):
        daily_table.backfill(
            corrected_df, str(table_dir), date(2025, 3, 2), date(2025, 3, 4)
        )
        assert_rows(
            daily_table.read_daily_table(spark, str(table_dir)).select("day", "bids"),
            [("2025-03-01", 1), ("2025-03-02", 2), ("2025-03-04", 2), (None, 1)],
        )
    assert snapshot_parquet_files(table_dir / "day=2025-03-01") == out_of_range_files


def test_late_arriving_record_does_not_overwrite_newer_trader_name(spark, tmp_path):
    batches = [
        [("2025-03-05", "Zed"), ("2025-03-09", "")],
        [("2025-03-01", "Old"), ("2025-03-05", "New")],
        [("2025-03-04", "Late"), ("unknown", "Untimed")],
    ]
    for batch_id, batch in enumerate(batches):
        batch_df = clean(
            make_raw_df(spark, [{"datetime": t, "trader": name} for t, name in batch])
        )
        for _ in range(2):
            upserts.merge_into_directory(batch_df, str(tmp_path), str(batch_id))
    expected = [(1, "New", utc("2025-03-01"), utc("2025-03-09"), 5)]
    assert_rows(upserts.read_directory(spark, str(tmp_path)), expected)


def test_mart_write_overwrites_previous_output(spark, awkward_dir, empty_dir, tmp_path):
    assert not marts.write_brand_revenue(
        load_star(spark, awkward_dir), str(tmp_path)
    ).isEmpty()
    assert marts.write_brand_revenue(
        load_star(spark, empty_dir), str(tmp_path)
    ).isEmpty()
