"""Tests for scratch storage and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bidloom.sources import versioned
from bidloom.sources.versioned import DELETED_COLUMN, VersionedTable, read_versioned
from bidloom.storage import (
    Folder,
    cached,
    scratch_scope,
    scratch_table,
    get_shared_folder,
)
from tests.support import assert_rows, interrupted_commit


def changes(spark, values_by_key: dict):
    """Build a DataFrame with one change record per key. A value of None marks a delete."""
    df = spark.createDataFrame(list(values_by_key.items()), "key string, value long")
    return df.withColumn(DELETED_COLUMN, F.col("value").isNull())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch_table(spark.range(3), "outside")
    with scratch_scope(spark):
        inner_file = (
            scratch_table(spark.range(3), "inside")
            .inputFiles()[0]
            .removeprefix("file:")
        )
        assert Path(inner_file).exists()
    assert not Path(inner_file).exists()
    assert outer_df.count() == 3


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    assert Folder(spark, str(tmp_path)).names() == []
    names = ["a, b", "c\nd", "e%20f", "é"]
    for name in names:
        (tmp_path / name).touch()
    assert Folder(spark, str(tmp_path)).names() == names


def test_folder_refuses_to_remove_files_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").touch()
    with pytest.raises(ValueError, match="made elsewhere"):
        Folder(spark, str(tmp_path)).remove("theirs")
    assert (tmp_path / "theirs").exists()


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_after=3)
    first_batch = {"a": 1, None: 2, "x": None}
    batches = [first_batch, {None: 3}, {"a": None, "b": 4}, {"a": 5}, {}, {None: None}]
    expected = {}
    for batch in batches:
        table.upsert(changes(spark, batch))
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert_rows(read_versioned(spark, str(tmp_path)), expected.items())
    assert len(table.latest().changes) == len(batches) - 1 - 3


def test_small_appends_keep_folder_count_and_listing_size_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_MARKERS_PER_FOLDER", 4)
    original_names, listing_sizes = Folder.names, []

    def spy_names(folder, *path_parts):
        listing_sizes.append(len(entries := original_names(folder, *path_parts)))
        return entries

    monkeypatch.setattr(Folder, "names", spy_names)
    for batch_id in range(11):
        table = VersionedTable(spark, str(tmp_path), compact_after=3)
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), str(batch_id)
        )
    assert list(table.latest().rows.values()) == [9, 1, 1]
    assert_rows(table.read(), zip(range(11)))
    assert max(listing_sizes) <= 4


def test_concurrent_write_is_detected(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    original_new_name = Folder.new_name

    def inject_concurrent_write(folder, prefix):
        monkeypatch.undo()
        VersionedTable(spark, str(tmp_path)).append(spark.range(1))
        return original_new_name(folder, prefix)

    monkeypatch.setattr(Folder, "new_name", inject_concurrent_write)
    with pytest.raises(RuntimeError, match="another writer"):
        table.append(spark.range(5))
    assert table.read().count() == 1


def test_interrupted_commit_is_invisible_and_reads_are_snapshot_isolated(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1), "first load / v1.0")
    snapshot_df = table.read()
    with interrupted_commit():
        table.replace(spark.range(2), "second")
    assert table.read().count() == 1
    assert table.has("first load / v1.0")
    assert not table.has("second")
    table.append(spark.range(3))
    assert (snapshot_df.count(), table.read().count()) == (1, 4)


def test_expire_retains_recent_commits_and_commits_from_earlier_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1), "earlier run")
    table = VersionedTable(spark, str(tmp_path))
    for row_count in range(2, 6):
        table.replace(spark.range(row_count), str(row_count))
        table.expire(grace=1)
    assert table.labels() == ["earlier run", "4", "5"]
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert table.read().count() == 5


def test_versioned_table_rejects_invalid_operations(spark, tmp_path):
    keyed_table = VersionedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        keyed_table.read()
    with pytest.raises(ValueError, match="must be upserted"):
        keyed_table.append(changes(spark, {}))
    with pytest.raises(ValueError, match="keys"):
        VersionedTable(spark, str(tmp_path)).upsert(changes(spark, {"a": 1}))
