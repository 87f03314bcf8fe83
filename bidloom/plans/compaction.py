"""Small-file compaction for Parquet tables partitioned by ``day``.

Compacted files are first fully staged in the table's hidden ``_compaction`` directory. Each
partition is then swapped with two renames: one moves the old directory out, and the other moves the
staged directory in. Each run starts by completing any interrupted swaps. Nothing is deleted:
replaced files remain in ``_compaction/*/old`` for the table's retention policy to remove.
"""

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.storage import Folder

TARGET_BYTES = 128 * 2**20

_STAGING_DIR = "_compaction"
_STATS_SCHEMA = (
    "day string, bytes_before bigint, files_before bigint, files_after bigint"
)


class _PartitionStats(NamedTuple):
    files: int
    size: int


def compact_daily_partitions(
    spark: SparkSession,
    path: str,
    first_day: date = date.min,
    last_day: date = date.max,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact the partitions in a date range that have more files than their size requires.

    Concurrent writes to those partitions are not allowed. Row contents are preserved, and other
    partitions are not touched. Returns ``bytes_before``, ``files_before`` and ``files_after`` for
    every partition in the table.
    """
    if target_bytes < 1:
        raise ValueError(f"target_bytes must be at least 1, not {target_bytes}")
    table = Folder(spark, path)
    for run_dir in table.names(_STAGING_DIR):
        _promote_staged_files(table, f"{_STAGING_DIR}/{run_dir}")

    days = [
        name.removeprefix("day=") for name in table.names() if name.startswith("day=")
    ]
    stats_before = {day: _get_partition_stats(table, day) for day in days}
    target_file_counts = {
        day: math.ceil(stats_before[day].size / target_bytes) for day in days
    }
    to_compact = {
        day: num_files
        for day, num_files in target_file_counts.items()
        if str(first_day) <= day <= str(last_day)
        and stats_before[day].files > num_files > 0
    }
    if to_compact:
        run_dir = f"{_STAGING_DIR}/{table.new_name('run')}"
        _write_compacted_files(spark, path, to_compact, f"{path}/{run_dir}/new")
        for day in to_compact:
            if _get_partition_stats(table, day) != stats_before[day]:
                raise RuntimeError(
                    f"another writer changed {day} in {path}; it was not compacted"
                )
            table.rename(f"day={day}", f"{run_dir}/old/day={day}")
            _promote_staged_files(table, run_dir)

    stats_after = stats_before | {
        day: _get_partition_stats(table, day) for day in to_compact
    }
    rows = [
        (day, stats_before[day].size, stats_before[day].files, stats_after[day].files)
        for day in days
    ]
    return spark.createDataFrame(rows, _STATS_SCHEMA)


def _get_partition_stats(table: Folder, day: str) -> _PartitionStats:
    partition = f"day={day}"
    names = set(table.names(partition))
    hidden = {name for name in names if name.startswith(("_", "."))}
    hidden_bytes = sum(table.size(f"{partition}/{name}") for name in hidden)
    return _PartitionStats(len(names - hidden), table.size(partition) - hidden_bytes)


def _write_compacted_files(
    spark: SparkSession, path: str, file_counts: Mapping[str, int], target: str
) -> None:
    """Repartition each day into its target number of files and write them to ``target``.

    Rows are hashed by source file name and row index, so duplicate rows are spread evenly too.
    """
    reader = spark.read.options(basePath=path, mergeSchema=True)
    df = reader.parquet(*(f"{path}/day={day}" for day in file_counts))

    def lookup_by_day(values: list[int]) -> Column:
        return F.map_from_arrays(F.lit(list(file_counts)), F.lit(values))[
            F.col("day").cast("string")
        ]

    *offsets, total_files = accumulate(file_counts.values(), initial=0)
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    file_id = (
        lookup_by_day(offsets)
        + F.pmod(position_hash, lookup_by_day(list(file_counts.values())))
    ).cast("int")
    repartitioned = (
        df.withColumn("_file", file_id)
        .repartitionById(total_files, "_file")
        .drop("_file")
    )
    repartitioned.write.option("maxRecordsPerFile", 0).partitionBy("day").parquet(
        target
    )


def _promote_staged_files(table: Folder, run_dir: str) -> None:
    """Promote a run's staged files for each partition whose old files have been moved out."""
    for partition in set(table.names(f"{run_dir}/old")).intersection(
        table.names(f"{run_dir}/new")
    ):
        if not table.has(partition):
            table.rename(f"{run_dir}/new/{partition}", partition)
            continue
        # Another writer recreated the partition after the run was interrupted.
        for file_name in table.names(f"{run_dir}/new/{partition}"):
            table.rename(
                f"{run_dir}/new/{partition}/{file_name}", f"{partition}/{file_name}"
            )
