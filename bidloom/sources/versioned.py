"""Versioned Parquet tables with atomic, labelled commits.

Plain Parquet cannot be updated, and overwriting a folder destroys it if the job fails halfway.
Here each commit writes a new folder under ``data/`` and is then published by one small marker file
under ``_commits/``, which lists the folders that make up the table. Readers need only the latest
marker, so commits are atomic and read overhead does not grow with the commit history. A marker's
name includes the writer's label, which is used to detect a duplicate increment or a replayed
micro-batch. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.operators.relational import null_safe_join
from bidloom.storage import Folder, scratch_table

DELETED_COLUMN = "_deleted"
_COMMIT_COLUMN = "_commit"
_PARTITION_COLUMN = "_section"

# Markers are grouped into subfolders so that finding the latest one needs only a short listing.
_MARKERS_PER_FOLDER = 256

# Appended folders whose combined size exceeds this are not worth compacting.
_MERGE_BYTES = 2**30

_LOG = logging.getLogger(__name__)


class Commit(NamedTuple):
    """Metadata for one version of the table.

    ``rows`` maps each base data folder to the number of appends it contains, and ``changes`` lists
    the upsert folders to merge on top of them at read time.
    """

    number: int = 0
    label: str | None = None
    schema: dict | None = None
    keys: Sequence[str] = ()
    rows: dict[str, int] = {}
    changes: Sequence[str] = ()

    @property
    def folders(self) -> set[str]:
        """The top-level folders in ``data/`` that this version references."""
        return {path.partition("/")[0] for path in (*self.rows, *self.changes)}


class VersionedTable:
    """A versioned Parquet table at ``path``. Only writers need the other arguments.

    ``keys`` is the primary key. An upsert writes only the changed rows, and after ``compact_after``
    upserts they are compacted into the base data, sorted by key. ``section`` is an optional
    partition expression, a short string derived from the keys such as a date; with it, compaction
    rewrites only the changed partitions. Likewise, every ``compact_after`` small appends are
    compacted into one folder, and those folders are compacted in turn.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        compact_after: int = 16,
        section: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self._compact_after = compact_after
        self._section = section
        self._markers = Folder(spark, f"{path}/_commits")
        self._data = Folder(spark, f"{path}/data")
        self._written: list[Commit] = []

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        for folder in reversed(self._markers.names()):
            if markers := self._markers_in(folder):
                return Commit(**json.loads(self._markers.read_text(markers[-1])))
        return Commit()

    def labels(self) -> list[str]:
        """Return the labels of all unexpired commits, oldest first."""
        markers = (
            name
            for folder in self._markers.names()
            for name in self._markers_in(folder)
        )
        return [unquote(marker.partition(".")[2]) for marker in markers]

    def has(self, label: str) -> bool:
        """Return whether an unexpired commit has this label."""
        return label in self.labels()

    def read(self, from_section: str = "") -> DataFrame:
        """Read the current snapshot; later commits do not affect the returned DataFrame.

        Partitions before ``from_section`` are pruned without listing their folders.
        """
        latest = self.latest()
        if not latest.number:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        if not from_section:
            return self._read(latest)
        partitions = {
            path: n
            for path, n in latest.rows.items()
            if _parse_partition_value(path) >= from_section
        }
        return self._read(latest._replace(rows=partitions)).filter(
            self._section >= from_section
        )

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``."""
        base = self.latest()
        self._publish(base, label, rows, rows=self._write_rows(base, rows), changes=[])

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows to a table without keys. Empty input adds a commit but no data folder."""
        if self.keys:
            raise ValueError(f"{self.path} has keys, so rows must be upserted")
        base = self.latest()
        new_folders = self._write_rows(base, rows)
        if self._scan(rows.schema, new_folders).isEmpty():
            for folder in new_folders:
                self._data.remove(folder)
            new_folders = {}
        base = self._publish(base, label, rows, rows=base.rows | new_folders)
        while to_compact := self._mergeable(base):
            compacted_df = self._read(base._replace(rows=to_compact))
            written = dict.fromkeys(
                self._write_rows(base, compacted_df), sum(to_compact.values())
            )
            retained = {
                folder: n for folder, n in base.rows.items() if folder not in to_compact
            }
            base = self._publish(base, label, compacted_df, rows=retained | written)

    def upsert(self, changes: DataFrame, label: str = "") -> None:
        """Insert or replace one row per key, or delete the key if ``DELETED_COLUMN`` is true."""
        if not self.keys:
            raise ValueError(f"the keys of {self.path} are needed to upsert rows")
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        base = self.latest()
        upserts_df = changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        if not base.number:
            self.replace(upserts_df, label)
            return
        new_folders = self._write(
            base, changes.withColumn(_COMMIT_COLUMN, F.lit(base.number))
        )
        base = self._publish(
            base, label, upserts_df, changes=[*base.changes, *new_folders]
        )
        if len(base.changes) >= self._compact_after:
            self._fold_changes(base)

    def accumulate(
        self, increment_df: DataFrame, agg_exprs: Sequence[Column], label: str
    ) -> None:
        """Merge an increment with one row per key into the table.

        ``agg_exprs`` are the aggregations that combine an existing row with a new one.
        """
        if self.latest().number:
            increment_df = scratch_table(increment_df, "increment")
            existing_df = null_safe_join(
                self.read(), increment_df, self.keys, "left_semi"
            )
            increment_df = (
                existing_df.unionByName(increment_df)
                .groupBy(*self.keys)
                .agg(*agg_exprs)
            )
        self.upsert(increment_df, label)

    def superseded(self) -> list[str]:
        """Return the paths of the data folders that the table no longer references."""
        latest = self.latest()
        candidates = {
            name for name in self._data.names() if name < f"{latest.number + 1:012d}"
        }
        return [
            f"{self._data.path}/{name}" for name in sorted(candidates - latest.folders)
        ]

    def expire(self, grace: int) -> None:
        """Expire this instance's commits, retaining the latest and the ``grace`` before it.

        Their labels and unreferenced data folders are deleted too. Commits and folders from earlier
        runs are never removed.
        """
        while len(self._written) > grace + 1:
            expired = self._written.pop(0)
            self._markers.remove(_get_marker_path(expired))
            for folder in filter(
                self._data.made, expired.folders - self._written[0].folders
            ):
                self._data.remove(folder)

    def _markers_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._markers.names(folder)
            if name[0].isdigit()
        ]

    def _read(self, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        base_df = self._scan(schema, commit.rows)
        if not commit.changes:
            return base_df
        change_schema = (
            StructType(schema.fields[:])
            .add(DELETED_COLUMN, "boolean")
            .add(_COMMIT_COLUMN, "integer")
        )
        changes_df = self._scan(change_schema, commit.changes)
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*commit.keys), commit.keys, "left_anti"
        )
        if len(commit.changes) > 1:
            latest_first_window = Window.partitionBy(*commit.keys).orderBy(
                F.desc(_COMMIT_COLUMN)
            )
            changes_df = changes_df.withColumn(
                _COMMIT_COLUMN, F.row_number().over(latest_first_window)
            )
            changes_df = changes_df.filter(F.col(_COMMIT_COLUMN) == 1)
        return unchanged_df.unionByName(
            changes_df.filter(~F.col(DELETED_COLUMN)).drop(
                DELETED_COLUMN, _COMMIT_COLUMN
            )
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        paths = (f"{self._data.path}/{folder}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _mergeable(self, commit: Commit) -> dict[str, int]:
        """Return the newest folders to compact, if enough are small with equal append counts."""
        candidates = dict(list(commit.rows.items())[-self._compact_after :])
        is_full_tier = (
            len(candidates) == self._compact_after > 1
            and len(set(candidates.values())) == 1
        )
        return (
            candidates
            if is_full_tier and sum(map(self._data.size, candidates)) < _MERGE_BYTES
            else {}
        )

    def _fold_changes(self, base: Commit) -> None:
        to_compact = base.rows
        if self._section is not None:
            changes_df = self._scan(StructType.fromJson(base.schema), base.changes)
            changed_partitions = {
                row[0] for row in changes_df.select(self._section).distinct().collect()
            }
            to_compact = {
                path: n
                for path, n in to_compact.items()
                if _parse_partition_value(path) in changed_partitions
            }
        compacted_df = self._read(base._replace(rows=to_compact)).repartitionByRange(
            *self.keys
        )
        retained = {path: n for path, n in base.rows.items() if path not in to_compact}
        data_folders = retained | self._write_rows(base, compacted_df)
        self._publish(base, base.label, compacted_df, rows=data_folders, changes=[])

    def _write_rows(self, base: Commit, rows: DataFrame) -> dict[str, int]:
        if self._section is not None:
            rows = rows.withColumn(_PARTITION_COLUMN, self._section)
            rows = rows.sortWithinPartitions(_PARTITION_COLUMN, *self.keys)
        elif self.keys:
            rows = rows.sortWithinPartitions(*self.keys)
        return dict.fromkeys(self._write(base, rows), 1)

    def _write(self, base: Commit, rows: DataFrame) -> list[str]:
        """Write a new folder and return its path, or its partition paths, relative to ``data/``."""
        name = self._data.new_name(f"{base.number + 1:012d}")
        if _PARTITION_COLUMN not in rows.columns:
            rows.write.parquet(f"{self._data.path}/{name}")
            return [name]
        rows.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self._data.path}/{name}")
        return [f"{name}/{entry}" for entry in self._data.names(name) if "=" in entry]

    def _publish(
        self, base: Commit, label: str, like: DataFrame, /, **folders
    ) -> Commit:
        commit = base._replace(
            number=base.number + 1,
            label=label,
            schema=like.schema.jsonValue(),
            keys=self.keys,
            **folders,
        )
        if self.latest().number != base.number:
            raise RuntimeError(
                f"another writer changed {self.path}; nothing was published"
            )
        self._markers.publish(_get_marker_path(commit), json.dumps(commit._asdict()))
        self._written.append(commit)
        _LOG.info("published commit %d of %s", commit.number, self.path)
        return commit


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the versioned table at ``path``."""
    return VersionedTable(spark, path).read()


def make_short_label(name: str) -> str:
    """Hash a potentially long name, such as a path, into a fixed-length commit label."""
    return sha256(name.encode()).hexdigest()


def _parse_partition_value(path: str) -> str:
    return path.rpartition("=")[2]


def _get_marker_path(commit: Commit) -> str:
    folder = commit.number // _MARKERS_PER_FOLDER
    return f"{folder:010d}/{commit.number:012d}.{quote(commit.label, safe='')}"
