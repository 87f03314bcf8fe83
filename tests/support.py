"""Helpers for comparing results and for building small inputs."""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from bidloom.schema import FEED_SCHEMA, RAW_SCHEMA
from bidloom.storage import Folder

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def utc(text: str) -> datetime:
    """Parse an ISO timestamp without a time zone as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


# Make Spark join and partition small tables as it would large ones.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}

_RECORD_DEFAULTS = {
    "arrived_at": utc("2025-03-03 11:00"),
    "exchange": "ALPHA",
    "trader": "Acme",
    "traderid": 1,
    "domain": ".ONE",
    "country": "Utopia",
    "device": "Laptop",
    "requests": 10,
    "bids": 5,
    "timeouts": 1,
}


def make_raw_record(**fields) -> dict:
    """Build a default raw record with the given field overrides."""
    raw_defaults = {
        "datetime": "2025-03-03 10:00:00",
        "revenue": "$2.50",
        "avg_time": "100.0",
    }
    return {"load_id": 1, **_RECORD_DEFAULTS, **raw_defaults, **fields}


def make_feed_record(**fields) -> dict:
    """Build a default feed record with the given field overrides."""
    feed_defaults = {
        "datetime": utc("2025-03-03 10:00"),
        "revenue": 2.5,
        "avgtime": 100.0,
    }
    return {"file_id": 1, **_RECORD_DEFAULTS, **feed_defaults, **fields}


def make_raw_df(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with one raw record per dict of field overrides."""
    return spark.createDataFrame(
        [make_raw_record(**fields) for fields in overrides], RAW_SCHEMA
    )


def make_feed_df(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with one feed record per dict of field overrides."""
    return spark.createDataFrame(
        [make_feed_record(**fields) for fields in overrides], FEED_SCHEMA
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in order as tuples, with timezone-aware timestamps."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def interrupted_commit(seen_as: type[Exception] = InterruptedError) -> Iterator[None]:
    """Interrupt a job after it writes a commit's data but before it publishes the commit."""
    with patch.object(Folder, "publish", side_effect=InterruptedError):
        with pytest.raises(seen_as):
            yield


@contextmanager
def stopped_at_rename(
    target: str, seen_as: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Interrupt a job just before a rename whose destination matches the regex ``target``."""
    original_rename = Folder.rename

    def rename_or_raise(folder: Folder, name: str, new_name: str) -> None:
        if re.search(target, f"{folder.path}/{new_name}"):
            raise InterruptedError
        original_rename(folder, name, new_name)

    with patch.object(Folder, "rename", rename_or_raise), pytest.raises(seen_as):
        yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_rows(
    actual: DataFrame | Sequence[tuple],
    expected: DataFrame | Iterable[tuple],
    *,
    ordered=False,
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order unless ``ordered``."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for left, right in zip(actual, expected, strict=True):
        assert left == right or all(
            _values_match(a, b) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches a DuckDB query's schema, rows and any top-level ORDER BY."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows(df, expected.fetchall(), ordered="\nORDER BY" in sql)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (1, str(v)) if v is not None and not isinstance(v, float) else (0, "")
        for v in row
    ]
    float_keys = [
        v if isinstance(v, float) and not math.isnan(v) else math.inf for v in row
    ]
    return exact_keys, [(v is None, v != v) for v in row], float_keys


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
