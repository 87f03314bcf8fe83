"""State store settings. A query's checkpoint pins them on the first run."""

from math import isqrt

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would cost a lookup before every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def small_state(spark: SparkSession) -> dict[str, str]:
    """Return settings for state with one row per exchange or period, regardless of data volume.

    Every state partition writes files in every batch and receives only partial aggregates, so this
    uses far fewer shuffle partitions than the session does for full records.
    """
    return {
        _SHUFFLE_PARTITIONS_SETTING: str(
            isqrt(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
        )
    }


def large_state(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings that keep state that grows with the data on executors' disks.

    Settings already configured in the session are not overridden.
    """
    return {
        name: value
        for name, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
