"""Intermediate tables in the shared folder that hold disk space only while they are needed."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from bidloom.session import session_settings
from bidloom.storage import make_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Compute a frame into the shared folder, and release the shuffle files that led to it."""
    return _materialize(frame, make_scratch_path(frame.sparkSession, name))


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what a function of a frame returns, then remove the tables it made on the way."""

    @wraps(step)
    def run(frame: DataFrame, *arguments, **options) -> DataFrame:
        path = make_scratch_path(frame.sparkSession, step.__name__.lstrip("_"))
        with scratch_scope(frame.sparkSession):
            return _materialize(step(frame, *arguments, **options), path)

    return run


def _materialize(frame: DataFrame, path: str) -> DataFrame:
    with session_settings(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
