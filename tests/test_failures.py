"""Tests for jobs whose tasks fail partway through and are retried."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from bidloom.operators.cleaning import clean
from bidloom.operators.sampling import stratified_sample
from bidloom.reports import latency, traders
from bidloom.session import session_settings
from bidloom.storage import checkpoint, get_shared_folder
from bidloom.tables import load_table
from tests.support import assert_rows


@pytest.fixture
def records(spark, awkward_dir):
    return clean(load_table(spark, awkward_dir, "bid_records"))


@pytest.fixture
def unreliable(spark, records):
    """Yield the same records from tasks whose first attempt fails after emitting two batches."""

    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            yield batch

    small_batch_settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "10000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_batch_settings):
        yield records.mapInArrow(fail_first_attempt, records.schema)


def test_injected_failure_triggers_task_retry(unreliable):
    attempts = unreliable.rdd.map(lambda _: TaskContext.get().attemptNumber())
    assert set(attempts.collect()) == {1}


@pytest.mark.parametrize(
    "job",
    [
        traders.concentration,
        traders.identity_groups,
        latency.percentiles,
        lambda df: stratified_sample(df, ["exchange"], 20, sort_rows=100),
    ],
)
def test_task_retries_do_not_change_results(records, unreliable, job):
    assert_rows(job(unreliable), job(records))


def test_checkpoint_writes_to_shared_storage_instead_of_executor_storage(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*"))
    checkpointed_df = checkpoint(spark.range(10, numPartitions=3))
    assert len(set(shared_dir.rglob("part-*")) - existing_files) == 3
    assert checkpointed_df.count() == 10
