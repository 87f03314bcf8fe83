"""Test corpus operators under task retries, and cleanup of their intermediate files."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from bidloom.llm.curriculum import build_source_schedules, plan_mix
from bidloom.llm.scratch import stored, stored_result
from bidloom.llm.substrings import remove_repeated_passages
from tests.llm.samples import (
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_words,
)
from tests.support import assert_rows


def mixed(table):
    schedules = build_source_schedules(table.sparkSession, {"all": (1, 3)})
    return plan_mix(table.selectExpr("*", "'all' AS source"), schedules, budget=0.5)


@pytest.mark.parametrize("operator", [mixed, remove_repeated_passages])
def test_task_retries_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[:1]
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            yield batch[1:]

    docs = documents(
        spark,
        assign_random_ids(
            apply_random_edits(generate_words(n % 3, 200), n, 2) for n in range(40)
        ),
    )
    assert_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)), operator(docs)
    )


def test_stored_result_deletes_intermediate_files(spark):
    intermediate_files = []

    @stored_result
    def double_ids(df):
        staged_df = stored(df, "copy")
        intermediate_files.extend(
            Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()
        )
        return staged_df.selectExpr("2 * id AS twice")

    assert_rows(double_ids(spark.range(3)), [(0,), (2,), (4,)])
    assert intermediate_files and not any(path.exists() for path in intermediate_files)
