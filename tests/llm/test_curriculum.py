"""Test the data mix against iterative allocation, and training order against schedule integrals."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidloom.llm.curriculum import (
    build_source_schedules,
    plan_mix,
    assign_schedules_round_robin,
    training_order,
    with_sequence,
)
from tests.llm import brute_force
from tests.llm.samples import add_clashing_columns
from tests.support import assert_rows, get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def corpus(spark, doc_counts: dict):
    rng = random.Random(0)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, "word " * rng.randint(1, 9))
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


@pytest.mark.parametrize(("budget", "max_epochs"), [(1.5, 2), (0.3, 1), (5.0, 3)])
def test_targets_match_reference_and_are_met_within_half_a_document(
    spark, budget, max_epochs
):
    docs = corpus(spark, {"Z": 30, "a": 900, "b": 150, "c": 260, "é": 5, None: 400})
    weights = {"Z": 3, "a": 1, "b": 2, "c": 3, "é": 1, None: 2}
    plan = plan_mix(
        docs,
        assign_schedules_round_robin(docs, [(5, 1), (1,), (0, 4, 0)]),
        budget,
        max_epochs,
    )
    source_totals = (
        plan.groupBy("source", "source_size", "target").sum("size", "taken").collect()
    )
    sizes = {source: size for source, _, _, size, _ in source_totals}
    expected_targets = brute_force.allocate_budget(sizes, weights, budget, max_epochs)
    for source, source_size, target, size, sampled_size in source_totals:
        assert (source_size, target) == (size, pytest.approx(expected_targets[source]))
        assert abs(sampled_size - target) <= 4.5
    assert plan.where(F.col("taken") > max_epochs * F.col("size")).isEmpty()


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    docs = corpus(spark, {"fading": 1500, "late": 1500, "level": 1500})
    schedules = {"fading": (2, 0), "late": (0, 0, 4), "level": (1,)}
    cdfs = {
        "fading": lambda t: 2 * t - t * t,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
        "level": lambda t: t,
    }

    def build_order(df):
        return training_order(
            plan_mix(df, build_source_schedules(spark, schedules), 1.5, 2)
        )

    ordered_df = build_order(docs)
    ordered_pdf = ordered_df.toPandas()
    assert ordered_pdf["position"].is_monotonic_increasing
    assert "rangepartitioning(position" in get_physical_plan(ordered_df)
    for source, source_pdf in ordered_pdf.groupby("source"):
        for progress in np.linspace(0.1, 1, 10):
            cumulative_size = source_pdf["size"][
                source_pdf["position"] <= progress
            ].sum()
            assert (
                abs(
                    cumulative_size
                    - cdfs[source](progress) * source_pdf["target"].max()
                )
                <= 4.5
            )
    assert_rows(build_order(docs.repartition(7)), ordered_df, ordered=True)


def test_sequence_follows_written_order_regardless_of_file_read_order(spark, tmp_path):
    skewed_df = (
        spark.range(0, 700, numPartitions=7).where("id % 100 < id / 10").toDF("n")
    )
    add_clashing_columns(skewed_df).write.parquet(f"{tmp_path}/order")
    result_df = with_sequence(
        spark.read.parquet(f"{tmp_path}/order").select("row", "n")
    )
    assert_rows(
        result_df.select("sequence", "n"),
        enumerate(row[0] for row in skewed_df.collect()),
    )
    assert_rows(with_sequence(spark.range(1)), [(0, None)])


def test_handles_edge_case_rows(spark):
    rows = [
        *(
            (1, "a", None),
            (2, "a", ""),
            (3, "a", "x y"),
            (3, "a", "x y"),
            (None, "a", "x\ty\nz"),
        ),
        *(
            (4, "blank", " "),
            (5, "unlisted", "x"),
            (6, "off", "x"),
            (7, None, "w " * 100_000),
        ),
    ]
    docs = add_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    schedules = build_source_schedules(
        spark, {"a": (1,), "blank": (1,), "off": (0, 0), None: (1,)}
    )
    plan = plan_mix(docs, schedules, budget=1.0, max_epochs=2)
    assert_rows(
        plan.select("doc_id", "size", "source_size", "target", "taken"),
        [
            *(
                (1, 0, 7, 14.0, 0),
                (2, 0, 7, 14.0, 0),
                (3, 2, 7, 14.0, 4),
                (3, 2, 7, 14.0, 4),
            ),
            *(
                (None, 3, 7, 14.0, 6),
                (4, 0, 0, 0.0, 0),
                (5, 1, 1, 0.0, 0),
                (6, 1, 1, 0.0, 0),
            ),
            (7, 100_000, 100_000, 99_995.0, 100_000),
        ],
    )
    assert_rows(
        training_order(plan).groupBy("lane", "row").count(), [("mine", "mine", 7)]
    )


@pytest.mark.parametrize("schedule", [(), (1, -1), (float("nan"),)])
def test_rejects_invalid_schedules(spark, schedule):
    with pytest.raises(ValueError, match="schedule"):
        build_source_schedules(spark, {"a": schedule})
