"""Test the boosted trees and the quality classifier. The low-quality texts are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from bidloom.llm import quality
from bidloom.llm.boosting import BoostingConfig, grow_forest
from bidloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from tests.llm.samples import documents, generate_words, add_clashing_columns
from tests.support import assert_rows

HIGH_QUALITY_TEXTS = [" ".join(generate_words(seed, 20 + seed)) for seed in range(30)]
LOW_QUALITY_TEXTS = ["BUY NOW!! " * (10 + seed) for seed in range(30)]


@pytest.fixture
def labelled(spark):
    labels = [(n, int(n < len(HIGH_QUALITY_TEXTS))) for n in range(60)]
    edge_case_labels = [(0, 1), (1, None), (2, 7), (None, 0), (999, 0)]
    return (
        add_clashing_columns(
            documents(
                spark,
                [
                    *enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
                    (0, HIGH_QUALITY_TEXTS[0]),
                    (None, "x"),
                ],
            )
        ),
        spark.createDataFrame(labels + edge_case_labels, "doc_id long, quality int"),
    )


def test_trees_learn_interaction_and_vectorized_predictions_match_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 1] > -0.2)).astype(float)
    forest = grow_forest(rows[:3000], labels[:3000], BoostingConfig(trees=40))
    probabilities = forest.probabilities(rows[3000:])
    assert ((probabilities >= 0.5) == labels[3000:]).mean() >= 0.98

    for row, probability in zip(rows[3000:3020], probabilities, strict=False):
        log_odds = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_text_statistics_are_independent_of_batching():
    texts = ["go go", "go Go go go\ngo Go go go", None, "", "go"]
    batch_stats = text_statistics(pa.array(texts))
    expected = {
        "words": 8,
        "repeated_words": 6 / 8,
        "doubled_words": 3 / 8,
        "repeated_lines": 0.5,
    }
    assert {name: batch_stats[name][1] for name in expected} == expected
    for i, text in enumerate(texts):
        single_stats = text_statistics(pa.array([text], pa.string()))
        assert all(
            single_stats[name][0] == pytest.approx(values[i])
            for name, values in batch_stats.items()
        )


def test_edge_case_rows_are_scored_on_full_text(spark, labelled):
    model = fit_quality_model(*labelled)
    spam_with_clean_prefix = " ".join(generate_words(99, 3000)) + " BUY NOW!!" * 200_000
    rows = [
        (1, HIGH_QUALITY_TEXTS[3]),
        (1, HIGH_QUALITY_TEXTS[3]),
        (None, HIGH_QUALITY_TEXTS[4]),
        (2, LOW_QUALITY_TEXTS[3]),
        (3, spam_with_clean_prefix),
    ]
    documents_df = add_clashing_columns(documents(spark, rows))
    assert_rows(
        drop_low_quality(documents_df, model),
        add_clashing_columns(documents(spark, rows[:3])),
    )

    blank_df = add_clashing_columns(documents(spark, [(1, None), (2, "")]))
    null_row, empty_row = score_quality(blank_df, model).collect()
    assert 0 < null_row.score == empty_row.score < 1
    assert (null_row.predicted, null_row.row) == (int(null_row.score >= 0.5), "mine")


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, monkeypatch
):
    monkeypatch.setattr(quality, "grow_forest", lambda rows, labels, _: rows.tolist())
    documents_df, labels_df = labelled
    sample = fit_quality_model(documents_df, labels_df, max_examples=25)
    assert len(sample) == 25
    assert (
        fit_quality_model(documents_df.repartition(7), labels_df, max_examples=25)
        == sample
    )
    assert len(fit_quality_model(documents_df, labels_df)) == 60


@pytest.mark.parametrize(
    ("kept", "low", "high"), [("false", 0.5, 0.5), ("quality = 1", 0.9, 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(labelled, kept, low, high):
    documents_df, labels_df = labelled
    scores_df = score_quality(
        documents_df, fit_quality_model(documents_df, labels_df.filter(kept))
    ).select("score")
    [(score,)] = scores_df.distinct().collect()
    assert low <= score <= high
