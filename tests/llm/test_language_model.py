"""Test the hidden Markov model against path enumeration, and scores against brute-force counts."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bidloom.llm.hmm import SYMBOL_DTYPE, HiddenMarkovModel, train_hmm
from bidloom.llm.language_model import LanguageModelConfig, score_language
from tests.llm import brute_force
from tests.llm.samples import documents, generate_words, add_clashing_columns
from tests.support import assert_rows

RNG = np.random.default_rng(0)
MODEL = HiddenMarkovModel(
    RNG.dirichlet(np.ones(3)),
    RNG.dirichlet(np.ones(3), 3),
    RNG.dirichlet(np.ones(4), 3).T,
)


def as_binary(sequences) -> pa.Array:
    return pa.array(
        [np.array(symbols, SYMBOL_DTYPE).tobytes() for symbols in sequences]
    )


def compute_path_probabilities(symbols) -> dict[tuple, float]:
    return {
        path: MODEL.start[path[0]]
        * math.prod(MODEL.moves[transition] for transition in pairwise(path))
        * math.prod(MODEL.emissions[symbols, path])
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_matches_sum_over_all_paths():
    sequences = [[2], [0, 1, 3, 3, 2, 0], [1, 1], [3, 0, 0, 2]]
    expected = [
        math.log10(sum(compute_path_probabilities(symbols).values()))
        for symbols in sequences
    ]
    assert MODEL.log10_likelihoods(as_binary(sequences)) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_weight_paths_by_posterior_probability():
    sequences = [[0, 1, 3, 3, 2], [3, 0, 0], [1, 2, 1], [2]]
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        probabilities = compute_path_probabilities(symbols)
        for path, probability in probabilities.items():
            weight = probability / sum(probabilities.values())
            np.add.at(expected, ([0, *np.add(path[:-1], 1)], path), weight)
            np.add.at(expected, (np.add(symbols, 4), path), weight)
    assert MODEL.expected_counts(as_binary(sequences)) == pytest.approx(
        expected, rel=1e-4
    )


def test_training_increases_likelihood_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    sequences = as_binary(3 * (n % 2) + rng.integers(0, 3, 400) for n in range(200))
    sequences_df = spark.createDataFrame(pa.table({"symbols": sequences}))

    def train_and_score(partitions: int, iterations: int) -> float:
        model = train_hmm(
            sequences_df.repartition(partitions), np.full(6, 1 / 6), 2, iterations
        )
        return model.log10_likelihoods(sequences).mean() / 400

    log_likelihood = train_and_score(5, 4)
    assert train_and_score(5, 0) < train_and_score(5, 1) < log_likelihood
    assert log_likelihood == pytest.approx(math.log10(1 / 3), abs=0.01)
    assert log_likelihood == pytest.approx(train_and_score(1, 4), rel=1e-6)


def test_coherent_held_out_text_scores_higher_than_shuffled_text(spark):
    def generate_topic_words(topic: int, seed: int) -> list[str]:
        return [
            f"{'ab'[topic]}{word}" for word in generate_words(seed, 200, vocabulary=30)
        ]

    coherent_words = generate_topic_words(0, -1) + generate_topic_words(1, -2)
    rows = [(n, " ".join(generate_topic_words(n % 2, n))) for n in range(200)]
    rows += [
        (-1, " ".join(coherent_words)),
        (-2, " ".join(random.Random(0).sample(coherent_words, 400))),
    ]
    scores_df = score_language(
        documents(spark, rows), F.col("doc_id") < 0, LanguageModelConfig(4)
    )
    shuffled, coherent = scores_df.filter("held_out").sort("doc_id").collect()
    assert coherent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < coherent.base_score < coherent.score - 400 * 0.25


@pytest.mark.parametrize("last_training_id", [6, 0])
def test_edge_case_rows_match_brute_force_with_broadcast_or_joined_counts(
    spark, last_training_id
):
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, "The the\tTHE É é"),
            (3, "The the\tTHE É é"),
            (4, "</s> a a b"),
        ),
        *(
            (5, " ".join(generate_words(0, 20_000, 500))),
            (7, "the unseen b w7"),
            (8, None),
        ),
        *([(None, "no id")] if last_training_id else []),
    ]
    config = LanguageModelConfig(
        states=2, iterations=1, own_symbols=3, shipped_counts=100
    )
    documents_df = add_clashing_columns(documents(spark, rows))
    scores_df = score_language(documents_df, F.col("doc_id") > last_training_id, config)
    expected = brute_force.compute_laplace_scores(
        rows, lambda doc_id: (doc_id or 0) > last_training_id
    )
    assert_rows(scores_df.drop("score"), expected)
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())
