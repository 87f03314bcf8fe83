"""Test the built-in corpus queries against brute force on the sample tables, and on empty tables."""

import hashlib
import inspect
import math
import zlib
from itertools import cycle

import numpy as np
import pytest

from bidloom.llm import queries
from bidloom.llm.recipe import load_corpus_table
from bidloom.reference_sql import load_reference_sql
from tests.llm import brute_force
from tests.support import assert_matches_sql, assert_rows, collect_rows

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return collect_rows(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


@pytest.fixture(scope="module")
def points(spark, data_dir):
    return dict(
        collect_rows(load_corpus_table(spark, data_dir, "embeddings").drop("label"))
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def crc32(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.mark.parametrize("query", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_nearest_embeddings(spark, data_dir, points):
    actual = collect_rows(queries.nearest_embeddings(spark, data_dir))
    expected = brute_force.find_top_k_matches(
        points, [vec_id for vec_id in points if vec_id % 20 == 0], 20
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_top_scoring_embeddings(spark, data_dir, points):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in points.items()
    }
    expected = brute_force.find_top_k_matches(
        quantized, [vec_id for vec_id in points if vec_id % 100 == 0], 10
    )
    result_df = queries.top_scoring_embeddings(spark, data_dir)
    assert_rows(result_df, expected, ordered=True)
    assert_matches_sql(
        result_df, load_reference_sql(queries.top_scoring_embeddings), data_dir
    )


def test_texts_without_similar_lines(spark, data_dir, texts):
    actual = queries.texts_without_similar_lines(spark, data_dir).collect()
    distinct_lines = {line for _, text in texts for line in text.split("\n")}
    retained_lines = [
        line
        for row in actual
        for line in row.text.split("\n")
        if any(map(str.isalnum, line))
    ]
    assert len(actual) == len(texts)
    assert (
        0.9 * len(distinct_lines)
        < len(set(retained_lines) & distinct_lines)
        == len(retained_lines)
        < len(distinct_lines)
    )


def test_quality_scores(spark, data_dir, texts):
    scores = queries.quality_scores(spark, data_dir).collect()
    labels = dict(
        collect_rows(load_corpus_table(spark, data_dir, "labels").drop("toxic"))
    )
    assert [row[:2] for row in scores] == [
        (doc_id, crc32(doc_id) % 3 == 1) for doc_id, _ in texts
    ]
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_curriculum_mix(spark, data_dir, texts):
    plan = queries.curriculum_mix(spark, data_dir).toPandas()
    assert dict(zip(plan["doc_id"], plan["size"], strict=True)) == {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts
    }
    sizes = plan.groupby("source")["size"].sum().to_dict()
    targets = brute_force.allocate_budget(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), 1.5, 2
    )
    for source, source_plan in plan.groupby("source"):
        assert source_plan["target"].tolist() == pytest.approx(
            [targets[source]] * len(source_plan)
        )
        assert (
            abs(source_plan["taken"].sum() - targets[source])
            <= source_plan["size"].max() / 2
        )


def test_near_duplicate_groups(spark, data_dir, texts):
    groups_df = queries.near_duplicate_groups(spark, data_dir)
    assert_rows(groups_df, brute_force.jaccard_groups(texts, 3, 90))
    assert_matches_sql(
        groups_df, load_reference_sql(queries.near_duplicate_groups), data_dir
    )


def test_token_digests(spark, data_dir, texts):
    encode = brute_force.load_reference_encoder().encode_ordinary
    token_ids = {doc_id: np.array(encode(text), "<u4") for doc_id, text in texts}
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(token_ids[doc_id]),
            sha256(text.encode()),
        )
        for doc_id, text in texts
    ]
    assert_rows(queries.token_digests(spark, data_dir), expected)


def test_language_scores(spark, data_dir, texts):
    scores_df = queries.language_scores(spark, data_dir)
    expected = brute_force.compute_laplace_scores(
        texts, lambda doc_id: crc32(doc_id) % 7 == 2
    )
    assert_rows(scores_df.drop("score"), expected)
    gain_df = scores_df.where("held_out").selectExpr(
        "sum(score - base_score) / sum(n_tokens)"
    )
    assert gain_df.first()[0] > 0.2


def test_repeated_passages(spark, data_dir, texts):
    retained_words = brute_force.remove_repeated_spans(texts, 20)
    word_counts = {doc_id: len(brute_force.words(text)) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words[doc_id]),
            sha256(" ".join(retained_words[doc_id]).encode()),
        )
        for doc_id, n_words in word_counts.items()
    ]
    assert_rows(queries.repeated_passages(spark, data_dir).drop("spans"), expected)


def test_null_text_has_same_digest_as_empty_text(spark, corpus_with):
    corpus_dir = corpus_with(
        documents=[(1, None, None, None, None), (2, " a \t\n b\r", "en", "s", 8)]
    )
    digests_df = queries.repeated_passages(spark, corpus_dir).select("kept_sha256")
    assert_rows(digests_df, [(sha256(b""),), (sha256(b"a b"),)])
