"""Test the Jaccard join and its connected components against an all-pairs comparison."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bidloom.llm import linking
from bidloom.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_similar_groups,
    similar_pairs,
)
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_words,
    add_clashing_columns,
)
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("n", "percent", "fragments"), [(3, 90, 10), (5, 80, 3), (1, 50, 16)]
)
def test_groups_match_brute_force(spark, n, percent, fragments):
    edit_chain = [generate_words(1, 120)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 1))
    without_original = [
        apply_random_edits(generate_words(2, 110), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    shared_passage = [
        generate_words(3, 100) + generate_words(100 + extra, extra)
        for extra in range(0, 60, 3)
    ]
    short_texts = [
        generate_words(seed, 1 + seed % 9, vocabulary=12) for seed in range(80)
    ]
    rows = assign_random_ids(
        [*edit_chain, *without_original, *shared_passage, *short_texts]
    )
    groups_df = find_similar_groups(
        documents(spark, rows), JaccardJoinConfig(n, percent / 100, fragments)
    )
    assert_rows(groups_df, brute_force.jaccard_groups(rows, n, percent))


def test_lists_all_distinct_similar_pairs_and_links_exact_duplicates_to_first(spark):
    texts = {
        " ".join(apply_random_edits(generate_words(seed % 2, 90), seed, 1 + seed % 4))
        for seed in range(60)
    }
    rows = list(enumerate(sorted(texts)))
    shingle_sets = [brute_force.shingles(text, 3) for _, text in rows]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    edge_case_rows = [
        (99, rows[0][1]),
        (None, rows[0][1]),
        rows[1],
        (100, None),
        (101, None),
    ]
    expected += [
        (0, duplicate_id, len(shingle_sets[0]), 1.0) for duplicate_id in (99, None)
    ]
    assert_rows(
        similar_pairs(
            documents(spark, rows + edge_case_rows), JaccardJoinConfig(3, 0.8)
        ),
        expected,
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_words = generate_words(1, 60_000)
    boundary_words = generate_words(2, 12)
    rows = [
        *(
            (1, None),
            (2, None),
            (3, ""),
            (4, " \t\n"),
            (5, "One two"),
            (6, "ONE\x0bTWO "),
        ),
        *((7, "one"), (8, "É b c"), (9, "é b c"), (10, "one\xa0two")),
        *(
            (11, " ".join(boundary_words)),
            (12, " ".join(boundary_words[:-1])),
            (13, " ".join(boundary_words[2:])),
        ),
        *(
            (14, " ".join(long_words)),
            (15, " ".join(long_words[:50_000] + generate_words(3, 10_000))),
        ),
        *(
            (16, " ".join(apply_random_edits(long_words, 0, 500))),
            (17, "twice"),
            (17, "twice"),
            (17, "another"),
        ),
        *((None, "one two"), (None, "nobody's"), (-5, "another")),
    ]
    groups_df = find_similar_groups(
        add_clashing_columns(documents(spark, rows)), JaccardJoinConfig(3, 0.9)
    )
    assert_rows(groups_df, brute_force.jaccard_groups(rows, 3, 90))
    component_ids = {row.doc_id: row.component_id for row in groups_df.collect()}
    assert [component_ids[doc_id] for doc_id in (2, 6, 9, 12, 13, 15, 16)] == [
        2,
        5,
        9,
        11,
        13,
        15,
        14,
    ]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (None, "a  b"),
        (4, "c"),
        (4, "c"),
        (5, None),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(
        add_clashing_columns(documents(spark, [*rows, (None, "d")]))
    )
    expected = [(2, "A B"), (4, "c"), (5, None), (6, None), (None, "d")]
    assert_rows(deduplicated_df, add_clashing_columns(documents(spark, expected)))


def test_large_bucket_needs_linear_comparisons_and_still_links_outliers(spark):
    cluster_size, pair_counts = 1500, []

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter(
            "b < 1500 OR a = 1234 AND b = 1500 OR a = 1500 AND b = 1502"
        )

    entry = F.struct(F.col("id").alias("node")).alias("entry")
    postings_df = spark.range(cluster_size + 3).select(F.lit(0).alias("bucket"), entry)
    roots_df = linking.linked_groups(
        postings_df, lambda a, b: F.lit(True), verify_pairs
    )
    assert_rows(
        roots_df,
        [(node, 0) for node in (*range(1, cluster_size + 1), cluster_size + 2)],
    )
    assert sum(pair_counts) < 5 * cluster_size


@pytest.mark.parametrize("settings", [{"n": 0}, {"threshold": 0}, {"threshold": 1.1}])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError, match="must be"):
        JaccardJoinConfig(**settings)
