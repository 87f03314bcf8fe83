"""Test matching within families of lines that share a frequent passage. All text is synthetic."""

import random

from pyspark.sql import functions as F

from bidloom.llm import families, fuzzy_lines, segments
from bidloom.llm.fuzzy_lines import remove_similar_lines
from tests.llm.samples import documents
from tests.llm.test_fuzzy_lines import (
    make_lines_df,
    add_typos,
    remove_near_duplicate_lines,
)
from tests.support import assert_rows


def generate_letters(rng: random.Random, count: int) -> str:
    return "".join(rng.choices("abcdefghijklmnopqrstuvwé语", k=count))


def test_deduplicates_templated_lines_without_enumerating_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(families, "_COUNTED_ONE_IN", 1)
    candidate_counts = []

    def spy_candidate_pairs(lines_df, edit_ratio):
        pairs_df = segments.candidate_pairs(lines_df, edit_ratio)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(fuzzy_lines, "candidate_pairs", spy_candidate_pairs)
    rng, lines = random.Random(5), []
    for template in (
        f"{{}} {generate_letters(rng, 70)}",
        f"{generate_letters(rng, 70)} {{}}",
    ):
        fill_values = [generate_letters(rng, rng.randint(4, 26)) for _ in range(36)]
        fill_values += [add_typos(value, rng, 3) for value in fill_values[:6]]
        family = [template.format(value) for value in fill_values]
        lines += [
            *family,
            *(add_typos(line, rng, len(line) // 10) for line in family[-2:]),
        ]
    rng.shuffle(lines)
    rows = list(enumerate(lines))
    expected = remove_near_duplicate_lines(rows, 64, 90)
    assert 16 <= sum(not text for _, text in expected) < 50
    assert_rows(
        remove_similar_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )
    assert sum(candidate_counts) < 2 * len(lines)


def test_unclustered_lines_match_any_main_component_member_and_each_other(spark):
    prefix = generate_letters(random.Random(6), 80)
    suffixes = ["a" * 20, "a" * 15 + "b" * 5, "a" * 10 + "b" * 10]
    suffixes += ["b" * 20, "c" * 10, "c" * 20, "c" * 9 + "d" * 11]
    lines_df = make_lines_df(
        spark, [prefix + suffix for suffix in suffixes]
    ).withColumns({"root": F.expr("if(node < 3, 0, node)"), "family": F.lit(1)})
    assert_rows(families.family_links(lines_df, 0.9), [(3, 0), (4, 5)])


def test_long_lines_match_when_every_edit_changes_two_bigrams(spark):
    line = generate_letters(random.Random(8), 600)
    texts = [
        line,
        *(
            "".join(char + line[i + 1 : i + 10] for i in range(0, 600, 10))
            for char in "z𐐨"
        ),
    ]
    lines_df = make_lines_df(spark, texts).withColumn("family", F.lit(1))
    assert set(map(frozenset, families.family_links(lines_df, 0.9).collect())) == {
        frozenset(pair) for pair in [(0, 1), (0, 2), (1, 2)]
    }


def test_long_lines_with_dissimilar_bigrams_skip_alignment(spark, monkeypatch):
    rng = random.Random(9)
    prefix = generate_letters(rng, 80)
    lines_df = make_lines_df(
        spark, [prefix + generate_letters(rng, 13) * 40 for _ in range(12)]
    )
    monkeypatch.setattr(
        F, "call_function", lambda name, a, *_: F.raise_error(a).cast("int")
    )
    assert_rows(families.family_links(lines_df.withColumn("family", F.lit(1)), 0.9), [])


def test_large_components_yield_only_cross_component_candidates(spark, monkeypatch):
    monkeypatch.setattr(segments, "_promising", lambda: F.lit(True))
    rng = random.Random(7)
    prefix = generate_letters(rng, 96)
    roots = [0] * 70 + [70] * 70 + [140, 141]
    lines_df = make_lines_df(spark, [prefix + generate_letters(rng, 6) for _ in roots])
    lines_df = lines_df.withColumn(
        "root", F.expr("if(node < 140, node - node % 70, node)")
    )
    candidates = {
        (a, b) for a, b in segments.candidate_pairs(lines_df, 0.1).collect() if a != b
    }
    nodes = range(len(roots))
    assert candidates == {(a, b) for a in nodes for b in nodes if roots[a] != roots[b]}
