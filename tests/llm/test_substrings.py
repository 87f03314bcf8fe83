"""Test passage deduplication against a brute-force reference that stores every window."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.llm import substrings
from bidloom.llm.substrings import factorize, remove_repeated_passages
from bidloom.llm.words import Words
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_words,
    add_clashing_columns,
)
from tests.support import assert_rows


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=40), min_size=1),
    st.integers(1, 6),
)
def test_factors_match_earlier_text_and_cover_every_repeated_window(passages, window):
    texts = [" ".join(words) for words in passages]
    all_words = [word for words in passages for word in words]
    covered = set()
    for start, source, length in factorize(Words.of(pa.array(texts)), window):
        assert (
            source < start
            and all_words[start : start + length] == all_words[source : source + length]
        )
        covered.update(range(start, start + length))
    expected = brute_force.remove_repeated_spans(list(enumerate(texts)), window)
    assert [word for i, word in enumerate(all_words) if i not in covered] == sum(
        expected.values(), []
    )


def test_finds_repeat_across_factor_boundary():
    words = Words.of(pa.array(["a b c d", "c d e f", "a b c d e f"]))
    assert list(factorize(words, 4)) == [(8, 0, 4), (10, 4, 4)]


@pytest.mark.parametrize(("window", "lane_size"), [(20, 512), (20, 3), (5, 2)])
def test_deduplication_is_independent_of_block_and_lane_size(
    spark, monkeypatch, window, lane_size
):
    monkeypatch.setattr(substrings, "_BLOCK_WORDS", 500)
    long_words = generate_words(0, 30_000)
    texts = [
        *(
            long_words,
            apply_random_edits(long_words, 0, 40),
            long_words[7000:7020],
            long_words[9000:9019],
        ),
        *(
            apply_random_edits(generate_words(1, 150), seed, seed % 5)
            for seed in range(40)
        ),
        *(
            generate_words(seed, 9, 3)
            + generate_words(2, 13)
            + generate_words(-seed, 9, 2)
            for seed in range(60)
        ),
        *(generate_words(seed, 900, 2) for seed in range(3)),
        *(["ha"] * 21, ["ho"] * 20, ["tick", "tock"] * 3000, generate_words(3, 15) * 3),
    ]
    rows = assign_random_ids(texts)
    actual = remove_repeated_passages(
        documents(spark, rows), window, lane_size
    ).collect()
    expected = brute_force.remove_repeated_spans(rows, window)
    assert {row.doc_id: brute_force.words(row.text) for row in actual} == expected
    assert all(
        row.n_words - row.n_removed == len(expected[row.doc_id]) for row in actual
    )


def test_handles_edge_case_rows(spark):
    cases = [
        ((1, None), (None, 0, 0, [])),
        ((2, ""), ("", 0, 0, [])),
        ((3, " é b\tc "), (" é b\tc ", 3, 0, [])),
        ((4, "x\n\né  b c\ny É b c"), ("x\n\ny É b c", 8, 3, [{"start": 1, "end": 4}])),
        ((5, "p q r"), ("p q r", 3, 0, [])),
        ((5, "p q r"), ("p q r", 3, 0, [])),
        ((5, "s t u"), ("s t u", 3, 0, [])),
        ((None, "s t u p q r"), ("", 6, 6, [{"start": 0, "end": 6}])),
    ]
    result_df = remove_repeated_passages(
        add_clashing_columns(documents(spark, (row for row, _ in cases))), 3
    )
    assert_rows(
        result_df.select(
            "doc_id", "text", "n_words", "n_removed", "spans", "row", "start"
        ),
        [(doc_id, *expected, "mine", "mine") for (doc_id, _), expected in cases],
    )
