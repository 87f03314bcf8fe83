"""Test BPE encoding against tiktoken, and decoding with round trips."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidloom.llm.bpe import Vocabulary, decode_tokens, encode_texts, merge_bytes
from bidloom.llm.perfect_hash import PerfectHash
from bidloom.llm.recipe import standard_vocabulary
from tests.llm import brute_force
from tests.llm.samples import documents, generate_words, add_clashing_columns
from tests.support import assert_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return standard_vocabulary()


@settings(max_examples=200)
@given(st.sets(st.binary(max_size=4), min_size=1, max_size=300))
def test_perfect_hash_is_minimal_and_collision_free(keys):
    keys = pa.array(keys, pa.large_binary())
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


@settings(max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", max_size=30),
)
def test_heap_merge_matches_naive_lowest_rank_merge(tokens, piece):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    parts = [char.encode() for char in piece]
    while pairs := [
        (ranks[parts[i] + parts[i + 1]], i)
        for i in range(len(parts) - 1)
        if parts[i] + parts[i + 1] in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge_bytes(ranks, piece.encode()) == [ranks[part] for part in parts]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    texts = [
        *(
            None,
            "",
            " ",
            "a  b \n\n c\r\n",
            "It's THEY'RE we'll'",
            "<|endoftext|>",
            "3.14 ½ ٣",
        ),
        *("Größe é 商事 👩‍🔬", "\0\x1c\x1f a\x85\xa0 　﻿ b", "a" * 30_001),
        *(" " * 5000 + "x", " ".join(generate_words(0, 100_000))),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "")]
    encoded_df = encode_texts(
        add_clashing_columns(documents(spark, rows)),
        vocabulary,
        keep=["doc_id", "row", "n_tokens"],
    )
    reference_encode = brute_force.load_reference_encoder().encode_ordinary
    expected = [
        (
            doc_id,
            "mine",
            len(ids := reference_encode(text or "")),
            ids,
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    assert_rows(decode_tokens(encoded_df, vocabulary), expected)


def test_exact_vocabulary_match_needs_no_intermediate_merges(spark):
    vocabulary = Vocabulary.of(SINGLE_BYTES | {b"abc": 300})
    encoded_df = encode_texts(
        documents(spark, [(1, "abc abc")]), vocabulary, as_bytes=True
    )
    packed_ids = np.array([300, *b" abc"], "<u4").tobytes()
    assert_rows(decode_tokens(encoded_df, vocabulary), [(1, 5, packed_ids, b"abc abc")])


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text"), "id"
    )
    encoded_df = encode_texts(invalid_df, vocabulary, keep=["id"], round_trip=True)
    assert encoded_df.first().decoded == "a�".encode()


def test_invalid_token_ids_decode_to_null(spark):
    vocabulary = Vocabulary.of(SINGLE_BYTES | {b"ab": 300})
    id_arrays = [[97, 300], [], None, [97, None], [-1], [299], [301]]
    encoded_df = spark.createDataFrame(list(zip(id_arrays)), "token_ids array<int>")
    decoded_df = decode_tokens(encoded_df, vocabulary)
    assert [row.decoded for row in decoded_df.collect()] == [b"aab", b"", *[None] * 5]
    packed_df = spark.createDataFrame(
        [(b"a\0\0",), (b"a\0\0\0",), (None,)], "token_ids binary"
    )
    decoded_df = decode_tokens(packed_df.coalesce(1), vocabulary)
    assert [row.decoded for row in decoded_df.collect()] == [None, b"a", None]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.of({b"a": 0})
