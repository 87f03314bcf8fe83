"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Text is split into pre-tokens by a regex. Pre-tokens already in the vocabulary are looked up in bulk
with a minimal perfect hash. Each remaining distinct pre-token is encoded by applying BPE merges.

The installed ``regex`` package defines the letter and digit classes, so a tokenizer with older
Unicode tables may split recently added characters differently.
"""

import base64
import struct
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.llm.documents import pack_columns, unpack_columns, use_small_batches
from bidloom.llm.perfect_hash import PerfectHash
from bidloom.llm.words import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    slice_text_batches,
)

# Pre-tokenization pattern that the common byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits of the per-task merge cache: number of entries and pre-token length in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 2**18, 64
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id, where lower ids merge first. Its size is independent of the corpus."""

    tokens: pa.LargeBinaryArray
    pattern: str
    slots: PerfectHash
    slot_ids: np.ndarray

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from token ranks. Ids must be unique and every byte needs a token."""
        id_to_token = {rank: token for token, rank in ranks.items()}
        if len(id_to_token) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "a vocabulary needs distinct ids and a token for every byte"
            )
        keys = pa.array(list(ranks), pa.large_binary())
        perfect_hash = PerfectHash.of(keys)
        slot_ids = np.empty(len(ranks), "<u4")
        slot_ids[perfect_hash.slots(keys)] = list(ranks.values())
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        return cls(tokens, pattern, perfect_hash, slot_ids)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local rank file with one Base64-encoded token and its id per line."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def whole_tokens(
        self, pretokens: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a candidate id for each pre-token and a mask of those found in the vocabulary."""
        ids = self.slot_ids[self.slots.slots(pretokens)]
        return ids, pc.equal(self.tokens.take(ids), pretokens)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each id sequence to bytes, or to null if it contains an unknown id."""
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        data, token_offsets = to_byte_buffer(tokens)
        unknown_offsets = (
            pc.indices_nonzero(tokens.is_null()).to_numpy().searchsorted(offsets)
        )
        decoded = to_binary_array(data, token_offsets[offsets]).cast(pa.binary())
        return pc.if_else(np.diff(unknown_offsets) == 0, decoded, None)


def encode_texts(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    *,
    as_bytes: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text``; return ``keep`` columns, ``n_tokens`` and ``token_ids``.

    The ids are an array or, with ``as_bytes``, packed little-endian 32-bit integers as used in
    training files. ``round_trip`` also decodes them into a binary ``decoded`` column in the same
    pass. There are no special tokens. Null and empty texts produce no tokens, and invalid UTF-8 is
    replaced with U+FFFD. Rows are encoded independently, so null or duplicate document ids are
    allowed. Output columns overwrite ``keep`` columns of the same name.
    """
    output_types = {
        "n_tokens": "long",
        "token_ids": "binary" if as_bytes else "array<int>",
    }
    if round_trip:
        output_types["decoded"] = "binary"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenize = regex.compile(vocabulary.pattern).findall
        merge = _make_cached_merger(vocabulary)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids, offsets = _encode(batch["text"], vocabulary, pretokenize, merge)
            if as_bytes:
                token_ids = to_binary_array(ids, offsets * ids.itemsize).cast(
                    pa.binary()
                )
            else:
                token_ids = pa.ListArray.from_arrays(offsets, ids)
            decoded = [vocabulary.decode(ids, offsets)] if round_trip else []
            columns = [batch["row"], np.diff(offsets), token_ids, *decoded]
            yield pa.record_batch(columns, names=["row", *output_types])

    use_small_batches(documents_df)
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    input_df = documents_df.select(F.struct(*keep).alias("row"), text.alias("text"))
    schema = ", ".join(
        [input_df.select("row").schema.toDDL(), *map(" ".join, output_types.items())]
    )
    return unpack_columns(
        input_df.mapInArrow(encode_batches, schema),
        {name: F.col(name) for name in output_types},
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the binary ``decoded`` column from array or packed binary ``token_ids``.

    The result is null if ``token_ids`` is null or truncated, or contains a null or unknown id.
    """

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        if pa.types.is_list(token_ids.type):
            ids = token_ids.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                token_ids.value_lengths().fill_null(0).to_numpy()
            )
        else:
            has_valid_length = pc.equal(
                pc.bit_wise_and(pc.binary_length(token_ids), 3), 0
            )
            token_ids = pc.if_else(has_valid_length, token_ids, None)
            data, byte_offsets = to_byte_buffer(token_ids)
            ids, offsets = data.view("<i4"), byte_offsets // 4
        return pc.if_else(token_ids.is_valid(), vocabulary.decode(ids, offsets), None)

    return unpack_columns(
        pack_columns(encoded_df), {"decoded": decode(F.col("row.token_ids"))}
    )


def merge_bytes(ranks: Mapping[bytes, int], pretoken: bytes) -> list[int]:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the token ids.

    Segments form a linked list indexed by start offset, and candidate pairs are kept in a min-heap,
    so even very long pre-tokens take O(n log n) time. A pair is stale once either segment changes.
    """
    size, get_rank = len(pretoken), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    pair_heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(pretoken[left : left + 2])) is not None
    ]
    heapify(pair_heap)
    while pair_heap:
        _, left, right, end = heappop(pair_heap)
        if next_start[left] != right or next_start[right] != end:
            continue
        next_start[left], next_start[right], prev_start[end] = end, None, left
        if left and (rank := get_rank(pretoken[prev_start[left] : end])) is not None:
            heappush(pair_heap, (rank, prev_start[left], left, end))
        if (
            end < size
            and (rank := get_rank(pretoken[left : next_start[end]])) is not None
        ):
            heappush(pair_heap, (rank, left, end, next_start[end]))

    ids, left = [], 0
    while left < size:
        ids.append(ranks[pretoken[left : next_start[left]]])
        left = next_start[left]
    return ids


def _make_cached_merger(vocabulary: Vocabulary) -> Callable[[bytes], bytes]:
    """Return a function that encodes a pre-token as packed ids, backed by a bounded LRU cache."""
    tokens = vocabulary.tokens.to_numpy(zero_copy_only=False)
    ranks = {token: rank for rank, token in enumerate(tokens) if token is not None}

    def merge(pretoken: bytes) -> bytes:
        ids = merge_bytes(ranks, pretoken)
        return struct.pack(f"<{len(ids)}i", *ids)

    cached_merge = lru_cache(_REMEMBERED)(merge)
    return lambda pretoken: (
        cached_merge(pretoken)
        if len(pretoken) <= _REMEMBERED_BYTES
        else merge(pretoken)
    )


def _encode(
    texts: pa.Array,
    vocabulary: Vocabulary,
    pretokenize: Callable[[str], list[str]],
    merge: Callable[[bytes], bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of texts into a flat array of token ids and per-text offsets."""
    split_texts = [pretokenize(text) for text in texts.to_pylist()]
    pretokens = pa.array(
        list(chain.from_iterable(split_texts)), pa.large_binary()
    ).dictionary_encode()
    ids, in_vocabulary = vocabulary.whole_tokens(pretokens.dictionary)
    needs_merge = pc.invert(in_vocabulary)
    merged = map(
        merge, pretokens.dictionary.filter(needs_merge).to_numpy(zero_copy_only=False)
    )
    encodings = pc.replace_with_mask(
        to_binary_array(ids, np.arange(len(ids) + 1) * ids.itemsize),
        needs_merge,
        pa.array(list(merged), pa.large_binary()),
    )
    data, pretoken_offsets = to_byte_buffer(encodings.take(pretokens.indices))
    return (
        data.view("<i4"),
        pretoken_offsets[lengths_to_offsets(list(map(len, split_texts)))]
        // ids.itemsize,
    )
