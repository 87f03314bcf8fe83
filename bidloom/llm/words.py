"""Tokenization and n-grams for batches of texts, using flat arrays on the executors.

The values of all texts are stored contiguously. An ``offsets`` array, one element longer than the
batch, gives the start index of each text's values.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_SLICE_BYTES = 2 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace. Null texts have no words."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts. ``starts``, ``ends`` and ``text_offsets`` index the bytes of ``data``."""
        data, text_offsets = to_byte_buffer(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        values = to_binary_array(data[is_word_byte], lengths_to_offsets(ends - starts))
        return cls(
            data, text_offsets, starts, ends, values, starts.searchsorted(text_offsets)
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        return compute_fingerprints(encoded.dictionary)[encoded.indices.to_numpy()]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_by_size(lengths, target_bytes):
            yield batch.slice(start, end - start)


def split_by_size(lengths: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split items into index ranges totalling under ``target_size``, excluding each last item."""
    starts = run_starts(lengths_to_offsets(lengths)[:-1] // target_size)
    return list(pairwise([*starts.tolist(), len(lengths)]))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each position in a flat array to the row index of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte buffer and offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def compute_fingerprints(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(values))


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    return (hashes ^ (hashes >> np.uint64(29))) * _GOLDEN_RATIO


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams within each text. Return the hashes and their per-text offsets."""
    positions, ngram_offsets = ngram_positions(offsets, n)
    ngram_hashes = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for i in range(n):
        ngram_hashes = mix64(ngram_hashes + hashes[i : i + len(ngram_hashes)])
    return ngram_hashes[positions], ngram_offsets


def ngram_positions(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of the n-grams within each text, and their per-text offsets."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    ngram_offsets = lengths_to_offsets(counts)
    shifts = np.repeat(offsets[:-1] - ngram_offsets[:-1], counts)
    return np.arange(ngram_offsets[-1]) + shifts, ngram_offsets


def value_counts_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, distinct values and counts, in ascending value order within each text."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    row_indices = offsets_to_row_indices(offsets)
    starts = run_starts(row_indices, values)
    return row_indices[starts], values[starts], np.diff(starts, append=len(values))
