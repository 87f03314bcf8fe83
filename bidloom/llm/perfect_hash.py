"""A minimal perfect hash that maps n byte strings to exactly n slots with single-probe lookups.

Keys are hashed into buckets. In descending order of size, each bucket gets the first seed that maps
all its keys to free slots; single-key buckets store their slot directly (Belazzougui, Botelho and
Dietzfelbinger, "Hash, Displace, and Compress", 2009).
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from bidloom.llm.words import compute_fingerprints, lengths_to_offsets, mix64


@dataclass(frozen=True)
class PerfectHash:
    """A displacement table that stores, per bucket, a seed or the bitwise complement of a slot."""

    displacements: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array) -> "PerfectHash":
        """Build a perfect hash from one or more distinct keys."""
        hashes = compute_fingerprints(keys)
        n_keys = len(keys)
        if not 0 < len(np.unique(hashes)) == n_keys:
            raise ValueError("a perfect hash needs one or more distinct keys")
        buckets = (hashes % np.uint64(n_keys)).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=n_keys)
        hashes = hashes[buckets.argsort()]
        offsets = lengths_to_offsets(bucket_sizes)

        displacements = np.zeros(n_keys, np.int32)
        free_slots = set(range(n_keys))
        for bucket in (-bucket_sizes).argsort(kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            bucket_hashes = hashes[offsets[bucket] : offsets[bucket + 1]]
            for seed in count():
                slots = set(
                    _seeded_slots(bucket_hashes, np.uint64(seed), n_keys).tolist()
                )
                if len(slots) == len(bucket_hashes) and slots <= free_slots:
                    break
            displacements[bucket] = seed
            free_slots -= slots
        displacements[bucket_sizes == 1] = ~np.array(sorted(free_slots), np.int32)
        return cls(displacements)

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return each value's slot. Unknown values also get one, so callers must verify the key."""
        hashes = compute_fingerprints(values)
        size = len(self.displacements)
        entries = self.displacements[hashes % np.uint64(size)]
        return np.where(
            entries < 0,
            ~entries,
            _seeded_slots(hashes, entries.astype(np.uint64), size),
        )


def _seeded_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return ((mix64(hashes ^ seeds) >> np.uint64(24)) % np.uint64(size)).astype(np.int64)
