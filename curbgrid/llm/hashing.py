"""Vectorised 64-bit hashes of byte strings, and a minimal perfect hash built on them."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbgrid.llm.batches import texts_to_ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_WORD_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(_WORD_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each variable-length span of ``data``, reading eight bytes at a time."""
    padded = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
    word_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    counts = np.maximum(-(-lengths // _WORD_BYTES), 1)
    offsets = _WORD_BYTES * concat_ranges(0, counts)
    words = word_view[np.repeat(starts, counts) + offsets]
    words &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, counts) - offsets, _WORD_BYTES)
    ]
    sums = np.add.reduceat(
        mix64(words + (offsets + 1).view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(counts)[:-1],
    )
    return mix64(sums + lengths.astype(np.uint64))


class PerfectHash:
    """Minimal perfect hash table mapping n distinct byte strings to n slots using hash-and-displace.

    Keys are hashed into n buckets. A multi-key bucket stores the first seed that maps all its keys to
    free slots; a single-key bucket stores a free slot directly. A lookup therefore takes two array
    reads and one key comparison, with no probing.
    """

    def __init__(self, entries: dict[bytes, int]) -> None:
        keys = pa.array(entries.keys(), pa.large_binary())
        hashes, self.size = _hash_all(keys), len(keys)
        if not 0 < len(np.unique(hashes)) == self.size:
            raise ValueError(
                "a perfect hash needs at least one key, and keys with different hashes"
            )
        self.displacements = np.zeros(self.size, np.int64)
        self._displace(hashes)
        slot_order = np.argsort(self.slots(keys))
        self.keys = keys.take(slot_order)
        self.values = np.fromiter(entries.values(), np.int32)[slot_order]

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot index for each key, without checking that the key is in the table."""
        hashes = _hash_all(keys)
        displacements = self.displacements[self._reduce(hashes)]
        return np.where(
            displacements < 0,
            ~displacements,
            self._reduce(mix64(hashes + displacements.view(np.uint64))),
        )

    def get(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self.slots(keys)
        found = pc.equal(self.keys.take(slots), keys.cast(pa.large_binary()))
        return np.where(found.to_numpy(zero_copy_only=False), self.values[slots], -1)

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.size)).view(np.int64)

    def _displace(self, hashes: np.ndarray) -> None:
        buckets = self._reduce(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(self.size, bool)
        for size in range(bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == size)
            pending = key_indices[np.argsort(buckets[key_indices])].reshape(-1, size)
            seeds = itertools.count()
            while len(pending):
                seed = next(seeds)
                slots = self._reduce(mix64(hashes[pending] + np.uint64(seed)))
                collision_free = (
                    ~occupied[slots] & (np.bincount(slots.ravel())[slots] == 1)
                ).all(axis=1)
                occupied[slots[collision_free]] = True
                self.displacements[buckets[pending[collision_free, 0]]] = seed
                pending = pending[~collision_free]
        self.displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)


def _hash_all(keys: pa.Array) -> np.ndarray:
    key_bytes = texts_to_ragged(keys)
    return hash_spans(key_bytes.values, key_bytes.starts, key_bytes.lengths)
