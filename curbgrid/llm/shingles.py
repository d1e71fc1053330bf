"""Vectorised word and shingle hashing for batches of texts, avoiding a Python object per word.

A shingle is a word n-gram, represented by a 64-bit hash. For two documents of a million shingles
each, the probability of a hash collision between them is below one in ten million.
"""

import string

import numpy as np
import pyarrow as pa

from curbgrid.llm.batches import (
    Ragged,
    texts_to_ragged,
    lengths_to_offsets,
    concat_ranges,
)
from curbgrid.llm.hashing import GOLDEN_GAMMA, hash_spans, mix64

SHINGLE_WORDS = 5
SPACE = ord(" ")


def normalise_texts(texts: pa.Array, separators: str = string.whitespace) -> Ragged:
    """Return each text's bytes with A-Z lowercased, ASCII ``separators`` as spaces, and a trailing space."""
    table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data = texts_to_ragged(texts)
    normalised = (
        np.insert(data.values, data.offsets[1:], SPACE).tobytes().translate(table)
    )
    return Ragged(
        np.frombuffer(normalised, np.uint8), lengths_to_offsets(data.lengths + 1)
    )


def word_hashes(texts: pa.Array, separators: str = string.whitespace) -> Ragged:
    """Hash the words of each text in order, ignoring ASCII case."""
    data = normalise_texts(texts, separators)
    starts, ends = (
        np.flatnonzero(np.diff(data.values != SPACE, prepend=False)).reshape(-1, 2).T
    )
    return Ragged(
        hash_spans(data.values, starts, ends - starts),
        np.searchsorted(starts, data.offsets),
    )


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each ``width``-word shingle in order. A shorter text has one shingle, or none if it has no words."""
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    # Zero-pad each text so that its shingles don't cross into the next one.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for position in reversed(range(width)):
        hashes *= GOLDEN_GAMMA
        hashes += padded[position : position + len(hashes)]
    starts = words.starts + (width - 1) * np.arange(len(counts))
    return Ragged(
        mix64(hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = shingle_hashes(words, width)
    for row in np.flatnonzero(shingles.lengths > 1):
        shingles.row(row).sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.keep(is_first_occurrence[:-1])
