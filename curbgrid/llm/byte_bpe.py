"""Byte-level byte-pair encoding (BPE) and decoding using a token ranks file.

Text is split into pre-tokens with a regex, and each distinct pre-token in a batch is encoded once, in
two stages. A minimal perfect hash looks up pre-tokens that are already in the vocabulary. The rest are
merged from single bytes, lowest rank first, using a heap over a linked list.
"""

import base64
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from curbgrid.llm.batches import (
    Ragged,
    make_arrow_udf,
    texts_to_ragged,
    lists_to_ragged,
    lengths_to_offsets,
    share,
)
from curbgrid.llm.columns import restore_columns, alias_passthrough_columns
from curbgrid.llm.hashing import PerfectHash
from curbgrid.llm.pre_tokens import split_texts
from curbgrid.llm.tables import tokenizer_file

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization regex used to train this vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Entry count and key size limits for each worker's merge cache: about 120 MB in total.
MERGE_CACHE_SIZE = 500_000
MAX_CACHE_KEY_BYTES = 32
# Bounds the number of pre-tokens held as Python strings at once, regardless of text length.
PRE_TOKENS_PER_STEP = 500_000


class Vocabulary:
    """A BPE vocabulary. ``special`` tokens get ids after the ranked tokens; encoding never emits them."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        special: Sequence[str] = (),
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self.ranks, self.pattern = ranks, pattern
        self.whole_tokens = PerfectHash(ranks)
        self.special_ids = {
            text: token_id
            for token_id, text in enumerate(special, max(ranks.values()) + 1)
        }
        id_to_token = {token_id: token for token, token_id in ranks.items()}
        id_to_token |= {
            token_id: text.encode() for text, token_id in self.special_ids.items()
        }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def __getstate__(self) -> dict:
        """Exclude the merge cache from pickling; each worker builds its own."""
        return {
            name: value for name, value in vars(self).items() if name != "_remembered"
        }

    @classmethod
    def read(
        cls,
        path: str | Path | None = None,
        pattern: str = SPLIT_PATTERN,
        special: Sequence[str] = (),
    ) -> Self:
        """Load a file with one base64 token and its rank per line; executors don't need the file."""
        lines = Path(path or tokenizer_file(RANKS_FILE)).read_bytes().splitlines()
        entries = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
            special,
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. Invalid UTF-8 bytes are replaced with U+FFFD."""
        ids, counts = [], np.zeros(len(texts), np.int64)
        for pre_tokens, row_indices, end_offsets in self._split(texts):
            encoded = self._resolve(pre_tokens)
            ids.append(encoded.values)
            np.add.at(counts, row_indices, np.diff(encoded.offsets[[0, *end_offsets]]))
        return Ragged(np.concatenate(ids), lengths_to_offsets(counts))

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes."""
        in_range = ((ids.values >= 0) & (ids.values < len(self.tokens))).all()
        if not in_range or (tokens := self.tokens.take(ids.values)).null_count:
            raise ValueError("a token id is not in the vocabulary")
        token_bytes = texts_to_ragged(tokens)
        return Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning its ``token_ids`` and ``decoded`` bytes."""
        ids = self.encode(texts)
        fields = [ids.to_lists(), self.decode(ids).to_binary()]
        return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    def _split(
        self, texts: pa.Array
    ) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Yield bounded-size batches of pre-tokens with their row indices and end offsets."""
        pre_tokens, row_indices, end_offsets = [], [], []
        for row_idx, parts in enumerate(
            split_texts(texts, self.pattern, PRE_TOKENS_PER_STEP)
        ):
            for part in parts:
                pre_tokens += part
                row_indices.append(row_idx)
                end_offsets.append(len(pre_tokens))
                if len(pre_tokens) >= PRE_TOKENS_PER_STEP:
                    yield pre_tokens, row_indices, end_offsets
                    pre_tokens, row_indices, end_offsets = [], [], []
        yield pre_tokens, row_indices, end_offsets

    def _resolve(self, pre_tokens: list[str]) -> Ragged:
        """Return the token ids for each pre-token."""
        dict_encoded = pa.array(pre_tokens, pa.string()).dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.binary())
        ids = self.whole_tokens.get(distinct)
        miss_indices = np.flatnonzero(ids < 0)
        merged_ids = [
            (
                self._remembered(piece)
                if len(piece) <= MAX_CACHE_KEY_BYTES
                else merge_bytes(self.ranks, piece)
            )
            for piece in distinct.take(miss_indices).to_pylist()
        ]
        # Append the merged ids after the whole-token ids and remap the lookup misses to those entries.
        whole_token_ids = Ragged(ids, np.arange(len(ids) + 1)).to_binary()
        lookup_indices = np.arange(len(ids))
        lookup_indices[miss_indices] = len(ids) + np.arange(len(miss_indices))
        lookup_table = pa.concat_arrays(
            [whole_token_ids, pa.array(merged_ids, pa.binary())]
        )
        packed = texts_to_ragged(
            lookup_table.take(lookup_indices[dict_encoded.indices.to_numpy()])
        )
        return Ragged(packed.values.view(ids.dtype), packed.offsets // ids.itemsize)

    @cached_property
    def _remembered(self) -> Callable[[bytes], bytes]:
        return lru_cache(MERGE_CACHE_SIZE)(partial(merge_bytes, self.ranks))


def merge_bytes(ranks: dict[bytes, int], piece: bytes) -> bytes:
    """Apply BPE merges to one pre-token and return packed int32 ids, in O(n log n) for n bytes.

    Parts form a doubly linked list indexed by start offset. The heap holds the spans of adjacent parts
    that form a token; stale entries invalidated by an earlier merge are skipped.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle >= end or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start > 0 and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = array("i"), 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids.tobytes()


class BytePairCodec:
    """BPE encoder and decoder that runs in the scan tasks, without a shuffle.

    Null and empty texts produce no tokens, and null or empty id arrays decode to empty bytes. Texts and
    pre-tokens are never truncated. Merges of equal rank are applied left to right. Rows are processed
    independently, so duplicate rows produce duplicate results.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        vocab_bc = share(spark, vocabulary)
        self._encode = make_arrow_udf(
            spark, lambda text: vocab_bc.value.encode(text).to_lists(), "array<int>"
        )
        self._decode = make_arrow_udf(
            spark,
            lambda ids: vocab_bc.value.decode(lists_to_ragged(ids)).to_binary(),
            "binary",
        )
        self._round_trip = make_arrow_udf(
            spark,
            lambda text: vocab_bc.value.round_trip(text),
            "token_ids array<int>, decoded binary",
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token ids to bytes. Out-of-vocabulary ids raise an error."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``decoded`` bytes, using one Python worker instead of two."""
        return self._round_trip(text)

    def tokenize(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``token_ids`` column. Empty input produces empty output."""
        encoded = alias_passthrough_columns(documents, "text").withColumn(
            "token_ids", self.encode("text")
        )
        return restore_columns(encoded, documents, "token_ids")
