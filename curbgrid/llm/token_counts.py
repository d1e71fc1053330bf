"""Compute token counts that match the tokenizer library exactly, encoding long texts in chunks.

Long texts are split into overlapping chunks, which tasks encode independently with offsets. Adjacent
chunks are merged at an *anchor*: a token at the same position in both, away from the chunk edges.

- A SentencePiece BPE encoding is the unique sequence in which no adjacent pair of tokens would merge
  if encoded alone. Joining two encodings at a shared token creates no new adjacent pairs, so any
  shared token is an anchor. This does not hold for unigram models, which therefore have no anchors.
- A ``tokenizers`` model encodes each pre-token independently, and its pre-tokenizer restarts after
  each one, so an anchor must start a pre-token in both chunks.

If a chunk boundary has no anchor, as in a long run of one character, the text is retried with a larger
overlap, in the worst case until it fits in a single chunk. These texts are checkpointed so that
retries don't rescan the corpus.
"""

from functools import cached_property, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.llm.batches import make_arrow_udf, share
from curbgrid.llm.columns import restore_columns, alias_passthrough_columns
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
OVERLAP_GROWTH_FACTOR = 8
# Minimum anchor distance from a chunk edge, where a prefix is added or a combining character may be missing.
EDGE_CHARS = 32

_BOUNDARY_FIELDS = {"n_tokens": pa.int64()} | dict.fromkeys(
    ("head_marks", "head_places", "tail_marks", "tail_places"), pa.list_(pa.int64())
)
_BOUNDARY_SCHEMA = ", ".join(
    f"{name} {'bigint' if name == 'n_tokens' else 'array<bigint>'}"
    for name in _BOUNDARY_FIELDS
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | Path,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens`` using a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file.

    No BOS, EOS or padding tokens are added, and nothing is truncated. ``chunk`` and ``overlap`` are in
    characters and do not affect the counts. Null and empty texts have zero tokens. Duplicate long texts
    are encoded once and the count is joined back to every row. Other columns are preserved unless named
    ``n_tokens``. Empty input returns no rows.
    """
    if not 0 < overlap <= chunk:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    spark = documents.sparkSession
    model = share(documents.sparkSession, _load_tokenizer(Path(tokenizer_path)))
    is_long = _exceeds_length_sql(chunk + overlap)
    keyed_df = alias_passthrough_columns(documents, "text").selectExpr(
        "*", f"IF({is_long}, unhex(sha2(text, 256)), NULL) AS digest"
    )
    long_counts = _count_long_texts(
        keyed_df.where(is_long).select("digest", "text"), model, chunk, overlap
    )
    count_udf = make_arrow_udf(
        spark,
        lambda texts: pa.array(
            map(model.value.count, _decode_texts(texts)), pa.int64()
        ),
        "bigint",
    )
    short_counts_df = keyed_df.withColumn(
        "whole", count_udf(F.expr("IF(digest IS NULL, text, '')"))
    )
    joined_df = long_counts.join(
        short_counts_df, ["digest"], how="left", counted=keyed_df
    )
    return restore_columns(
        joined_df.withColumn("n_tokens", F.coalesce("spliced", "whole")),
        documents,
        "n_tokens",
    )


class _PieceModel:
    """A lazily loaded SentencePiece model."""

    edge = EDGE_CHARS

    def __init__(self, serialised: bytes) -> None:
        self.serialised = serialised

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.serialised)

    @cached_property
    def is_unigram(self) -> bool:
        """Detect a unigram model by its n-best support, since the library doesn't expose the model type."""
        try:
            return bool(self.library.nbest_encode_as_ids("a", nbest_size=2))
        except RuntimeError:
            return False

    def count(self, text: str) -> int:
        return len(self.library.encode(text))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, spans and an anchor mask. Only the last byte token of a character is eligible."""
        encoded = self.library.encode_as_offset_mapping(text)
        spans = _offsets_to_spans(encoded["offsets"])
        return (
            np.array(encoded["ids"], np.int64),
            spans,
            (spans[:, 0] < spans[:, 1]) & (not self.is_unigram),
        )


class _PreTokenModel:
    """A lazily loaded ``tokenizers`` model."""

    def __init__(self, serialised: bytes) -> None:
        self.serialised = serialised

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.serialised)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def edge(self) -> int:
        """Edge margin plus the longest added token, since splitting one changes tokens over its length."""
        added_tokens = self.library.get_added_tokens_decoder().values()
        return EDGE_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, text: str) -> int:
        return len(self.library.encode(text, add_special_tokens=False))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, spans and an anchor mask marking the start of each pre-token after the first."""
        encoded = self.library.encode(text, add_special_tokens=False)
        word_ids = np.array(encoded.word_ids, np.int64)
        return (
            np.array(encoded.ids, np.int64),
            _offsets_to_spans(encoded.offsets),
            np.diff(word_ids, prepend=word_ids[:1]) > 0,
        )


def _load_tokenizer(path: Path) -> _PieceModel | _PreTokenModel:
    model_classes = {".model": _PieceModel, ".json": _PreTokenModel}
    if path.suffix not in model_classes:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(model_classes)}, unlike {path.name}"
        )
    return model_classes[path.suffix](path.read_bytes())


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (data or b"").decode(errors="replace")
        for data in texts.cast(pa.large_binary()).to_pylist()
    ]


def _offsets_to_spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64).reshape(-1, 2)


def _exceeds_length_sql(max_chars: int) -> str:
    return f"(octet_length(text) > {max_chars} AND char_length(text) > {max_chars})"


def _count_long_texts(
    texts: DataFrame, model: Broadcast, chunk: int, overlap: int
) -> Lookup:
    """Return the token count (``spliced``) per ``digest``, retrying failures with a larger overlap."""
    attempts, pending_df = [], texts
    while True:
        latest = Lookup.of(
            _merge_chunk_counts(pending_df, model, chunk, overlap),
            failed="count_if(spliced IS NULL)",
        )
        attempts.append(latest)
        if not latest.totals["failed"]:
            break
        failed_df = latest.where("spliced IS NULL").join(
            pending_df, ["digest"], how="left_semi"
        )
        pending_df = checkpoint(failed_df.dropDuplicates(["digest"]))
        overlap *= OVERLAP_GROWTH_FACTOR
        chunk = max(chunk, 2 * overlap)
    counts_df = reduce(DataFrame.union, (attempt.rows for attempt in attempts)).where(
        "spliced IS NOT NULL"
    )
    return Lookup(counts_df, sum(attempt.size_in_bytes for attempt in attempts), {})


def _merge_chunk_counts(
    texts: DataFrame, model: Broadcast, chunk: int, overlap: int
) -> DataFrame:
    """Merge per-chunk token counts for each text, returning null if any chunk boundary has no anchor."""
    # A single regex splits the text in linear time, unlike repeated substring calls.
    pattern = rf"(?s)\G(?=(.{{{overlap + 1},{chunk + overlap}}}+)).{{1,{chunk}}}+"
    chunks_sql = f"IF({_exceeds_length_sql(chunk + overlap)}, regexp_extract_all(text, r'{pattern}', 1), array(text))"
    chunks_df = texts.selectExpr(
        "digest", f"posexplode({chunks_sql}) AS (number, chunk)"
    ).distinct()

    def find_anchors(chunks: pa.Array) -> pa.StructArray:
        anchors = [
            _find_boundary_anchors(model.value, text, chunk, overlap)
            for text in _decode_texts(chunks)
        ]
        return pa.array(anchors, pa.struct(_BOUNDARY_FIELDS))

    anchors_udf = make_arrow_udf(texts.sparkSession, find_anchors, _BOUNDARY_SCHEMA)
    next_anchors_sql = "lead(struct(head_marks, head_places)) OVER (PARTITION BY digest ORDER BY number)"
    # Each chunk contributes its tokens before the anchor, minus the next chunk's tokens before that anchor.
    contribution_sql = """IF(next IS NULL, n_tokens,
        get(tail_places, int(array_position(tail_marks, anchor)) - 1)
        - get(next.head_places, int(array_position(next.head_marks, anchor)) - 1))"""
    return (
        chunks_df.select("digest", "number", anchors_udf("chunk").alias("seams"))
        .select("digest", "number", "seams.*")
        .withColumn("next", F.expr(next_anchors_sql))
        .withColumn(
            "anchor", F.expr("get(array_intersect(tail_marks, next.head_marks), 0)")
        )
        .withColumn("tokens", F.expr(contribution_sql))
        .groupBy("digest")
        .agg(F.expr("IF(count(tokens) = count(*), sum(tokens), NULL) AS spliced"))
    )


def _find_boundary_anchors(
    model: _PieceModel | _PreTokenModel, text: str, chunk: int, overlap: int
) -> tuple:
    """Return a chunk's token count and the candidate anchors in its leading and trailing overlaps.

    The ``*_marks`` fields hold keys that pack a token's offset within the overlap with its id. The
    ``*_places`` fields hold the corresponding token indices within the chunk.
    """
    ids, spans, is_candidate = model.tokens(text)
    fields = [len(ids)]
    for overlap_start in (0, chunk):
        starts, ends = (spans - overlap_start).T
        indices = np.flatnonzero(
            is_candidate & (starts >= model.edge) & (ends <= overlap - model.edge)
        )
        fields += [starts[indices] << 32 | ids[indices], indices]
    return tuple(fields)
