"""Language identification using cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed into the longest phrases found in a labelled sample of each language. The matching
language needs the fewest phrases. Phrase counts are weighted by the bits needed to encode a phrase,
which makes samples of different sizes comparable.
"""

import math
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.llm.batches import Ragged, make_arrow_udf, share
from curbgrid.llm.columns import with_struct_fields
from curbgrid.llm.shingles import SPACE, normalise_texts
from curbgrid.llm.suffix_automaton import PADDING, CrossParser
from curbgrid.operators.lookup import Lookup

UNDETERMINED = "und"
# A suffix automaton uses about 300 bytes of memory per sample byte in every Python worker.
BYTES_PER_LANGUAGE = 49_152
TOTAL_SAMPLE_BYTES = 524_288
EXCERPT_CHARS = 192
# Texts are parsed in blocks of this many bytes, so one long text is as fast as many short ones.
BLOCK_BYTES = 512
# Bits to encode a phrase's length, in addition to those for its offset in the sample.
LENGTH_BITS = 8

_ASCII_NON_LETTERS = "".join(
    character for character in map(chr, range(128)) if not character.isalpha()
)


class LanguageModel:
    """Language classifier backed by one text sample per language, normalised to lowercase words."""

    def __init__(self, samples: dict[str, bytes]) -> None:
        self.samples = dict(sorted(samples.items()))

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        bytes_per_language: int = BYTES_PER_LANGUAGE,
        max_total_bytes: int = TOTAL_SAMPLE_BYTES,
    ) -> Self:
        """Sample excerpts of ``text`` for each ``lang``, within the per-language and total byte limits.

        The total limit is split evenly across languages. Sampling is hash-based, so duplicates count
        once and row order has no effect. Rows with a null language or no letters are ignored.
        """
        valid_df = labelled_df.select("lang", "text").where(
            r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
        )
        text_counts = Lookup.of(
            valid_df.groupBy("lang").agg(
                F.approx_count_distinct(F.xxhash64("text")).alias("texts")
            ),
            languages="count(*)",
        )
        byte_limit = min(
            bytes_per_language,
            max_total_bytes // max(text_counts.totals["languages"], 1),
        )
        if byte_limit < EXCERPT_CHARS:
            raise ValueError(
                f"{text_counts.totals['languages']} languages need a larger bound on their samples"
            )
        excerpts = _sample_excerpts(
            text_counts.join(valid_df, ["lang"]), byte_limit // EXCERPT_CHARS
        ).collect()
        return cls(
            {
                lang: _normalise_texts(pa.array(texts)).values[:byte_limit].tobytes()
                for lang, texts in excerpts
            }
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        normalised = _normalise_texts(texts)
        blocks = normalised.windows(BLOCK_BYTES, 0, PADDING)
        weights = [
            math.log2(len(sample)) + LENGTH_BITS for sample in self.samples.values()
        ]
        bit_costs = [
            np.add.reduceat(
                parser.phrases(blocks.values), blocks.starts, dtype=np.int64
            )
            * weight
            for parser, weight in zip(self._parsers, weights, strict=True)
        ]
        # Byte-by-byte encoding is the baseline: it ranks second with one language, and first with none.
        bit_costs += [normalised.lengths * max(weights, default=LENGTH_BITS)] * 2
        best, second_best = np.sort(bit_costs, axis=0)[:2]
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        lang_indices = np.where(has_letter, np.argmin(bit_costs, axis=0), len(weights))
        fields = [
            pa.array([*self.samples, UNDETERMINED]).take(lang_indices),
            has_letter * (1 - best / second_best),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    @cached_property
    def _parsers(self) -> list[CrossParser]:
        return [CrossParser(sample) for sample in self.samples.values()]


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1: the fraction of bits saved over the second-best encoding.

    Predictions depend only on ``text``, which is not truncated, so identical texts get identical results.
    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has
    no languages. Ties resolve to the first language by name, with a score of 0. Other columns are
    preserved unless they share a name with an output column. Empty input produces no rows.
    """
    shared_model = share(documents.sparkSession, LanguageModel(model.samples))
    predict_udf = make_arrow_udf(
        documents.sparkSession,
        lambda texts: shared_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(documents, predict_udf(F.make_valid_utf8("text")))


def _normalise_texts(texts: pa.Array) -> Ragged:
    """Lowercase each text and collapse every run of ASCII non-letters into a single space."""
    text_bytes = normalise_texts(pc.utf8_lower(texts), _ASCII_NON_LETTERS)
    keep_mask = text_bytes.values != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[text_bytes.starts] = True
    return text_bytes.keep(keep_mask)


def _sample_excerpts(texts_df: DataFrame, max_excerpts: int) -> DataFrame:
    """Sample up to ``max_excerpts`` excerpts per language, at hash-based offsets in its texts.

    For a language with many texts, a small multiple of ``max_excerpts`` texts contribute one excerpt
    each. For a language with few texts, each contributes several.
    """
    num_chunks_expr = f"(char_length(text) - 1) DIV {EXCERPT_CHARS} + 1"
    start_expr = f"int(pmod(xxhash64(text_hash) + step, pieces) * {EXCERPT_CHARS} + 1)"
    sampled_df = (
        texts_df.withColumn("text_hash", F.xxhash64("text"))
        .where(f"pmod(text_hash, greatest(texts DIV {2 * max_excerpts}, 1)) = 0")
        .withColumn("pieces", F.expr(num_chunks_expr))
        .withColumn(
            "step",
            F.expr(
                f"explode(sequence(1, least(pieces, {2 * max_excerpts} DIV texts + 1)))"
            ),
        )
        .selectExpr(
            "lang", f"substring(text, {start_expr}, {EXCERPT_CHARS}) AS excerpt"
        )
    )
    hash_sorted_expr = (
        "sort_array(collect_set(struct(xxhash64(excerpt), excerpt))).excerpt"
    )
    return sampled_df.groupBy("lang").agg(
        F.expr(f"slice({hash_sorted_expr}, 1, {max_excerpts})")
    )
