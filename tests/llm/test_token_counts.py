"""Tests that chunked token counts match the tokenizer libraries' full-text counts."""

import random
import struct

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from curbgrid.llm.queries import PIECE_MODEL_FILE, token_counts
from curbgrid.llm.tables import DOCUMENTS, tokenizer_file
from curbgrid.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, random_text


def reference_token_counts(name: str, texts: list[str | None]) -> list[int]:
    path = str(tokenizer_file(name))
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return [len(processor.encode(text or "")) for text in texts]
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def make_chunk_boundary_texts() -> list[str | None]:
    """Return texts with edge cases at chunk boundaries and long repeats that leave no anchor in the initial overlap."""
    rng = random.Random(7)
    fragments = [
        *filter(None, EDGE_CASE_TEXTS),
        " " * 19,
        "-" * 37,
        *random_text(0, 12).split(),
    ]
    fragments += ["'ll", "<|startoftext|>"]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(20, 300))) for _ in range(150)
    ]
    repetitive_texts = [
        f"x{unit * 3001} end" for unit in ("a", " ", "ab", "\n", "𝒳", "1", "'s")
    ]
    boundary_length_texts = [
        random_text(1, 200)[:length] for length in (330, 331, 332, 542, 543)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        *mixed_texts[:3],
        *repetitive_texts,
        *boundary_length_texts,
    ]


@pytest.mark.parametrize(
    "name", [PIECE_MODEL_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    texts = make_chunk_boundary_texts()
    result = count_tokens(
        documents(spark, texts), tokenizer_file(name), chunk=211, overlap=120
    )
    assert collect_ordered(result, "n_tokens") == reference_token_counts(name, texts)


def test_counts_large_text_with_broadcast_disabled(spark, nothing_is_small):
    texts = [random_text("huge", 150_000, "abcdé𝒳\n"), None, "short"]
    result = count_tokens(documents(spark, texts), tokenizer_file(PIECE_MODEL_FILE))
    assert collect_ordered(result, "n_tokens") == reference_token_counts(
        PIECE_MODEL_FILE, texts
    )


def test_additional_overlap_expansions_do_not_rescan_corpus(spark):
    def count_scans(run_length: int) -> int:
        scan_count = spark.sparkContext.accumulator(0)

        @F.udf("string")
        def record_scan(text):
            scan_count.add(int(text == "short"))
            return text

        texts = ["short", f"x{'a' * run_length} end"]
        docs_df = documents(spark, texts).withColumn(
            "text", record_scan.asNondeterministic()("text")
        )
        result = count_tokens(
            docs_df, tokenizer_file("byte_bpe_50k.json"), chunk=211, overlap=120
        )
        assert collect_ordered(result, "n_tokens") == reference_token_counts(
            "byte_bpe_50k.json", texts
        )
        return scan_count.value

    assert count_scans(run_length=1_000) == count_scans(run_length=10_000)


def test_unigram_model_counts_are_exact(spark, tmp_path):
    # Synthetic model: the optimal full-text segmentation is "xa ba ... by", but both chunks yield "ab ab ...".
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    scores = dict.fromkeys(["▁", "x", "y", "xa", "by", "ab", "ba"], -1) | {
        "a": -100,
        "b": -100,
    }
    model_proto = encode_piece("<unk>", 0, piece_type=2) + b"".join(
        encode_piece(*entry) for entry in scores.items()
    )
    (tmp_path / "unigram.model").write_bytes(model_proto)
    texts = [f"x{'ab' * 250}y", None]
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    result = count_tokens(
        documents(spark, texts), tmp_path / "unigram.model", chunk=211, overlap=120
    )
    assert collect_ordered(result, "n_tokens") == [
        len(processor.encode(text or "")) for text in texts
    ]


def test_shared_corpus_counts_match_reference(spark, city):
    texts = collect_ordered(DOCUMENTS.read(spark, city), "text")
    counts = reference_token_counts(PIECE_MODEL_FILE, texts)
    expected = [
        (len(text.encode()), n, n > 4096) for text, n in zip(texts, counts, strict=True)
    ]
    assert (
        collect_ordered(token_counts(spark, city), "n_bytes", "n_tokens", "over_limit")
        == expected
    )
