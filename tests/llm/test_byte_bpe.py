"""The byte-level BPE codec produces the same token IDs as tiktoken and decodes them to the original bytes."""

import hashlib
import struct
import sys
from itertools import batched

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from curbgrid.llm import byte_bpe
from curbgrid.llm.batches import lists_to_ragged
from curbgrid.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, Vocabulary
from curbgrid.llm.hashing import PerfectHash
from curbgrid.llm.queries import token_digests
from curbgrid.llm.tables import DOCUMENTS, tokenizer_file
from tests.frames import create_df, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, random_text


def make_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_tiktoken_encoding(vocabulary)


def test_perfect_hash_is_minimal_and_detects_unknown_keys(vocabulary):
    table = vocabulary.whole_tokens
    keys = pa.array(vocabulary.ranks.keys(), pa.binary())
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert table.get(keys).tolist() == list(vocabulary.ranks.values())
    assert set(table.get(pa.array([b"", *(b"\0%d" % n for n in range(999))]))) == {-1}
    assert PerfectHash({b"only": 7}).get(pa.array([b"only", b"other"])).tolist() == [
        7,
        -1,
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from(" \n'stae1")
        )
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(ids).to_binary().to_pylist() == [
        text.encode() for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_for_all_letters_and_numbers(
    vocabulary, library
):
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # "'s" is a single token, unless the apostrophe attaches to a preceding non-alphanumeric character.
    texts = ["'s".join(group) + "'s" for group in batched(characters, 100)]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_invalid_utf8_is_read_as_replacement_characters(vocabulary, library):
    # Deliberately malformed: an invalid byte and a truncated sequence next to a letter recently added to Unicode.
    malformed = b"a\xff's \xe6\x97" + "\u088f's".encode()
    ids = vocabulary.encode(pa.array([b"skipped", malformed]).slice(1))
    assert ids.values.tolist() == library.encode_ordinary(
        malformed.decode(errors="replace")
    )


def test_encoding_matches_tiktoken_with_alternate_vocabulary_and_small_batches(
    monkeypatch,
):
    monkeypatch.setattr(byte_bpe, "PRE_TOKENS_PER_STEP", 7)
    vocabulary = Vocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100), "a b", "c"]
    encoding = make_tiktoken_encoding(vocabulary)
    expected = [encoding.encode_ordinary(text or "") for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 30_001,
        "=" * 9_999,
        random_text(2, 120_000),
        "twice",
        "twice",
    ]
    codec = BytePairCodec(spark, vocabulary)
    result_df = codec.tokenize(documents(spark, texts)).withColumn(
        "back", codec.decode("token_ids")
    )
    expected = [
        (library.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert collect_ordered(result_df, "token_ids", "back") == expected


def test_encoding_needs_no_shuffle(spark, vocabulary):
    result_df = BytePairCodec(spark, vocabulary).tokenize(
        create_df(spark, [("a",)], "text string")
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("token", [-1, 50_256])
def test_decode_raises_on_unknown_token_id(vocabulary, token):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(lists_to_ragged(pa.array([[5, token]])))


def test_token_digests_match_tiktoken_on_shared_corpus(spark, city, library):
    expected = []
    for text in collect_ordered(DOCUMENTS.read(spark, city), "text"):
        ids = library.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (packed, text.encode())),
            )
        )
    result_df = token_digests(spark, city)
    assert get_physical_plan(result_df).count(") ArrowEvalPython") == 1
    assert (
        collect_ordered(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
