"""Phrase counts match a brute-force search, and language identification is evaluated on held-out texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbgrid.llm.language import LanguageModel, identify_languages
from curbgrid.llm.queries import language_predictions
from curbgrid.llm.suffix_automaton import PADDING, CrossParser
from curbgrid.llm.tables import DOCUMENTS
from tests.frames import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, random_text

# Alphabets of three synthetic languages.
LETTERS = {"aa": "aeiklmn", "bb": "aeourst", "cc": "абвгдеж"}
SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [("aa", random_text(n, 60, LETTERS["aa"])) for n in range(300)] + [
        ("aa", "kala")
    ] * 300
    rows += [
        ("bb", random_text(0, 2000, LETTERS["bb"])),
        ("cc", random_text(0, 20, LETTERS["cc"])),
    ]
    return create_df(
        spark, [*rows, (None, "unlabelled"), ("dd", None), ("dd", "123")], SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.train(labelled, bytes_per_language=8000)


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", max_size=60), st.text("abcd", max_size=40))
def test_phrase_count_agrees_with_greedy_longest_match(sample, text):
    expected, start = 0, 0
    while start < len(text):
        start = max(
            start + 1,
            *(end for end in range(len(text) + 1) if text[start:end] in sample),
        )
        expected += 1
    block = np.frombuffer(text.encode().ljust(44, bytes([PADDING])), np.uint8)
    assert CrossParser(sample.encode()).phrases(block[None]).tolist() == [expected]


def test_samples_are_bounded_and_independent_of_row_order(labelled, model):
    assert list(model.samples) == ["aa", "bb", "cc"]
    assert all(6000 < len(model.samples[lang]) <= 8000 for lang in ("aa", "bb"))
    assert (
        LanguageModel.train(labelled.repartition(5), bytes_per_language=8000).samples
        == model.samples
    )


def test_predictions_use_full_text_and_are_not_biased_by_sample_size(spark, model):
    texts = [random_text("new", 30, alphabet).upper() for alphabet in LETTERS.values()]
    texts.append(
        f"{random_text('head', 2000, LETTERS['aa'])} {random_text('tail', 100_000, LETTERS['bb'])}"
    )
    predictions = collect_ordered(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert [lang for lang, _ in predictions] == ["aa", "bb", "cc", "bb"]
    assert all(0.2 < score <= 1 for _, score in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 €", "👍"]
    predictions = collect_ordered(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    for text, (lang, score) in zip(texts, predictions, strict=True):
        assert (
            lang in LETTERS
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )
        assert 0 <= score <= 1


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, ["same words"])
    tied_model = LanguageModel({"yy": b"same words ", "xx": b"same words "})
    assert collect_ordered(
        identify_languages(docs_df, tied_model), "lang_pred", "score"
    ) == [("xx", 0)]
    empty_model = LanguageModel.train(create_df(spark, [], SCHEMA))
    assert collect_ordered(
        identify_languages(docs_df, empty_model), "lang_pred", "score"
    ) == [("und", 0)]


def test_accuracy_on_held_out_documents(spark, city):
    held_out_df = (
        language_predictions(spark, city)
        .where("held_out")
        .join(DOCUMENTS.read(spark, city), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
