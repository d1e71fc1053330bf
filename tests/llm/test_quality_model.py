"""Tests for the byte-level quality model: training, full-text scoring and held-out evaluation."""

import numpy as np
import pyarrow as pa
import pytest

from curbgrid.llm.convolution import FILTER_BYTES, PADDING, ByteNetwork, chunk_texts
from curbgrid.llm.quality_model import score_quality, train_quality_model
from curbgrid.llm.queries import quality_scores
from curbgrid.llm.tables import LABELS
from tests.frames import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, random_text

LABEL_SCHEMA = "doc_id bigint, label int"


def make_corrupted_text(seed: object, length: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return random_text(seed, length).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        *(
            random_text(n, 60) if n % 2 else make_corrupted_text(n, 60)
            for n in range(80)
        ),
        None,
    ]
    labels = [
        *((n, n % 2) for n in range(81)),
        (3, 1),
        (4, None),
        (None, 1),
        (5, 7),
        (999, 0),
    ]
    return documents(spark, texts), create_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples, max_examples=50)


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 252, 253, 1000])
def test_every_convolution_window_is_contained_in_a_chunk(length):
    text = random_text(length, 300)[:length].encode()
    chunks = [
        chunk.tobytes()
        for chunk in chunk_texts(pa.array([b"before", text, b"after"])).row(1)
    ]
    assert all(
        any(text[n : n + FILTER_BYTES] in chunk for chunk in chunks)
        for n in range(length)
    )
    assert chunks and all(chunk.rstrip(bytes([PADDING])) in text for chunk in chunks)


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(1)
    network = ByteNetwork(*(rng.normal(0, 0.2, weights.shape) for weights in model))
    chunks = chunk_texts(pa.array([random_text(1, 70), make_corrupted_text(2, 9), ""]))
    labels = np.array([1, 0, 0])

    def compute_loss(layer: int, delta: np.ndarray) -> float:
        perturbed = ByteNetwork(
            *network[:layer], network[layer] + delta, *network[layer + 1 :]
        )
        return -np.log(np.abs(1 - labels - perturbed.probabilities(chunks))).mean()

    for layer, gradient in enumerate(network.gradient(chunks, labels)):
        delta = rng.normal(0, 1e-7, gradient.shape)
        finite_difference = (
            compute_loss(layer, delta) - compute_loss(layer, -delta)
        ) / 2
        assert finite_difference == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    clean_text = random_text("good", 3000)
    texts = [
        clean_text,
        clean_text,
        f"{clean_text} {make_corrupted_text('tail', 100_000)}",
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_ordered(score_quality(documents(spark, texts), model), "score")
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[3] == pytest.approx(
        scores[4]
    )
    assert scores[0] > 0.9 and scores[2] < 0.1


def test_training_is_independent_of_row_order(examples, model):
    retrained = train_quality_model(
        *(df.repartition(5) for df in examples), max_examples=50
    )
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(model, retrained, strict=True)
    )


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["some text", None])
    untrained = train_quality_model(docs_df, create_df(spark, [], LABEL_SCHEMA))
    assert collect_ordered(score_quality(docs_df, untrained), "score") == [0.5, 0.5]


def test_classifies_held_out_documents_of_both_classes(spark, city):
    held_out_df = (
        quality_scores(spark, city)
        .where("held_out")
        .join(LABELS.read(spark, city), "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.25
