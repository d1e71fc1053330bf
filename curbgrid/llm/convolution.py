"""A small byte-level convolutional network and its training loop, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling and a
hidden layer, and the chunk embeddings are averaged to predict one probability per text.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from curbgrid.llm.batches import Ragged, texts_to_ragged, lengths_to_offsets

CHUNK_BYTES = 128
FILTER_BYTES = 5
NUM_FILTERS = 32
HIDDEN_UNITS = 16
# This byte never occurs in valid UTF-8, so the filters can detect the end of a text.
PADDING = 0xFF

TRAINING_STEPS = 400
TEXTS_PER_STEP = 48
CHUNKS_PER_TEXT_AND_STEP = 3
LEARNING_RATE = 0.03
# Decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = 0.9, 0.99
# Convolve this many chunks at a time so that their activations fit in the CPU cache.
_CHUNKS_PER_BLOCK = 32


def chunk_texts(texts: pa.Array) -> Ragged:
    """Split texts into chunks that overlap so that every filter-sized window falls within one chunk."""
    return texts_to_ragged(texts).windows(CHUNK_BYTES, FILTER_BYTES - 1, PADDING)


class ByteNetwork(NamedTuple):
    """The network weights. ``filters`` is indexed by kernel offset, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, chunks: Ragged, labels: np.ndarray, seed: int = 0) -> Self:
        """Minimise the log loss with Adam. With no labels, the model predicts 0.5 for every text."""
        rng = np.random.default_rng(seed)
        network = cls(
            rng.normal(0, 0.1, (FILTER_BYTES, 256, NUM_FILTERS)).astype(np.float32),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        moments = [np.zeros((2, *weights.shape)) for weights in network]
        for step in range(1, TRAINING_STEPS + 1 if len(labels) else 0):
            text_idx = rng.integers(len(labels), size=TEXTS_PER_STEP)
            row_idx = np.repeat(text_idx, CHUNKS_PER_TEXT_AND_STEP)
            sampled_chunks = chunks.values[
                chunks.starts[row_idx] + rng.integers(chunks.lengths[row_idx])
            ]
            batch = Ragged(
                sampled_chunks,
                lengths_to_offsets(np.full(len(text_idx), CHUNKS_PER_TEXT_AND_STEP)),
            )
            learning_rate = LEARNING_RATE * (1 - step / (TRAINING_STEPS + 1))
            grads = network.gradient(batch, labels[text_idx])
            for weights, grad, (first_moment, second_moment) in zip(
                network, grads, moments, strict=True
            ):
                first_moment += (1 - _ADAM_BETAS[0]) * (grad - first_moment)
                second_moment += (1 - _ADAM_BETAS[1]) * (grad**2 - second_moment)
                denom = np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-6
                weights -= (
                    learning_rate * first_moment / (1 - _ADAM_BETAS[0] ** step) / denom
                )
        return network

    def probabilities(self, chunks: Ragged) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        pooled = np.empty((len(chunks.values), NUM_FILTERS), self.filters.dtype)
        for start in range(0, len(pooled), _CHUNKS_PER_BLOCK):
            block = slice(start, start + _CHUNKS_PER_BLOCK)
            pooled[block] = self._activations(chunks.values[block]).max(axis=0)
        return self._combine(pooled, chunks)[-1]

    def gradient(self, chunks: Ragged, labels: np.ndarray) -> Self:
        """Compute the gradient of the mean log loss with respect to every weight."""
        activations = self._activations(chunks.values)
        pooled = activations.max(axis=0)
        max_idx = activations.argmax(axis=0)
        hidden, mean_hidden, probabilities = self._combine(pooled, chunks)
        d_logits = (probabilities - labels) / len(labels)
        d_preact = np.outer(
            np.repeat(d_logits / chunks.lengths, chunks.lengths), self.output
        ) * (1 - hidden**2)
        d_pooled = (d_preact @ self.hidden.T).ravel()
        # Max pooling propagates gradients only to the bytes in each filter's argmax window.
        filter_grads = np.empty(self.filters.shape)
        for offset, grad in enumerate(filter_grads):
            flat_idx = (
                np.take_along_axis(chunks.values, max_idx + offset, 1).astype(np.intp)
                * NUM_FILTERS
            )
            grad.flat = np.bincount(
                (flat_idx + np.arange(NUM_FILTERS)).ravel(), d_pooled, grad.size
            )
        hidden_grads = pooled.T @ d_preact, d_preact.sum(axis=0)
        return type(self)(
            filter_grads,
            *hidden_grads,
            d_logits @ mean_hidden,
            d_logits.sum(keepdims=True)
        )

    def _activations(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution outputs, indexed by position, chunk and filter."""
        by_position = chunks.T.astype(np.intp)
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        activations = self.filters[0].take(by_position[:num_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(
                by_position[offset : offset + num_positions], axis=0
            )
        return activations

    def _combine(
        self, pooled: np.ndarray, chunks: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        mean_hidden = np.add.reduceat(hidden, chunks.starts) / chunks.lengths[:, None]
        return (
            hidden,
            mean_hidden,
            1 / (1 + np.exp(-(mean_hidden @ self.output + self.output_bias))),
        )
