"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. A convolution and max pooling extract features from each chunk,
a hidden layer maps them to log-odds, and the mean over chunks gives the text's probability. The input is
one-hot, so the convolution is a sum of table lookups and needs no multiplication.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from careledger.llm.tasks import enumerate_runs, unpack_binary_array

CHUNK_BYTES = 128
CHUNK_OVERLAP = 16
FILTERS = 48
FILTER_WIDTH = 4
HIDDEN_UNITS = 16

# An extra symbol after the 256 byte values, used to pad texts shorter than a chunk.
PADDING_SYMBOL = 256
SYMBOL_TYPE = np.dtype("<u2")

BATCH_SIZE = 48
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1

# Initialise filters with high variance so that pooled features also distinguish varied from repetitive chunks.
FILTER_INIT_SCALE = 0.5

# Adding noise to a text's pooled features during training prevents overfitting on small training sets.
TRAINING_NOISE = 1.0

# The feature maps for this many chunks fit in the CPU cache.
_CHUNK_BATCH_SIZE = 16


def chunk_texts(
    texts: pa.Array, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks, returning one row of symbols per chunk and the chunk count per text.

    Chunks are evenly spaced from a text's first byte to its last, and cover it unless `max_chunks` is too low.
    """
    offsets, data = unpack_binary_array(texts)
    lengths = np.diff(offsets)
    max_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = np.clip(
        np.ceil(max_starts / (CHUNK_BYTES - CHUNK_OVERLAP)).astype(np.int64) + 1,
        1,
        max_chunks,
    )
    text_idx, chunk_idx = enumerate_runs(counts)
    starts = (
        offsets[text_idx]
        + chunk_idx * max_starts[text_idx] // np.maximum(counts - 1, 1)[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(SYMBOL_TYPE)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING_SYMBOL
    return chunks, counts


class Network(NamedTuple):
    """Network weights by layer. `filters` is indexed by kernel position, symbol and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, log_odds: float = 0) -> Self:
        """Initialise a network that predicts the same `log_odds` for every text."""
        layers = (
            rng.normal(
                0, FILTER_INIT_SCALE, (FILTER_WIDTH, PADDING_SYMBOL + 1, FILTERS)
            ),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.full(1, log_odds),
        )
        return cls(*(layer.astype(np.float32) for layer in layers))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = chunk_texts(texts)
        # Use double precision and round so that a text's score does not depend on the rest of the batch.
        return pa.array(
            self._combine(
                self._activations(self.pooled(chunks).astype(np.float64)), counts
            ).round(9)
        )

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Max-pool each filter's responses over each chunk."""
        return np.concatenate(
            [responses.max(axis=0) for responses in self._responses(chunks)]
        )

    def gradients(
        self,
        chunks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        noise: np.ndarray | float = 0,
    ) -> Self:
        """Compute mean cross-entropy gradients for `chunk_texts` output, adding `noise` to the pooled features."""
        max_positions = np.concatenate(
            [responses.argmax(axis=0) for responses in self._responses(chunks)]
        )
        taps = np.arange(FILTER_WIDTH)[:, None, None]
        weight_idx = (
            taps,
            chunks[np.arange(len(chunks))[:, None], max_positions + taps],
            np.arange(FILTERS),
        )
        pooled = self.filters[weight_idx].sum(axis=0) + noise
        activations = self._activations(pooled)

        d_logits = np.repeat(
            (self._combine(activations, counts) - labels) / counts / len(labels), counts
        )
        d_hidden = np.outer(d_logits, self.output) * (1 - activations**2)
        d_filters = np.zeros(self.filters.shape)
        np.add.at(d_filters, weight_idx, d_hidden @ self.hidden.T)
        return type(self)(
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ activations,
            d_logits.sum()[None],
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution output for each small batch of chunks, indexed by position, chunk and filter."""
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            symbols = chunks[start : start + _CHUNK_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            responses = self.filters[0].take(symbols[:num_positions], axis=0)
            for tap in range(1, FILTER_WIDTH):
                responses += self.filters[tap].take(
                    symbols[tap : tap + num_positions], axis=0
                )
            yield responses

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def _combine(self, activations: np.ndarray, counts: np.ndarray) -> np.ndarray:
        log_odds = (
            np.add.reduceat(activations @ self.output, np.cumsum(counts) - counts)
            / counts
            + self.output_bias
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def train(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train a network with Adam. Each example is a subset of one text's chunks.

    Batches are class-balanced, and the output bias is corrected for the true class prior at the end. With no
    negative examples every probability is 1; otherwise, with no positive examples every probability is 0.
    """
    rng = np.random.default_rng(seed)
    negatives = np.flatnonzero(labels == 0)
    positives = np.flatnonzero(labels == 1)
    if not len(negatives) or not len(positives):
        return Network.untrained(rng, -np.inf if len(negatives) else np.inf)

    network = Network.untrained(rng)
    # Centre the initial pooled features on the mean of the positive examples.
    network.filters[0] -= network.pooled(
        np.concatenate([examples[i][:1] for i in positives])
    ).mean(axis=0)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        sample_idx = np.concatenate(
            [rng.choice(group, BATCH_SIZE // 2) for group in (negatives, positives)]
        )
        batch = [examples[i] for i in sample_idx]
        counts = np.array([len(example) for example in batch])
        noise = np.repeat(
            rng.normal(0, TRAINING_NOISE, (len(batch), FILTERS)), counts, axis=0
        )
        gradients = network.gradients(
            np.concatenate(batch), counts, labels[sample_idx], noise
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for layer, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            layer -= learning_rate * (update + WEIGHT_DECAY * layer)
    return network._replace(
        output_bias=network.output_bias
        + np.float32(np.log(len(positives) / len(negatives)))
    )
