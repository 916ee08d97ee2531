"""A convolutional text classifier in NumPy (Kim, "CNNs for Sentence Classification").

A word's embedding is the sum of four hashed rows: two for the word and two for its stem. A hash
collision therefore affects only a quarter of it, and an unseen inflection still shares half.
Convolution filters of several widths are followed by max pooling and a linear output layer.
"""

from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listenlake.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_bounds
from listenlake.llm.words import Words, hash_bytes

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
EMBEDDING_DIM = 8
STEM_BYTES = 4
BATCH_SIZE = 32
EMBEDDING_ROWS = 2**20

_SLOTS_PER_WORD = 4
_ROWS_PER_SLOT = EMBEDDING_ROWS // _SLOTS_PER_WORD
_PADDING = max(KERNEL_WIDTHS) - 1
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# The positions within the widest window that each filter covers.
_KERNEL_MASK = (
    np.arange(max(KERNEL_WIDTHS))[:, None] < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
)[:, None, :]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def embedding_rows(texts: pa.Array) -> Ragged:
    """Return four embedding row indices per word, ignoring case and ASCII punctuation."""
    lowered = Ragged.from_binary(pc.utf8_lower(texts))
    words = Words.split(lowered, _IS_WORD_BYTE[lowered.values])
    word_hashes = words.hashes()
    stem_hashes = hash_bytes(
        words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
    )
    hashes = np.column_stack([word_hashes, stem_hashes]).view(np.uint32)
    slot_offsets = np.arange(_SLOTS_PER_WORD, dtype=np.uint32) * _ROWS_PER_SLOT
    return Ragged(hashes & (_ROWS_PER_SLOT - 1) | slot_offsets, words.bounds)


def distinct_embedding_rows(texts: Ragged) -> Ragged:
    """Return the distinct embedding row indices of each text."""
    pairs = np.sort(texts.owners[:, None] * EMBEDDING_ROWS + texts.values, axis=None)
    pairs = pairs[run_bounds(pairs)[:-1]]
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * EMBEDDING_ROWS)
    return Ragged((pairs & (EMBEDDING_ROWS - 1)).astype(np.int32), bounds)


class Network(NamedTuple):
    """Model weights. ``filters`` is indexed by position, embedding dimension and filter."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def logits(self, texts: Ragged) -> np.ndarray:
        """Compute one logit per text, including empty texts, from its embedding row indices."""
        inputs = self.embed(texts)
        pooled = np.maximum.reduceat(
            self.convolve(inputs.values), inputs.bounds[:-1], axis=1
        )
        return np.maximum(pooled.T + self.biases, 0) @ self.output + self.intercept

    def embed(self, texts: Ragged) -> Ragged:
        """Look up the word vectors, with zero padding before each text and after the last."""
        bounds = lengths_to_offsets(texts.lengths + _PADDING)
        vectors = np.zeros((bounds[-1] + _PADDING, EMBEDDING_DIM), np.float32)
        word_vectors = sum(
            self.embeddings.take(rows, axis=0) for rows in texts.values.T
        )
        vectors[concat_ranges(bounds[:-1] + _PADDING, texts.lengths)] = word_vectors
        return Ragged(vectors, bounds)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Apply each filter to the window starting at each position."""
        size = len(vectors) - _PADDING
        windows = np.hstack(
            [vectors[shift : shift + size] for shift in range(max(KERNEL_WIDTHS))]
        )
        return self.filters.reshape(windows.shape[1], -1).T @ windows.T


class TrainingState:
    """A network and its optimiser state during training."""

    def __init__(self, attribution_scores: np.ndarray | float = 0.0):
        self.network = initialize_network(attribution_scores)
        self.optimisers = [_Adam(weights) for weights in self.network[1:]]


def train(
    texts: Ragged, labels: np.ndarray, steps: int, state: TrainingState | None = None
) -> Network:
    """Minimise log loss, using sparse SGD for the embeddings and Adam for the other weights.

    Each step uses up to ``BATCH_SIZE`` texts, sampled without replacement within each epoch.
    Pass ``state`` to resume training from earlier texts.
    """
    state = state or TrainingState()
    rng = np.random.default_rng(0)
    network = state.network
    shuffled_indices = chain.from_iterable(map(rng.permutation, repeat(len(texts))))
    for _ in range(steps if len(texts) else 0):
        batch = np.fromiter(shuffled_indices, np.intp, min(BATCH_SIZE, len(texts)))
        rows, row_grads, dense_grads = compute_gradients(
            network, texts.take(batch), labels[batch]
        )
        np.subtract.at(network.embeddings, rows, 0.02 * row_grads[:, None, :])
        for optimiser, gradient in zip(state.optimisers, dense_grads, strict=True):
            optimiser.step(gradient)
    return network


def compute_gradients(
    network: Network, texts: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the embedding rows in max-pooled windows, their gradients and the dense gradients."""
    inputs = network.embed(texts)
    feature_maps = Ragged(network.convolve(inputs.values).T, inputs.bounds)
    max_indices = (
        np.array([rows.argmax(axis=0) for rows in feature_maps])
        + inputs.bounds[:-1, None]
    )
    hidden = np.maximum(
        np.take_along_axis(feature_maps.values, max_indices, 0) + network.biases, 0
    )
    errors = (sigmoid(hidden @ network.output + network.intercept) - labels) / len(
        labels
    )

    pooled_grads = (errors[:, None] * network.output * (hidden > 0)).astype(np.float32)
    positions = max_indices[:, :, None] + np.arange(max(KERNEL_WIDTHS))
    filter_grads = (
        np.einsum("tf,tfpd->pdf", pooled_grads, inputs.values[positions]) * _KERNEL_MASK
    )
    input_grads = np.einsum("tf,pdf->tfpd", pooled_grads, network.filters)
    word_indices = np.full(len(inputs.values), -1)
    word_indices[concat_ranges(inputs.bounds[:-1] + _PADDING, texts.lengths)] = (
        np.arange(len(texts.values))
    )
    is_word = word_indices[positions] >= 0
    dense_grads = [
        filter_grads,
        pooled_grads.sum(axis=0),
        errors @ hidden,
        errors.sum(keepdims=True),
    ]
    return (
        texts.values[word_indices[positions[is_word]]],
        input_grads[is_word],
        dense_grads,
    )


def initialize_network(attribution_scores: np.ndarray | float) -> Network:
    """Create a network whose random filters favour embedding rows with high label attribution.

    Only words selected by max pooling receive a gradient. With random embeddings, the few
    predictive words in a long text would rarely be updated.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((EMBEDDING_ROWS, EMBEDDING_DIM), np.float32)
    embeddings[:, 0] = attribution_scores
    num_filters = _KERNEL_MASK.shape[-1]
    filters = (
        rng.normal(0, 0.1, (max(KERNEL_WIDTHS), EMBEDDING_DIM, num_filters))
        * _KERNEL_MASK
    )
    filters[0, 0] += 1
    biases = -rng.permutation(num_filters) / num_filters
    output = np.full(num_filters, 0.4)
    dense_weights = (
        np.float32(weights) for weights in (filters, biases, output, np.array([-4]))
    )
    return Network(embeddings, *dense_weights)


class _Adam:
    """Adam optimiser with the standard decay rates. Updates one weight array in place."""

    def __init__(self, weights: np.ndarray, rate: float = 0.005):
        self._weights, self._rate = weights, rate
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.999 * self._square + 0.001 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.999**self._steps))
        self._weights -= self._rate * self._mean / (1 - 0.9**self._steps) / (rms + 1e-8)
