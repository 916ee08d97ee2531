"""Data-parallel training of the convolutional classifier, without shuffling the examples.

Examples have a ``text``, a ``toxic`` label and a fold, ``half`` (0 or 1). One network is trained
per fold for out-of-fold prediction, and both folds are combined for the final network. The data
collected to the driver is bounded by the size of the networks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from listenlake.llm.arrays import Ragged
from listenlake.llm.convolution import (
    BATCH_SIZE,
    EMBEDDING_DIM,
    EMBEDDING_ROWS,
    TrainingState,
    Network,
    distinct_embedding_rows,
    embedding_rows,
    initialize_network,
    train,
)
from listenlake.llm.tasks import Columns, map_batches, iter_slices

HALVES = (0, 1)
# Each replica needs about this many examples. With fewer, it trains for multiple epochs.
EXAMPLES_PER_REPLICA = 300 * BATCH_SIZE

_NOISY_OR_STEPS = 20
_CHUNK_TEXTS = 256
# Maximum number of partial sums combined at each node of the tree reduction.
_FAN_IN = 16
_DELTA_COLUMNS = [f"change_{dimension}" for dimension in range(EMBEDDING_DIM)]


def train_networks(examples: DataFrame) -> Iterator[Network]:
    """Yield one network per fold, followed by the network for all examples.

    Embeddings are initialised from a noisy-OR model of the labels. Each partition then trains a
    replica on all its examples, and replicas are averaged (Zinkevich et al., "Parallelized SGD").
    """
    fold_counts = dict(examples.groupBy("half").count().collect())
    fold_sizes = np.array([fold_counts.get(fold, 0) for fold in HALVES])
    doc_freqs, expected_counts = _fit_noisy_or(examples)
    num_replicas = len(HALVES) * max(
        fold_sizes.sum() // (len(HALVES) * EXAMPLES_PER_REPLICA), 1
    )
    epochs = max(
        round(EXAMPLES_PER_REPLICA * num_replicas / max(fold_sizes.sum(), 1)), 1
    )

    probs_bc = examples.sparkSession.sparkContext.broadcast(
        _smoothed_probabilities(expected_counts, doc_freqs)
    )
    schema = ", ".join(
        ["half int, row int", *(f"{name} float" for name in _DELTA_COLUMNS)]
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _train_replicas(batches, probs_bc.value, epochs)

    deltas = (
        map_batches(examples, train_partition, schema)
        .groupBy("half", "row")
        .agg(*(F.sum(name).cast("float").alias(name) for name in _DELTA_COLUMNS))
        .toArrow()
    )
    probs_bc.destroy()
    for folds in ([0], [1], [0, 1]):
        network = initialize_network(
            _smoothed_probabilities(
                expected_counts[folds].sum(0), doc_freqs[folds].sum(0)
            )
        )
        table = _network_to_table(network)
        for fold in folds:
            fold_deltas = deltas.filter(pc.field("half") == fold)
            updates = np.column_stack(
                [fold_deltas[name].to_numpy() for name in _DELTA_COLUMNS]
            )
            table[fold_deltas["row"].to_numpy()] += updates / max(
                fold_sizes[folds].sum(), 1
            )
        yield _table_to_network(table, network)


def _fit_noisy_or(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return document frequencies and expected toxic counts per fold and embedding row.

    Each embedding row is assumed to make a text toxic with an independent probability, fitted by
    EM. Non-toxic texts only contribute counts, so the iterations scan only the toxic texts.
    """
    counts = (
        map_batches(examples, _count_holders, "cell int, holders long, suspect boolean")
        .groupBy("cell")
        .agg(F.sum("holders").alias("holders"), F.max("suspect").alias("suspect"))
        .toArrow()
    )
    doc_freqs, expected_counts = np.zeros((2, len(HALVES) * EMBEDDING_ROWS), np.float32)
    doc_freqs[counts["cell"].to_numpy()] = counts["holders"].to_numpy()
    candidates = np.sort(counts["cell"].filter(counts["suspect"]).to_numpy())
    if len(candidates):
        sc = examples.sparkSession.sparkContext
        toxic_examples = examples.where("toxic = 1").select("half", "text")
        rdd = toxic_examples.coalesce(sc.defaultParallelism).rdd
        rdd = rdd.mapPartitions(
            partial(_iter_candidate_indices, sc.broadcast(candidates))
        ).cache()
        depth = max(math.ceil(math.log(rdd.getNumPartitions(), _FAN_IN)), 1)
        probs = np.full(len(candidates), 0.01, np.float32)
        try:
            for _ in range(_NOISY_OR_STEPS):
                probs_bc = sc.broadcast(probs)
                totals = rdd.mapPartitions(
                    partial(_compute_expected_counts, probs_bc)
                ).treeReduce(add, depth)
                probs_bc.destroy()
                probs = _smoothed_probabilities(totals, doc_freqs[candidates])
        finally:
            rdd.unpersist()
        expected_counts[candidates] = totals
    return doc_freqs.reshape(-1, EMBEDDING_ROWS), expected_counts.reshape(
        -1, EMBEDDING_ROWS
    )


def _smoothed_probabilities(
    expected_counts: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Estimate probabilities with one non-toxic pseudocount to avoid overfitting rare words."""
    return np.minimum(expected_counts / (doc_freqs + 1), 1 - 1e-6)


def _count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count texts per (fold, embedding row) feature, flagging those in toxic texts as candidates."""
    doc_freqs = np.zeros(len(HALVES) * EMBEDDING_ROWS, np.int64)
    is_candidate = np.zeros(len(HALVES) * EMBEDDING_ROWS, bool)
    for batch in batches:
        for chunk in (batch[rows] for rows in iter_slices(batch["text"])):
            features = _feature_ids(chunk["text"], chunk["half"].to_numpy())
            np.add.at(doc_freqs, features.values, 1)
            is_candidate[
                features.take(np.flatnonzero(chunk["toxic"].to_numpy())).values
            ] = True
    observed_ids = np.flatnonzero(doc_freqs)
    yield observed_ids, doc_freqs[observed_ids], is_candidate[observed_ids]


def _feature_ids(texts: pa.Array, folds: np.ndarray) -> Ragged:
    rows = distinct_embedding_rows(embedding_rows(texts))
    return Ragged(
        rows.values + np.repeat(folds * EMBEDDING_ROWS, rows.lengths), rows.bounds
    )


def _iter_candidate_indices(
    suspects: Broadcast, examples: Iterator[Row]
) -> Iterator[Ragged]:
    """Map each text's feature ids to indices into the sorted candidate array, ``suspects``."""
    for chunk in batched(examples, _CHUNK_TEXTS):
        folds, texts = map(pa.array, zip(*chunk, strict=True))
        for rows in iter_slices(texts):
            ids = _feature_ids(texts[rows], folds[rows].to_numpy())
            yield Ragged(
                suspects.value.searchsorted(ids.values).astype(np.int32), ids.bounds
            )


def _compute_expected_counts(
    chances: Broadcast, chunks: Iterator[Ragged]
) -> Iterator[np.ndarray]:
    """Compute the expected number of toxic texts attributed to each candidate feature (E-step)."""
    expected_counts = np.zeros(len(chances.value))
    for chunk in chunks:
        feature_probs = chances.value[chunk.values].astype(np.float64)
        log_nontoxic_probs = Ragged(np.log1p(-feature_probs), chunk.bounds).sums(
            np.float64
        )
        toxic_probs = np.repeat(1e-6 - np.expm1(log_nontoxic_probs), chunk.lengths)
        np.add.at(expected_counts, chunk.values, feature_probs / toxic_probs)
    yield expected_counts.astype(np.float32)


def _train_replicas(
    batches: Iterator[pa.RecordBatch], probs: np.ndarray, epochs: int
) -> Iterator[Columns]:
    """Train one replica per fold on a partition and yield weight deltas scaled by example count."""
    replicas = [TrainingState(probs[fold]) for fold in HALVES]
    fold_sizes = [0] * len(HALVES)
    for batch in batches:
        for fold in batch["half"].unique().to_pylist():
            fold_batch = batch.filter(pc.equal(batch["half"], fold))
            texts = fold_batch["text"]
            words = Ragged.concatenate(
                [embedding_rows(texts[rows]) for rows in iter_slices(texts)]
            )
            steps = math.ceil(epochs * len(texts) / BATCH_SIZE)
            train(words, fold_batch["toxic"].to_numpy(), steps, replicas[fold])
            fold_sizes[fold] += len(texts)
    for fold in HALVES:
        delta = _network_to_table(replicas.pop(0).network)
        delta -= _network_to_table(initialize_network(probs[fold]))
        rows = np.flatnonzero(delta.any(axis=1))
        yield np.full(len(rows), fold), rows, *(
            delta[rows].T * np.float32(fold_sizes[fold])
        ).copy()


def _network_to_table(network: Network) -> np.ndarray:
    """Flatten all weights into rows of width ``EMBEDDING_DIM``, zero-padding the last row."""
    padding = np.zeros(
        -sum(weights.size for weights in network) % EMBEDDING_DIM, np.float32
    )
    return np.concatenate([*network, padding], axis=None).reshape(-1, EMBEDDING_DIM)


def _table_to_network(table: np.ndarray, template: Network) -> Network:
    *parts, _ = np.split(
        table.ravel(), np.cumsum([weights.size for weights in template])
    )
    return Network(
        *(part.reshape(ref.shape) for part, ref in zip(parts, template, strict=True))
    )
