"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on the executors using all labelled documents. Its fixed size, about 34 MB,
bounds the broadcast. Scores depend only on the text: the language that selects the threshold is
also detected from it.
"""

import pickle
import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.convolution import Network, embedding_rows, sigmoid
from listenlake.llm.documents import sanitized_text
from listenlake.llm.hyperminhash import shingle_sets
from listenlake.llm.language_id import LanguageModel, fit_language_model
from listenlake.llm.tasks import Columns, PerWorker, make_text_udf
from listenlake.llm.training import HALVES, EXAMPLES_PER_REPLICA, train_networks
from listenlake.operators.ranking import first_per_key

# Thresholds are fitted on a histogram of logits with this bin width and maximum absolute value.
_LOGIT_BIN = 0.025
_LOGIT_RANGE = 40


class ToxicityModel(NamedTuple):
    """A network, a language identifier, and the logit thresholds for classifying text as toxic."""

    network: Network
    identifier: LanguageModel
    thresholds: dict[str, float]
    default_threshold: float


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Conflicting labels resolve to toxic, near-duplicates are removed, and other labels and null
    ids are ignored. Thresholds are calibrated on out-of-fold predictions for every example.
    With no training examples, nothing is classified as toxic.
    """
    # Partitions that do not fit in memory are reread from shuffle files, avoiding a second disk copy.
    examples = _build_examples(docs, labels).persist(StorageLevel.MEMORY_ONLY)
    try:
        language_model = fit_language_model(examples)
        networks = train_networks(examples)
        fold_models = [
            _broadcast_network(docs.sparkSession, next(networks)) for _ in HALVES
        ]
        (network,) = networks
        counts = _count_out_of_fold_logits(examples, fold_models)
    finally:
        examples.unpersist()

    global_threshold = _fit_threshold(counts, prior=0.0)
    thresholds = {
        language: _fit_threshold(counts[counts["lang"] == language], global_threshold)
        for language in language_model.languages
    }
    return ToxicityModel(network, language_model, thresholds, global_threshold)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if score >= 0.5).

    Scores are shifted so that each language's threshold maps to 0.5. Empty texts are also scored.
    """
    spark = docs.sparkSession
    thresholds = model.thresholds
    default = model.default_threshold
    network = _broadcast_network(spark, model.network)
    language_model = PerWorker(spark, LanguageModel, *model.identifier)

    def score_texts(texts: pa.Array) -> Columns:
        languages, _ = language_model.get().predict(texts)
        shifts = np.array([thresholds.get(language, default) for language in languages])
        return [sigmoid(network.get().logits(embedding_rows(texts)) - shifts)]

    score = make_text_udf(score_texts, "score double")(sanitized_text())["score"]
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def calibrate_threshold(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: float
) -> float:
    """Find the logit shift that minimises weighted log-loss, regularised towards ``prior``."""
    mask = weights > 0
    shifts = prior + np.linspace(-8, 8, 321)
    margins = (logits[mask] - shifts[:, None]) * (2 * labels[mask] - 1)
    losses = np.logaddexp(0, -margins) @ weights[mask] + (shifts - prior) ** 2 / 2
    return float(shifts[losses.argmin()])


def _build_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build examples with ``lang``, ``text``, ``toxic`` and ``half``, hash-partitioned by id.

    Deduplicates by id, then by label and minimum shingle hash, since duplicates would bias all
    their words towards toxicity. Texts are shuffled only once.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(F.max("toxic").alias("toxic"))
    num_partitions = max(doc_labels.count() // (len(HALVES) * EXAMPLES_PER_REPLICA), 1)
    texts = docs.select("doc_id", "lang", sanitized_text()).withColumn(
        "version", F.xxhash64("text")
    )
    id_hash = F.xxhash64("doc_id")

    min_hash = make_text_udf(_least_shingles, "least long")("text")["least"].alias(
        "least"
    )
    signatures = first_per_key(
        texts.select("doc_id", "version", min_hash), ["doc_id"], ["version"]
    )
    deduped = first_per_key(
        signatures.join(doc_labels, "doc_id"), ["toxic", "least"], [id_hash]
    )
    deduped = deduped.select("doc_id", "toxic").repartition(num_partitions, "doc_id")
    return (
        first_per_key(
            texts.repartition(num_partitions, "doc_id"), ["doc_id"], ["version", "lang"]
        )
        # This join lets Spark push a filter on the labels' ids down to the texts before the shuffle.
        .join(
            doc_labels.select("doc_id").repartition(num_partitions, "doc_id"), "doc_id"
        )
        .join(deduped, "doc_id")
        .sortWithinPartitions(id_hash)
        .withColumn("half", F.pmod(id_hash, len(HALVES)).cast("int"))
        .select("lang", "text", F.col("toxic").cast("int"), "half")
    )


def _least_shingles(texts: pa.Array) -> Columns:
    min_hashes = [shingles[:1].sum() for shingles in shingle_sets(texts, 5)]
    return [np.array(min_hashes, np.uint64).view(np.int64)]


def _count_out_of_fold_logits(
    examples: DataFrame, fold_models: list[PerWorker]
) -> pd.DataFrame:
    """Count examples by ``lang``, ``toxic`` and binned out-of-fold ``logit``."""

    def predict_out_of_fold(texts: pa.Array, folds: pa.Array) -> Columns:
        words = embedding_rows(texts)
        logits = np.zeros(len(texts))
        for fold in folds.unique().to_pylist():
            rows = np.flatnonzero(folds.to_numpy() == fold)
            logits[rows] = fold_models[1 - fold].get().logits(words.take(rows))
        return [
            np.rint(logits.clip(-_LOGIT_RANGE, _LOGIT_RANGE) / _LOGIT_BIN) * _LOGIT_BIN
        ]

    logit = make_text_udf(predict_out_of_fold, "logit double")("text", "half")["logit"]
    predictions = examples.select("lang", "toxic", logit.alias("logit"))
    return predictions.groupBy(*predictions.columns).count().toArrow().to_pandas()


def _fit_threshold(counts: pd.DataFrame, prior: float) -> float:
    bins = counts.groupby(["logit", "toxic"], as_index=False)["count"].sum()
    return calibrate_threshold(*bins.to_numpy(np.float64).T, prior)


def _broadcast_network(spark: SparkSession, network: Network) -> PerWorker:
    """Broadcast a network in compressed form, as most of its embedding rows are zero."""
    return PerWorker(
        spark, _deserialize_network, zlib.compress(pickle.dumps(network), 1)
    )


def _deserialize_network(packed: bytes) -> Network:
    return pickle.loads(zlib.decompress(packed))
