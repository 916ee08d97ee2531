"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased and non-letters are treated as spaces. Tasks compute partial n-gram counts
over all labelled texts and Spark aggregates them. The model has one row of log-probabilities per
language, so its broadcast size is bounded by ``MAX_LANGUAGES`` times ``NUM_BUCKETS`` floats.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.arrays import Ragged, run_bounds
from listenlake.llm.documents import sanitized_text
from listenlake.llm.tasks import (
    Columns,
    PerWorker,
    map_batches,
    iter_slices,
    make_text_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LONGEST_NGRAM = 3
_BUCKET_BITS = 17
NUM_BUCKETS = 2**_BUCKET_BITS

# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Naive Bayes parameters: languages, log-priors and per-language bucket log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its posterior for each text in a slice."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        buckets, counts = _count_ngrams(texts)
        log_likelihoods = np.column_stack(
            [
                Ragged(row.take(buckets.values) * counts, buckets.bounds).sums(
                    np.float64
                )
                for row in self.log_probabilities
            ]
        )
        # N-grams of every length cover the same letters, so average their log-likelihoods.
        logits = self.log_priors + log_likelihoods / LONGEST_NGRAM
        posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predicted = np.array(self.languages)[logits.argmax(axis=1)]
        has_letter = buckets.lengths > 0
        return np.where(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def fit_language_model(docs: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Fit on rows with a ``lang`` and at least one letter. Duplicate rows are counted each time."""
    labelled = docs.where(F.col("lang").isNotNull()).select("lang", sanitized_text())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    partial = map_batches(
        labelled, _count_by_language, "lang string, bucket int, count long"
    )
    totals = (
        partial.groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toArrow()
    )

    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), NUM_BUCKETS + 1), np.float32)
    language_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    ngram_counts = counts[:, :NUM_BUCKETS] + smoothing
    doc_counts = counts[:, NUM_BUCKETS]
    return LanguageModel(
        languages.to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its ``score`` (0 to 1) per row, using only the text.

    Texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows that contain a letter and have a language score of at least ``min_score``.

    If the model is empty, the score check is skipped and only texts without letters are dropped.
    """
    with_letters = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return with_letters
    return with_letters.where(
        _predict_language(docs.sparkSession, model)["score"] >= min_score
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    shared_model = PerWorker(spark, LanguageModel, *model)

    def predict_languages(texts: pa.Array) -> Columns:
        return shared_model.get().predict(texts)

    return make_text_udf(predict_languages, "lang_pred string, score double")(
        sanitized_text()
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield non-zero bucket counts per batch and language. An extra bucket counts documents."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            totals = np.zeros(NUM_BUCKETS + 1)
            for rows in iter_slices(texts):
                buckets, counts = _count_ngrams(texts[rows])
                totals[:NUM_BUCKETS] += np.bincount(buckets.values, counts, NUM_BUCKETS)
                totals[NUM_BUCKETS] += np.count_nonzero(buckets.lengths)
            nonzero = np.flatnonzero(totals)
            yield pa.repeat(language, len(nonzero)), nonzero, totals[nonzero].astype(
                np.int64
            )


def _count_ngrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Count each text's n-grams that contain a letter, as CSR-style bucket indices and counts."""
    padding = " " * (LONGEST_NGRAM - 1)
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts.cast("string")), padding, ""
    )
    joined = Ragged.from_binary(padded).values.tobytes().decode()
    characters = np.frombuffer(joined.encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    symbols = characters.view("<u4") * is_letter + np.uint32(1)

    # Each key packs the row index above the bucket bits. Slicing keeps the row index below 2^12.
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    row_prefixes = np.repeat(row_start_keys[:-1], pc.utf8_length(padded).to_numpy())
    hashes = np.zeros_like(symbols)
    has_letter = np.zeros_like(is_letter)
    key_arrays = []
    for shift in range(LONGEST_NGRAM):
        size = len(symbols) - shift
        hashes = ((hashes ^ (hashes >> 15))[:size] + symbols[shift:]) * _MULTIPLIER
        has_letter = has_letter[:size] | is_letter[shift:]
        key_arrays.append(
            (row_prefixes[:size] | (hashes >> (32 - _BUCKET_BITS)))[has_letter]
        )

    keys = np.sort(np.concatenate(key_arrays))
    runs = run_bounds(keys)
    keys = keys[runs[:-1]]
    buckets = Ragged(
        (keys & (NUM_BUCKETS - 1)).astype(np.intp),
        np.searchsorted(keys, row_start_keys),
    )
    return buckets, np.diff(runs).astype(np.float32)
