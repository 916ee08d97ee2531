"""Perplexity scoring with an n-gram model stored in sorted hash arrays.

The keys of the highest-order n-grams are broadcast as a sorted array, along with their fully
interpolated log-probabilities, and looked up by binary search. The model grows with the corpus, so
the arrays hold only the most frequent n-grams that fit a fixed budget. The few rare or unseen
n-grams missing from the arrays are resolved by a join against the full model.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.arrays import Ragged, mix64
from listenlake.llm.documents import sanitized_text
from listenlake.llm.kneser_ney import (
    MAX_ORDER,
    NgramModel,
    language_key,
    look_up,
    ngrams,
    filter_by_gram_length,
)
from listenlake.llm.tasks import Columns, PerWorker, make_text_udf
from listenlake.operators.joins import join_dimension
from listenlake.storage.scratch import materialize

BROADCAST_NGRAMS = 2**22

_GRAM_BITS = 8 * MAX_ORDER + 1
_SCORE_BATCH_BYTES = 2**20
_PARTIAL_SCORE_SCHEMA = "n_grams long, log_prob double, missing array<long>"


class SortedHashArrays(NamedTuple):
    """Sorted (language, n-gram) hashes and their log-probabilities, at 12 bytes per entry."""

    keys: np.ndarray
    log_probs: np.ndarray

    def find(self, languages: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Return the log-probability of each n-gram, or NaN if it is not found."""
        log_probs = np.full(len(grams), np.nan, np.float32)
        if len(self.keys):
            query_keys = _hash_ngrams(languages, grams)
            sort_order = np.argsort(query_keys)
            positions = np.searchsorted(self.keys[:-1], query_keys[sort_order])
            is_match = self.keys[positions] == query_keys[sort_order]
            log_probs[sort_order[is_match]] = self.log_probs[positions[is_match]]
        return log_probs


def score_perplexity(
    docs: DataFrame, model: NgramModel, broadcast_ngrams: int = BROADCAST_NGRAMS
) -> DataFrame:
    """Return all columns except ``text``, plus its ``log_prob`` and per-byte ``perplexity``.

    Each row is scored with the model for its ``lang``; if there is none, the perplexity is 255.
    The end marker is also predicted, so empty texts get a score. ``broadcast_ngrams`` limits the
    broadcast size and does not affect the result.
    """
    shared_lookup = PerWorker(
        docs.sparkSession,
        SortedHashArrays,
        *_collect_frequent_ngrams(model, broadcast_ngrams)
    )
    order = model.order

    def score_texts(texts: pa.Array, languages: pa.Array) -> Columns:
        return _score_ngrams(shared_lookup.get(), ngrams(texts, order), languages)

    score_udf = make_text_udf(score_texts, _PARTIAL_SCORE_SCHEMA, _SCORE_BATCH_BYTES)
    passthrough = (
        F.struct("*").dropFields("text", "log_prob", "perplexity").alias("document")
    )
    scored = materialize(
        docs.select(
            passthrough,
            language_key(),
            score_udf(sanitized_text(), language_key()).alias("score"),
        )
        .select("document", "language", "score.*")
        .withColumn("row", F.monotonically_increasing_id())
    )
    missing = scored.select("row", "language", F.explode("missing").alias("gram"))
    if not missing.isEmpty():
        resolved = look_up(model, missing.drop("row"))
        resolved_by_row = join_dimension(
            missing, resolved, ["language", "gram"]
        ).groupBy("row")
        scored = materialize(
            scored.drop("missing")
            .join(resolved_by_row.agg(F.sum("log_prob").alias("rest")), "row", "left")
            .withColumn("log_prob", F.col("log_prob") + F.zeroifnull("rest"))
        )
    return scored.selectExpr(
        "document.*", "log_prob", "exp(-log_prob / n_grams) AS perplexity"
    )


def _hash_ngrams(languages: np.ndarray, grams: np.ndarray) -> np.ndarray:
    return mix64(grams.view(np.uint64)) ^ languages.view(np.uint64)


def _collect_frequent_ngrams(model: NgramModel, max_ngrams: int) -> SortedHashArrays:
    """Collect the most frequent highest-order n-grams to the driver.

    The count cutoff is the lowest power of two that selects at most ``max_ngrams`` entries.
    """
    grams = filter_by_gram_length(model.grams, model.order).withColumn(
        "level", F.floor(F.log2("count"))
    )
    sizes = dict(grams.groupBy("level").count().collect())
    selected_levels = [
        cutoff
        for cutoff in sizes
        if sum(sizes[level] for level in sizes if level >= cutoff) <= max_ngrams
    ]
    frequent_grams = grams.where(F.col("level").isin(selected_levels))
    table = frequent_grams.select("language", "gram", "log_prob").toArrow()
    keys = _hash_ngrams(table["language"].to_numpy(), table["gram"].to_numpy())
    sort_order = np.argsort(keys)
    return SortedHashArrays(keys[sort_order], table["log_prob"].to_numpy()[sort_order])


def _score_ngrams(
    lookup: SortedHashArrays, grams: Ragged, languages: pa.Array
) -> Columns:
    """Look up each distinct (language, n-gram) pair once and sum the log-probabilities per text."""
    languages = languages.dictionary_encode()
    language_codes = np.repeat(
        languages.indices.to_numpy().astype(np.int64) << _GRAM_BITS, grams.lengths
    )
    pairs = pa.array(language_codes | grams.values).dictionary_encode()
    language_codes, distinct_grams = np.divmod(
        pairs.dictionary.to_numpy(), 2**_GRAM_BITS
    )
    pair_log_probs = lookup.find(
        languages.dictionary.to_numpy()[language_codes], distinct_grams
    )
    log_probs = pair_log_probs.take(pairs.indices.to_numpy())
    is_missing = np.isnan(log_probs)
    log_probs[is_missing] = 0
    totals = Ragged(log_probs, grams.bounds).sums(np.float64)
    return grams.lengths, totals, grams.where(is_missing).to_lists()
