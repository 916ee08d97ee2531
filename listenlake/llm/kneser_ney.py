"""Byte-level interpolated modified Kneser-Ney model (Chen and Goodman), fitted per language.

Byte n-grams need no tokenizer and have no out-of-vocabulary symbols in any script. Tasks compute
partial n-gram counts; Spark aggregates them and estimates the model. No n-grams are pruned.

An n-gram is encoded as a long: a leading 1 bit followed by its bytes. Dropping the last byte gives
its context, and the empty context is 1. Two bytes unused in UTF-8 mark the start and end of a text.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.llm.arrays import Ragged, lengths_to_offsets, run_bounds
from listenlake.llm.documents import sanitized_text
from listenlake.llm.tasks import Columns, map_batches, iter_slices
from listenlake.operators.joins import join_dimension
from listenlake.storage.scratch import materialize

MAX_ORDER = 6
START, END = 0xFE, 0xFF

# Vocabulary size: every byte except the start marker can be predicted.
SYMBOLS = 255

# Discounts for counts 1, 2 and 3+, used when a corpus is too small or uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_COUNT_BATCH_BYTES = 2**21
_MAX_BUFFERED_NGRAMS = 2**21


class NgramModel(NamedTuple):
    """An n-gram model in backoff form, stored as two tables keyed by ``language`` and ``gram``.

    ``grams`` holds the ``count`` and interpolated ``log_prob`` of each observed n-gram, and
    ``contexts`` holds the ``log_backoff`` of each observed context.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame


def language_key() -> Column:
    """Return a hash of the ``lang`` column. Null is treated as a separate language."""
    return F.xxhash64("lang").alias("language")


def ngrams(texts: pa.Array, order: int) -> Ragged:
    """Return each text's encoded n-grams: one ending at each byte and one at the end marker."""
    markers = (bytes([START]) * 7, bytes([END]), b"")
    prefix, suffix, separator = (
        pa.scalar(marker, pa.large_binary()) for marker in markers
    )
    joined = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), suffix, separator
    )
    padded = Ragged.from_binary(joined)
    byte_windows = np.ndarray(
        len(padded.values) - 7, ">i8", padded.values, strides=(1,)
    )
    grams = (byte_windows & (256**order - 1))[padded.values[7:] != START]
    grams |= 256**order
    return Ragged(grams, lengths_to_offsets(padded.lengths - 7))


def fit_ngram_model(
    docs: DataFrame, order: int = 5, leave_one_out: bool = False
) -> NgramModel:
    """Fit an n-gram model for each ``lang``. Duplicate rows are counted each time.

    The model overfits its training texts, especially noisy ones. To score those texts, set
    ``leave_one_out``, which estimates each highest-order n-gram with one occurrence removed.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _count_ngrams(batches, order)

    texts = docs.select(language_key(), sanitized_text())
    partial = map_batches(texts, count_ngrams, "language long, gram long, count long")
    levels = [
        materialize(
            partial.groupBy("language", "gram").agg(F.sum("count").alias("count"))
        )
    ]
    for length in range(order - 1, 0, -1):
        levels.append(_continuation_counts(levels[-1], length))
    counts = materialize(reduce(DataFrame.union, levels[1:], levels[0].limit(0))).union(
        levels[0]
    )
    discounted = materialize(_discount(counts))
    contexts = discounted.groupBy(
        "language", F.shiftright("gram", 8).alias("gram")
    ).agg(F.log(F.max("backoff")).alias("log_backoff"))
    return NgramModel(
        order, materialize(_interpolate(discounted, order, leave_one_out)), contexts
    )


def look_up(model: NgramModel, queries: DataFrame) -> DataFrame:
    """Return ``log_prob`` for each distinct ``language`` and full-order ``gram``, seen or not."""
    suffixes = F.array(*(_gram_suffix(length) for length in range(1, model.order + 1)))
    backoff_steps = (
        queries.distinct()
        .withColumn("ending", F.explode(suffixes))
        .withColumn("context", F.shiftright("ending", 8))
    )
    observed = model.grams.selectExpr("language", "gram AS ending", "log_prob")
    contexts = model.contexts.withColumnRenamed("gram", "context")
    backoff_steps = join_dimension(
        backoff_steps, observed, ["language", "ending"], "left"
    )
    backoff_steps = join_dimension(
        backoff_steps, contexts, ["language", "context"], "left"
    )
    log_prob = F.aggregate(
        F.sort_array(F.collect_list(F.struct("ending", "log_prob", "log_backoff"))),
        F.lit(-math.log(SYMBOLS)),
        lambda acc, step: F.coalesce(
            step["log_prob"], acc + F.zeroifnull(step["log_backoff"])
        ),
    )
    return backoff_steps.groupBy("language", "gram").agg(log_prob.alias("log_prob"))


def filter_by_gram_length(df: DataFrame, length: int) -> DataFrame:
    """Return the rows whose ``gram`` is ``length`` bytes long."""
    return df.where(F.col("gram").between(256**length, 2 * 256**length - 1))


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    """Yield partial n-gram counts per language, flushing when the buffer exceeds its limit."""
    counts_by_language: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[Columns]:
        while counts_by_language:
            language, (grams, counts) = counts_by_language.popitem()
            yield np.full(len(grams), language), grams, counts

    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for rows in iter_slices(texts, _COUNT_BATCH_BYTES):
                buffered = counts_by_language.get(language, np.empty((2, 0), np.int64))
                counts_by_language[language] = _merge_counts(
                    *buffered, ngrams(texts[rows], order).values
                )
        if (
            sum(len(grams) for grams, _ in counts_by_language.values())
            > _MAX_BUFFERED_NGRAMS
        ):
            yield from flush()
    yield from flush()


def _merge_counts(
    grams: np.ndarray, counts: np.ndarray, new_grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    new_grams = np.sort(new_grams)
    runs = run_bounds(new_grams)
    grams = np.append(grams, new_grams[runs[:-1]])
    counts = np.append(counts, np.diff(runs))
    sort_order = np.argsort(grams, kind="stable")
    run_starts = run_bounds(grams[sort_order])[:-1]
    return grams[sort_order[run_starts]], np.add.reduceat(
        counts[sort_order], run_starts
    )


def _gram_suffix(length: int) -> Column:
    return F.col("gram") % 256**length + 256**length


def _has_start_marker(length: int) -> Column:
    """Return whether the n-gram's suffix of ``length`` bytes begins with the start marker."""
    return F.shiftright(_gram_suffix(length) * 256, 8 * length) % 256 == START


def _continuation_counts(higher_order: DataFrame, length: int) -> DataFrame:
    """Count the distinct bytes preceding each n-gram, using raw counts at the start of a text."""
    weight = F.when(_has_start_marker(length), F.col("count")).otherwise(1)
    suffixes = higher_order.select(
        "language", _gram_suffix(length).alias("gram"), weight.alias("count")
    )
    return suffixes.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _discount(counts: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (``own``) and its context's ``backoff`` weight.

    The ``*_without`` columns hold the leave-one-out variants.
    """
    counts = counts.withColumn("length", F.floor((F.log2("gram") + 0.5) / 8))
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = [F.lit(0.0)]
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = k - (k + 1) * ratio * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    discounts_by_length = counts.groupBy("language", "length").agg(
        F.array(*discounts).alias("discounts")
    )

    # A context has at most 255 continuations, so the window partitions are small.
    context_window = Window.partitionBy("language", F.shiftright("gram", 8))
    discounted = join_dimension(
        counts, discounts_by_length, ["language", "length"]
    ).selectExpr(
        *("language", "gram", "count"),
        "discounts[int(least(count, 3))] AS discount",
        "discounts[int(least(count - 1, 3))] AS discount_without",
    )
    with_totals = discounted.withColumns(
        {
            "total": F.sum("count").over(context_window),
            "spared": F.sum("discount").over(context_window),
        }
    )
    return with_totals.selectExpr(
        *("language", "gram", "count"),
        "float((count - discount) / total) AS own",
        "float(spared / total) AS backoff",
        "float(if(total > 1, (count - 1 - discount_without) / (total - 1), 0)) AS own_without",
        "float(if(total > 1, (spared - discount + discount_without) / (total - 1), 1))"
        " AS backoff_without",
    )


def _interpolate(discounted: DataFrame, order: int, leave_one_out: bool) -> DataFrame:
    levels, lower_order = [], None
    for length in range(1, order + 1):
        grams = filter_by_gram_length(discounted, length).withColumn(
            "ending", _gram_suffix(length - 1)
        )
        if lower_order is None:
            grams = grams.withColumns(
                dict.fromkeys(["lower", "lower_without"], F.lit(1 / SYMBOLS))
            )
        else:
            grams = grams.join(lower_order, ["language", "ending"])
        # Leave-one-out (LOO) reduces the suffix's count only if the n-gram is a singleton or the
        # suffix uses raw counts.
        affects_suffix = (F.col("count") == 1) | _has_start_marker(length - 1)
        lower_loo_prob = F.when(affects_suffix, F.col("lower_without")).otherwise(
            F.col("lower")
        )
        prob = F.expr("own + backoff * lower")
        loo_prob = F.col("own_without") + F.col("backoff_without") * lower_loo_prob
        lower_order = grams.select("language", "gram", prob, loo_prob)
        lower_order = lower_order.toDF("language", "ending", "lower", "lower_without")
        log_prob = F.log(loo_prob if leave_one_out and length == order else prob).cast(
            "float"
        )
        levels.append(
            grams.select("language", "gram", "count", log_prob.alias("log_prob"))
        )
    return reduce(DataFrame.union, levels)
