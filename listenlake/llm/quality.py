"""Quality filters based on word statistics and per-language perplexity bounds.

Noise has much higher perplexity than typical text in its language and boilerplate much lower, so a
document must fall between a lower and an upper bound. Perplexity is reported as log2 and measured
per word, because padding words with predictable symbols lowers the per-byte value.
The bounds are Tukey's fences, which unlike fixed percentiles reject nothing in a clean corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.arrays import GOLDEN_GAMMA, Ragged
from listenlake.llm.documents import sanitized_text
from listenlake.llm.kneser_ney import NgramModel, fit_ngram_model, language_key
from listenlake.llm.perplexity import score_perplexity
from listenlake.llm.tasks import Columns, make_text_udf
from listenlake.llm.words import Words, hash_windows, is_space
from listenlake.operators.joins import join_dimension

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return ``doc_id``, five counts, ``base_failed``, ``kept``, ``bits_per_word`` and bounds.

    Words are split on ASCII whitespace. The per-row counts are ``n_words``; ``word_chars``, code
    points in words; ``n_symbols``; ``n_dup_lines``, non-blank lines that duplicate an earlier line;
    and ``n_repeat_words``, words covered by trigrams that occur more than once in the text.

    ``base_failed`` flags documents that are too short (including empty ones) or too repetitive.
    The rest are kept if they fall within ``iqr_multiplier`` interquartile ranges of the quartiles
    of all such documents in their ``lang``, with null treated as its own language. Short texts have
    higher variance, so the bounds widen below the median length. A language with no such documents
    has null bounds. By default, the model is fitted on ``docs`` with leave-one-out n-gram counts.
    """
    with_counts = docs.select("doc_id", "lang", "text").withColumn(
        "counts", make_text_udf(_count, _COUNTS_SCHEMA)(sanitized_text())
    )
    scored = score_perplexity(
        with_counts, model or fit_ngram_model(docs, leave_one_out=True)
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    bits_per_word = F.expr(
        "-log_prob / ln(2) / greatest(counts.n_words, 1) AS bits_per_word"
    )
    metrics = scored.select(
        language_key(), "doc_id", "counts.*", bits_per_word
    ).withColumn("base_failed", (n_words < min_words) | is_repetitive)
    length_factor = F.sqrt(F.greatest(F.try_divide("usual_words", n_words), F.lit(1)))
    margin = (
        iqr_multiplier
        * F.greatest(F.col("high") - F.col("low"), F.lit(0.01))
        * length_factor
    )
    with_bounds = join_dimension(
        metrics, _quartiles(metrics), "language", "left"
    ).withColumns(
        {
            "lower_bound": F.exp(F.col("low") - margin),
            "upper_bound": F.exp(F.col("high") + margin),
        }
    )
    return with_bounds.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        "NOT base_failed AND bits_per_word BETWEEN lower_bound AND upper_bound AS kept",
        *("bits_per_word", "lower_bound", "upper_bound"),
    )


def _quartiles(metrics: DataFrame) -> DataFrame:
    """Compute per-language percentiles of log values, rounded to bound the aggregation state."""
    log_entropy = F.round(F.log("bits_per_word"), 3)
    log_length = F.round(F.log1p("n_words"), 2)
    eligible = metrics.where("NOT base_failed").groupBy("language")
    return eligible.agg(
        F.percentile(log_entropy, 0.25).alias("low"),
        F.percentile(log_entropy, 0.75).alias("high"),
        F.expm1(F.percentile(log_length, 0.5)).alias("usual_words"),
    )


def _count(column: pa.Array) -> Columns:
    texts = Ragged.from_binary(column)
    in_word = ~is_space(texts.values)
    words = Words.split(texts, in_word)
    is_char_start = (texts.values & 0xC0) != 0x80
    return (
        words.counts,
        Ragged(in_word & is_char_start, texts.bounds).sums(),
        texts.where(_IS_SYMBOL[texts.values]).lengths,
        [_count_duplicate_lines(text.tobytes()) for text in texts],
        _count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = hash_windows(words.hashes(), REPEAT_WINDOW)[starts.values]
    doc_salted_hashes = pa.array(
        window_hashes + starts.owners.view(np.uint64) * GOLDEN_GAMMA
    )
    ngram_ids = doc_salted_hashes.dictionary_encode().indices.to_numpy()
    repeated_starts = starts.values[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return Ragged(is_repeated, words.bounds).sums()
