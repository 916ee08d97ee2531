"""Substring deduplication using suffix automata built from reference shards.

The corpus is matched against itself. Each shard is compiled into a suffix automaton, the passages
assigned to the shard are streamed through it, and their matching statistics give the maximal
repeated spans. Hashes are only used to route passages; removal is based on exact word matches.

Automata for the shards with the most passages are broadcast, up to a fixed budget, and their
passages are matched map-side. Automata grow with the corpus, so those over the budget stay in the
task that compiles them, and each distinct passage is shuffled to that task once.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.llm.arrays import Ragged, interval_mask
from listenlake.llm.bloom import bloom_left_join
from listenlake.llm.documents import row_key, sanitized_text
from listenlake.llm.reference_shards import MAX_OCCURRENCES, shard_passages
from listenlake.llm.suffix_automaton import SuffixAutomaton
from listenlake.llm.tasks import (
    SLICE_ROWS,
    Columns,
    iter_groups,
    map_batches,
    make_text_udf,
)
from listenlake.llm.words import Words
from listenlake.operators.joins import join_dimension
from listenlake.storage.scratch import materialize

_SPANS_SCHEMA = "spans array<struct<start int, end int>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    broadcast_words: int = 2**17,
    max_occurrences: int = MAX_OCCURRENCES,
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``spans`` per row.

    A word is removed if it is part of a sequence of ``min_words`` words that also starts elsewhere
    in the input, including the same document. All occurrences are removed, and a duplicate row
    counts as another occurrence. Words are split on ASCII whitespace and compared verbatim.
    ``spans`` are half-open ranges of word indices; the surrounding whitespace is preserved.

    ``broadcast_words`` limits the reference words in broadcast automata, and ``max_occurrences``
    limits the shard size. Neither affects the result.
    """
    if min_words < 1:
        raise ValueError("A span needs at least one word")
    texts = docs.select(row_key(), sanitized_text())
    passages = shard_passages(texts, min_words, max_occurrences)
    top_shards = F.broadcast(
        materialize(_select_broadcast_shards(passages, broadcast_words, min_words))
    )
    matched = _match_by_broadcast(
        passages.join(top_shards, "shard", "left_semi"), min_words
    ).union(_match_by_shard(passages.join(top_shards, "shard", "left_anti"), min_words))
    spans = materialize(
        matched.select("row_key", "offset", F.inline("spans"))
        .groupBy("row_key")
        .agg(
            F.expr(
                "collect_set(struct(start + offset AS start, end + offset AS end)) AS spans"
            )
        )
    )
    remove_udf = make_text_udf(
        _cut_spans, f"text string, n_words long, n_removed long, {_SPANS_SCHEMA}"
    )
    results = bloom_left_join(texts, spans, "row_key").withColumn(
        "cut", remove_udf("text", "spans")
    )
    return results.select("row_key.doc_id", "cut.*")


def _select_broadcast_shards(
    passages: DataFrame, budget: int, min_words: int
) -> DataFrame:
    """Select the top shards by passage count, up to ``budget`` total words of distinct passages."""
    distinct_passages = passages.groupBy("shard", F.xxhash64("text"), "n_words").count()
    shards = distinct_passages.groupBy("shard").agg(
        F.sum("count").alias("readers"), F.sum("n_words").alias("n_words")
    )
    order = (F.desc("readers"), "shard")
    ranked = (
        shards.where(F.col("n_words") <= budget)
        .orderBy(*order)
        .limit(budget // min_words)
    )
    running_total = F.sum("n_words").over(Window.orderBy(*order))
    return (
        ranked.withColumn("spent", running_total)
        .where(F.col("spent") <= budget)
        .select("shard")
    )


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Match passages against broadcast automata. The caller must bound the size collected."""
    passages_by_shard = defaultdict(list)
    for shard, text, count in passages.groupBy("shard", "text").count().collect():
        passages_by_shard[shard].append((_split_words(text), count))
    automata = passages.sparkSession.sparkContext.broadcast(
        {
            shard: tuple(SuffixAutomaton.compile(group))
            for shard, group in passages_by_shard.items()
        }
    )

    def match_passages(texts: pa.Array, shards: pa.Array) -> Columns:
        spans = [
            SuffixAutomaton(*automata.value[shard]).repeated_spans(
                _split_words(text), min_words
            )
            for text, shard in zip(texts.to_pylist(), shards.to_pylist(), strict=True)
        ]
        return [spans]

    spans = make_text_udf(match_passages, _SPANS_SCHEMA)("text", "shard")["spans"]
    return passages.select("row_key", "offset", spans.alias("spans"))


def _match_by_shard(passages: DataFrame, min_words: int) -> DataFrame:
    """Match distinct passages one shard at a time, then join the spans back to all duplicates."""

    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list]]:
        for shard in iter_groups(batches, "shard"):
            tokenized = list(map(_split_words, shard["text"].to_pylist()))
            automaton = SuffixAutomaton.compile(
                zip(tokenized, shard["count"].to_pylist(), strict=True)
            )
            for digest, words in zip(
                shard["digest"].to_pylist(), tokenized, strict=True
            ):
                yield digest, automaton.repeated_spans(words, min_words)

    def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            list(zip(*rows, strict=True))
            for rows in batched(iter_matches(batches), SLICE_ROWS)
        )

    digest = F.unhex(F.sha2(F.concat_ws(" ", "shard", "text"), 256)).alias("digest")
    distinct_passages = passages.groupBy("shard", "text").count().repartition("shard")
    sorted_passages = distinct_passages.sortWithinPartitions("shard").select(
        "*", digest
    )
    matches = map_batches(
        sorted_passages, match_shards, f"digest binary, {_SPANS_SCHEMA}"
    )
    occurrences = passages.select("row_key", "offset", digest)
    return join_dimension(occurrences, matches, "digest").drop("digest")


def _split_words(text: str) -> list[bytes]:
    return text.encode().split()


def _cut_spans(column: pa.Array, spans: pa.Array) -> Columns:
    texts = Ragged.from_binary(column)
    words = Words.split(texts)
    doc_starts = np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0))
    starts, ends = (
        doc_starts + field.to_numpy() for field in spans.flatten().flatten()
    )
    is_removed = Ragged(interval_mask(len(words.starts), starts, ends), words.bounds)

    starts, ends = is_removed.runs()
    span_bounds = np.searchsorted(starts, words.bounds)
    offsets = np.repeat(words.bounds[:-1], np.diff(span_bounds))
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )

    byte_bounds = np.column_stack([words.starts[starts], words.ends[ends - 1]]).ravel()
    segment_lengths = np.diff(byte_bounds, prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return (
        texts.where(keep_mask).to_binary(),
        words.counts,
        is_removed.sums(),
        pa.LargeListArray.from_arrays(span_bounds, merged_spans),
    )
