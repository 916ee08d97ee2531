"""Partition a corpus's candidate duplicate passages into small, self-contained shards.

Comparing every document with every shard would be quadratic. Instead, each word window is keyed by
an *anchor*, the minimum hash of its shorter n-grams (a minimizer). Equal windows have equal
anchors, and about a dozen adjacent windows share one, so only a fraction of the hashes is shuffled.

A window whose anchor occurs once is unique. All others are routed to their anchor's shard, whose id
is derived from one text segment containing the anchor. All occurrences of a window are therefore
co-located in one shard, each exactly once, and a duplicated passage usually stays contiguous.

A hot anchor (one with too many occurrences) would skew its shard. Its windows get a second pass
with the whole window as the anchor, leaving only true duplicates, which are counted, not stored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_bounds
from listenlake.llm.bloom import bloom_join
from listenlake.llm.tasks import Columns, map_slices
from listenlake.llm.words import Words, hash_windows
from listenlake.storage.scratch import materialize

MAX_OCCURRENCES = 256

_HOT_ANCHOR = 0
_SEGMENT_WORDS = 512
_HOT_SEGMENT_WORDS = 64
_PASSAGE_WINDOWS = 4096


def shard_passages(
    texts: DataFrame, window_words: int, max_occurrences: int
) -> DataFrame:
    """Return passages with ``row_key``, word ``offset``, ``text``, ``n_words`` and ``shard``.

    Every occurrence of a repeated window is contained in exactly one passage.
    """
    full_texts = texts.withColumn("offset", F.lit(0))
    shard = F.when(F.count("*") > max_occurrences, _HOT_ANCHOR).otherwise(
        _anchor_segment_id(_SEGMENT_WORDS)
    )
    passages = _extract_repeated_anchor_passages(
        full_texts, window_words, (window_words + 2) // 3, shard
    )
    hot_passages = passages.where(F.col("shard") == _HOT_ANCHOR).select(
        *full_texts.columns
    )
    if hot_passages.isEmpty():
        return passages
    resharded = _extract_repeated_anchor_passages(
        hot_passages, window_words, window_words, _anchor_segment_id(_HOT_SEGMENT_WORDS)
    )
    return passages.where(F.col("shard") != _HOT_ANCHOR).union(resharded)


def _anchor_segment_id(segment_words: int) -> Column:
    """Return an odd-valued id for one of the segments that contain an anchor."""
    return F.expr(f"min(xxhash64(source, first div {segment_words})) | 1")


def _extract_repeated_anchor_passages(
    texts: DataFrame, window_words: int, anchor_words: int, shard: Column
) -> DataFrame:
    def find_anchors(batch: pa.RecordBatch) -> Columns:
        return _find_anchors(batch, window_words, anchor_words)

    def cut_passages(batch: pa.RecordBatch) -> Columns:
        return _extract_passages(batch, window_words)

    sources = texts.withColumn("source", F.xxhash64("row_key", "offset"))
    anchors = map_slices(
        sources.select("source", "text"),
        find_anchors,
        "source long, anchor long, first int, windows int",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("count"), shard.alias("shard")
    )
    repeated_anchors = materialize(anchor_counts.where("count > 1").drop("count"))
    window_runs = materialize(
        bloom_join(anchors, repeated_anchors, "anchor")
        .groupBy("source")
        .agg(F.expr("sort_array(collect_set(struct(first, windows, shard))) AS marks"))
    )
    schema = f"{texts.select('row_key', 'offset', 'text').schema.toDDL()}, n_words int, shard long"
    return materialize(
        map_slices(bloom_join(sources, window_runs, "source"), cut_passages, schema)
    )


def _find_anchors(
    batch: pa.RecordBatch, window_words: int, anchor_words: int
) -> Columns:
    """Return one row per run of consecutive windows that share the same anchor position."""
    words = Words.split(Ragged.from_binary(batch["text"]))
    hashes = hash_windows(words.hashes(), anchor_words)
    window_starts = words.window_starts(window_words).values
    anchor_positions = _sliding_argmin(hashes, window_words - anchor_words + 1)[
        window_starts
    ]
    runs = run_bounds(anchor_positions)
    starts = window_starts[runs[:-1]]
    anchors = hashes[anchor_positions[runs[:-1]]].view(np.int64)
    row_idx = np.searchsorted(words.bounds, starts, "right") - 1
    return (
        batch["source"].take(row_idx),
        anchors,
        starts - words.bounds[row_idx],
        np.diff(runs),
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of the ``width`` hashes starting at each position; the first on ties."""
    packed_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        packed_min[:-step] = np.minimum(packed_min[:-step], packed_min[step:])
        covered += step
    return (packed_min & 0xFFFFFFFF).view(np.int64)


def _extract_passages(batch: pa.RecordBatch, window_words: int) -> Columns:
    """Merge each text's adjacent window runs that share a shard, and extract them as passages."""
    words = Words.split(Ragged.from_binary(batch["text"]))
    row_idx = np.repeat(np.arange(len(batch)), batch["marks"].value_lengths())
    starts, n_windows, shards = (
        field.to_numpy() for field in batch["marks"].flatten().flatten()
    )
    ends = starts + n_windows + (window_words - 1)
    # Texts whose source hashes collide get each other's marks, which is harmless if in bounds.
    valid = ends <= words.counts[row_idx]
    row_idx = row_idx[valid]
    starts = starts[valid]
    ends = ends[valid]
    shards = shards[valid]

    boundary = np.ones(len(row_idx) + 1, bool)
    is_adjacent = starts[1:] == ends[:-1] - (window_words - 1)
    boundary[1:-1] = (
        (row_idx[1:] != row_idx[:-1]) | (shards[1:] != shards[:-1]) | ~is_adjacent
    )
    offset_in_run = starts - starts[boundary[:-1]][np.cumsum(boundary[:-1]) - 1]
    boundary[run_bounds(offset_in_run // _PASSAGE_WINDOWS)] = True

    row_idx = row_idx[boundary[:-1]]
    starts = starts[boundary[:-1]]
    shards = shards[boundary[:-1]]
    ends = ends[boundary[1:]]
    byte_starts = words.starts[words.bounds[row_idx] + starts]
    sizes = words.ends[words.bounds[row_idx] + ends - 1] - byte_starts
    texts = Ragged(
        words.data[concat_ranges(byte_starts, sizes)], lengths_to_offsets(sizes)
    )
    offsets = batch["offset"].to_numpy()[row_idx] + starts
    return (
        batch["row_key"].take(row_idx),
        offsets,
        texts.to_binary(),
        ends - starts,
        shards,
    )
