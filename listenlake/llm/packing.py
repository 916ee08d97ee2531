"""Hierarchical packing of documents into training sequences of several context sizes.

1. *Route.* Assign each document to the shortest tier that fits it. A document longer than every
   tier first fills whole windows of the longest tier, and its remainder is routed.
2. *Pack.* Starting with the longest tier, pack each window with that tier's pieces, longest first.
3. *Fill.* Fill the remaining space with the best-fitting pieces from shorter tiers. Only if nothing
   fits, split the shortest piece so that the window is exactly full.
4. *Balance.* Sort each tier's sequences by attention cost and group them into training steps, so
   all ranks in a step get the same number of tokens and nearly equal work.

Each task packs bounded pools of its own documents, so no text is shuffled. The only sequences
shuffled are the few that do not complete a step within their pool. Only the last sequence of a
pool can be underfilled; it is padded to the longest tier.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.llm.arrays import Ragged, lengths_to_offsets
from listenlake.llm.chunk_cache import TOKEN_ID
from listenlake.llm.documents import sanitized_text, with_offsets
from listenlake.llm.tasks import Columns, map_batches
from listenlake.llm.tokens import broadcast_encoder, token_pools
from listenlake.storage.scratch import materialize

TIERS = (256, 512, 1024, 2048)

_WINDOWS_PER_BATCH = 128
_SEQUENCE_SCHEMA = """
    context_size int, attention_cost long, place long, peers long,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>,
    ids binary
"""


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    pool_tokens: int = 2**22,
) -> DataFrame:
    """Pack documents into sequences with ``sequence_id``, ``context_size``, ``pieces`` and ``ids``.

    ``ids`` is binary: unpadded little-endian uint32 token ids. Each document ends with ``end_id``,
    the only token of an empty document, and each token belongs to exactly one piece. Sequence ids
    are unique but not consecutive. The result is materialized to keep them stable.

    ``attention_cost`` is the sum of the squared piece lengths, since attention stays within a
    piece. ``place`` is the sequence's zero-based position by descending cost within its pool and
    tier, and ``peers`` is the number of sequences in that group.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("Tiers must be positive context sizes")
    shared_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for doc_ids, token_ids in token_pools(
            batches, shared_encoder.get(), end_id, pool_tokens
        ):
            ordered_windows = _order_windows(
                plan_windows(token_ids.lengths.tolist(), tiers)
            )
            for rows in batched(ordered_windows, _WINDOWS_PER_BATCH):
                *metadata_columns, windows = zip(*rows, strict=True)
                yield *metadata_columns, *_content_columns(windows, doc_ids, token_ids)

    packed = map_batches(
        docs.select("doc_id", sanitized_text()), pack_pools, _SEQUENCE_SCHEMA
    )
    return materialize(
        packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
    )


def balance_steps(
    sequences: DataFrame, ranks: int = 8, tokens_per_rank: int = 4 * max(TIERS)
) -> DataFrame:
    """Assign each sequence a ``step_id`` (the step's minimum ``sequence_id``) and a ``rank``.

    Steps are formed within each pool, and leftover sequences are regrouped across pools, so at most
    one step per context size is incomplete.
    """
    step_size = ranks * F.greatest(
        F.floor(tokens_per_rank / F.col("context_size")), F.lit(1)
    )
    step_offset = F.col("place") % step_size
    in_full_step = F.col("place") - step_offset + step_size <= F.col("peers")
    local = sequences.where(in_full_step).withColumn(
        "step_id", F.col("sequence_id") - step_offset
    )

    leftover = sequences.where(~in_full_step).drop("place")
    sort_keys = ["attention_cost", "sequence_id"]
    tier_keys = ["context_size"]
    indexed = with_offsets(
        leftover.select(*tier_keys, *sort_keys),
        sort_keys,
        {"place": F.lit(1)},
        by=tier_keys,
    )
    step_window = Window.partitionBy(*tier_keys, F.col("place") - step_offset)
    steps = indexed.withColumn("step_id", F.min("sequence_id").over(step_window))
    regrouped = leftover.join(
        steps.select("sequence_id", "place", "step_id"), "sequence_id"
    )

    # Assign ranks in zigzag order to balance attention cost within a step.
    cycle_offset = step_offset % (2 * ranks)
    rank = F.least(cycle_offset, 2 * ranks - 1 - cycle_offset).cast("int")
    return local.unionByName(regrouped).withColumn("rank", rank).drop("place", "peers")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its fields, its sequence's columns and its slice of ``ids``."""

    def with_ids(piece: Column) -> Column:
        byte_offset, num_bytes = (
            piece[name] * TOKEN_ID.itemsize for name in ("offset", "length")
        )
        return piece.withField("ids", F.substring("ids", byte_offset + 1, num_bytes))

    sequence_columns = sequences.drop("pieces", "ids").columns
    return sequences.select(
        *sequence_columns, F.inline(F.transform("pieces", with_ids))
    )


class Piece(NamedTuple):
    """A contiguous token span of one document. ``document`` is its index in the pool."""

    length: int
    document: int
    start: int


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths, yielding each window's context size and pieces."""
    pending = _PendingPieces(tiers)
    max_size = max(tiers)
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, max_size):
            pending.route(Piece(min(max_size, length - start), doc_index, start))

    while size := pending.longest_tier():
        pieces, remaining = [], size
        while remaining and pending.longest_tier():
            pieces.append(
                pending.take_best_fit(remaining) or pending.cut_shortest(remaining)
            )
            remaining -= pieces[-1].length
        yield (size - remaining if size - remaining in tiers else max_size), pieces


class _PendingPieces:
    """Pieces not yet assigned to a window, grouped by tier and sorted by length."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers: dict[int, list[Piece]] = {size: [] for size in sorted(tiers)}

    def route(self, piece: Piece) -> None:
        insort(
            next(
                pieces for size, pieces in self._tiers.items() if piece.length <= size
            ),
            piece,
        )

    def longest_tier(self) -> int | None:
        return next(
            (size for size, pieces in reversed(self._tiers.items()) if pieces), None
        )

    def take_best_fit(self, capacity: int) -> Piece | None:
        for pieces in reversed(self._tiers.values()):
            if num_fitting := bisect_right(
                pieces, capacity, key=lambda piece: piece.length
            ):
                return pieces.pop(num_fitting - 1)
        return None

    def cut_shortest(self, capacity: int) -> Piece:
        length, doc_index, start = next(
            pieces for pieces in self._tiers.values() if pieces
        ).pop(0)
        self.route(Piece(length - capacity, doc_index, start + capacity))
        return Piece(capacity, doc_index, start)


def _order_windows(windows: Iterator[tuple[int, list[Piece]]]) -> Iterator[tuple]:
    """Yield (size, cost, position, windows in tier, pieces), by descending size and then cost."""
    with_costs = [
        (size, sum(piece.length**2 for piece in pieces), pieces)
        for size, pieces in windows
    ]
    for _, tier in groupby(
        sorted(with_costs, reverse=True), key=lambda window: window[0]
    ):
        tier_windows = list(tier)
        for position, (size, cost, pieces) in enumerate(tier_windows):
            yield size, cost, position, len(tier_windows), pieces


def _content_columns(
    windows: Sequence[list[Piece]], doc_ids: pa.Array, token_ids: Ragged
) -> Columns:
    pieces = [piece for window in windows for piece in window]
    lengths, doc_indices, starts = np.array(pieces).T
    piece_bounds = lengths_to_offsets([len(window) for window in windows])
    token_bounds = lengths_to_offsets(lengths)
    offsets = token_bounds[:-1] - np.repeat(
        token_bounds[piece_bounds[:-1]], np.diff(piece_bounds)
    )
    piece_structs = pa.StructArray.from_arrays(
        [
            doc_ids.take(doc_indices),
            starts,
            lengths,
            token_ids.lengths[doc_indices],
            offsets,
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    packed = np.concatenate(
        [
            token_ids[doc_index][start : start + length]
            for length, doc_index, start in pieces
        ]
    )
    return (
        pa.LargeListArray.from_arrays(piece_bounds, piece_structs),
        Ragged(packed, token_bounds[piece_bounds]).to_binary(),
    )
