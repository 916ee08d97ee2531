"""Feed definitions that configure the shared ingestion job for each event source."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake import tables
from listenlake.operators.joins import join_dimension
from listenlake.sources import exports, plays, scrobbles
from listenlake.storage.warehouse import Warehouse
from listenlake.tables import Table

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _store_no_state(warehouse: Warehouse, inspected: DataFrame) -> None:
    """No-op for sources that need no state between loads."""


@dataclass(frozen=True)
class Feed:
    """Configuration for loading one type of landed document into a raw table.

    Attributes:
        name: The feed name under which loaded documents are recorded.
        source: The source name used in the run log, the cursors and the archive.
        landed: The landing table that holds the documents.
        target: The raw table to load into.
        input_id: The column that identifies a poll, fetch or upload; each is logged as one run.
        inspect: Adds ``reject_reason`` and ``items`` to documents.
        events: Extracts event rows with the target's key columns from inspected documents.
        arrival_order: Sort columns for deduplication; the first event per key is stored.
        choose: Filters the landed documents to those that belong to this feed.
        finish: Adds the remaining target columns, only for the events that will be inserted.
        progress: Returns the ``listener_id`` and ``event_at`` that cursors may advance to once the
            inspected documents are stored. It performs no writes.
        completeness: Flags which runs are ``complete``; if set, this determines run success.
            Otherwise a run fails if it has any invalid document or contains no listening history.
        remember: Persists the state that later ``progress`` calls need about stored documents.
    """

    name: str
    source: str
    landed: Table
    target: Table
    input_id: str
    inspect: Transform
    events: Transform
    arrival_order: tuple[str, ...]
    choose: Transform = _identity
    finish: Transform = _identity
    progress: Callable[[Warehouse, DataFrame], DataFrame] | None = None
    completeness: Callable[[Warehouse, DataFrame], DataFrame] | None = None
    remember: Callable[[Warehouse, DataFrame], None] = _store_no_state


def _play_progress(warehouse: Warehouse, inspected: DataFrame) -> DataFrame:
    """Return the latest play time of each valid page, even if all its plays are already stored."""
    return inspected.select(
        "listener_id", F.array_max("items.played_at").alias("event_at")
    )


def _scrobble_batches(warehouse: Warehouse, inspected: DataFrame) -> DataFrame:
    """Return batch completeness for the pages. Stored receipts let a batch span several loads."""
    receipts = scrobbles.page_receipts(inspected)
    batch_keys = receipts.select(*scrobbles.BATCH_KEY).distinct()
    stored_receipts = join_dimension(
        warehouse.read(tables.PAGE_RECEIPTS),
        batch_keys,
        scrobbles.BATCH_KEY,
        "left_semi",
    )
    return scrobbles.batch_completeness(stored_receipts.unionByName(receipts))


def _scrobble_progress(warehouse: Warehouse, inspected: DataFrame) -> DataFrame:
    """Return the latest scrobble time of each complete batch."""
    complete_batches = _scrobble_batches(warehouse, inspected).where("complete")
    return complete_batches.select("listener_id", F.col("newest_at").alias("event_at"))


def _store_receipts(warehouse: Warehouse, inspected: DataFrame) -> None:
    warehouse.append_unseen(tables.PAGE_RECEIPTS, scrobbles.page_receipts(inspected))


PLAY_FEED = Feed(
    name="plays",
    source=tables.PLAY_SOURCE,
    landed=tables.PLAY_PAGES,
    target=tables.RAW_PLAYS,
    input_id="page_id",
    inspect=plays.inspect_pages,
    events=plays.page_items,
    arrival_order=plays.ARRIVAL_ORDER,
    finish=plays.as_raw_plays,
    progress=_play_progress,
)
SCROBBLE_FEED = Feed(
    name="scrobbles",
    source=tables.SCROBBLE_SOURCE,
    landed=tables.SCROBBLE_PAGES,
    target=tables.RAW_SCROBBLES,
    input_id="batch_id",
    inspect=scrobbles.inspect_pages,
    events=lambda inspected: scrobbles.as_raw_scrobbles(
        scrobbles.page_items(inspected)
    ),
    arrival_order=scrobbles.ARRIVAL_ORDER,
    progress=_scrobble_progress,
    completeness=_scrobble_batches,
    remember=_store_receipts,
)
EXPORT_FEED = Feed(
    name="exports",
    source=tables.EXPORT_SOURCE,
    landed=tables.EXPORT_FILES,
    target=tables.RAW_EXPORT,
    input_id="upload_id",
    inspect=exports.inspect_uploads,
    events=exports.as_raw_export,
    arrival_order=exports.ARRIVAL_ORDER,
)
EXPORT_FILE_FEED = replace(
    EXPORT_FEED,
    name="export_files",
    choose=exports.loose_files,
    inspect=exports.inspect_files,
)
EXPORT_ARCHIVE_FEED = replace(
    EXPORT_FEED,
    name="export_archives",
    choose=exports.archives,
    inspect=exports.inspect_archives,
)
