"""Load landed documents into the raw tables.

There are no transactions, so consistency depends on write order: events are stored before cursors
advance, and a run succeeds only after both. Every write is idempotent, so an interrupted load can
be recovered by rerunning it. Documents are marked as loaded in the final step, and later scans of
the landing directory skip them.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.execution import run_concurrently
from listenlake.operators.cursors import compute_cursor_updates
from listenlake.operators.joins import upsert
from listenlake.plans import feeds
from listenlake.plans.archive import ARCHIVED_SOURCES, archive_pages, archived_pages
from listenlake.plans.feeds import Feed
from listenlake.plans.quarantine import quarantine, rejected_documents, require_valid
from listenlake.plans.run_log import REQUEST_KEY, RunLog
from listenlake.sources.landing import read_export_upload, read_landed
from listenlake.storage.scratch import cached, materialize, workspace
from listenlake.storage.warehouse import Warehouse
from listenlake.tables import LOAD_CURSORS, LOADED_DOCUMENTS


@dataclass(frozen=True)
class LoadReport:
    """Summary counts for one load. A run is a poll, a paginated fetch or an upload."""

    runs: int
    failed_runs: int
    rejected_documents: int
    extracted: int
    inserted: int


def ingest_plays(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime | None = None,
    *,
    strict: bool = False,
) -> LoadReport:
    """Load recently-played responses from a landing directory."""
    return load_landed(warehouse, landing, feeds.PLAY_FEED, run_time, strict=strict)


def ingest_scrobbles(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime | None = None,
    *,
    strict: bool = False,
) -> LoadReport:
    """Load scrobble pages from a landing directory."""
    return load_landed(warehouse, landing, feeds.SCROBBLE_FEED, run_time, strict=strict)


def import_exports(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime | None = None,
    *,
    strict: bool = False,
) -> LoadReport:
    """Load export files and archives from a landing directory."""
    return load_landed(warehouse, landing, feeds.EXPORT_FEED, run_time, strict=strict)


def import_export(
    warehouse: Warehouse,
    path: str,
    listener_id: int,
    run_time: datetime | None = None,
    *,
    strict: bool = False,
) -> LoadReport:
    """Load one listener's export: a JSON file, a ZIP archive, or a directory of either."""
    run_time = run_time or datetime.now(UTC)
    uploads = read_export_upload(warehouse.spark, path, listener_id, run_time)
    if not uploads.inputFiles():
        raise FileNotFoundError(f"No files under {path}")
    return load(warehouse, feeds.EXPORT_FEED, uploads, run_time, strict=strict)


def replay_archive(
    warehouse: Warehouse,
    archived_in: str,
    feed: Feed,
    first: date = date.min,
    last: date = date.max,
    run_time: datetime | None = None,
) -> LoadReport:
    """Reload pages from a warehouse's archive to rebuild a table or apply corrected logic."""
    pages = archived_pages(
        Warehouse(warehouse.spark, archived_in), feed.source, first, last
    )
    return load(warehouse, feed, pages, run_time)


def load_landed(
    warehouse: Warehouse,
    landing: str,
    feed: Feed,
    run_time: datetime | None = None,
    *,
    strict: bool = False,
) -> LoadReport:
    """Load a feed's documents from a landing directory, skipping those marked as loaded."""
    documents = read_landed(warehouse.spark, landing, feed.landed)
    loaded_table = LOADED_DOCUMENTS.of(feed.name)
    key = list(feed.landed.key)
    if not warehouse.holds(loaded_table):
        return load(warehouse, feed, documents, run_time, strict=strict)
    loaded_keys = warehouse.read(loaded_table).select("document_id").toDF(*key)
    with workspace(warehouse.spark) as work_dir:
        new_keys = (
            feed.choose(documents).select(*key).join(loaded_keys, key, "left_anti")
        )
        new_keys = materialize(new_keys, f"{work_dir}/pending")
        if new_keys.isEmpty():
            return LoadReport(0, 0, 0, 0, 0)
        new_docs = materialize(
            documents.join(new_keys, key, "left_semi"), f"{work_dir}/documents"
        )
        return load(warehouse, feed, new_docs, run_time, strict=strict)


def load(
    warehouse: Warehouse,
    feed: Feed,
    documents: DataFrame,
    run_time: datetime | None = None,
    *,
    strict: bool = False,
) -> LoadReport:
    """Archive and validate documents, store their new events, advance cursors and log the runs.

    Args:
        run_time: Timestamp for new rows and updated cursors. Defaults to the current time.
        strict: Fail before any write if a document is invalid, instead of quarantining it.
    """
    run_time = run_time or datetime.now(UTC)
    spark = warehouse.spark
    requests = feed.choose(documents).withColumn("input_id", F.col(feed.input_id))
    run_log = RunLog(warehouse, feed.source, requests)
    with cached(inspect(feed, documents)) as inspected, workspace(spark) as work_dir:
        if strict:
            require_valid(
                rejected_documents(inspected, feed.landed), "document_id", "member"
            )
        with run_log.recording_failure():
            # count() populates the cache so the steps below do not each parse the bodies.
            run_concurrently(spark, run_log.start, inspected.count)
            outcomes, cursors, *_ = run_concurrently(
                spark,
                lambda: _store_events(warehouse, feed, inspected, run_time, work_dir),
                lambda: _next_cursors(warehouse, feed, inspected, run_time, work_dir),
                lambda: _archive(warehouse, feed, inspected),
                lambda: quarantine(warehouse, inspected, feed.landed),
            )
            run_concurrently(
                spark,
                lambda: _write_cursors(warehouse, feed, cursors),
                lambda: feed.remember(warehouse, inspected),
            )
        report, *_ = run_concurrently(
            spark,
            lambda: _build_load_report(outcomes),
            lambda: run_log.finish(outcomes),
            lambda: _mark_as_loaded(warehouse, feed, inspected),
        )
    return report


def inspect(feed: Feed, documents: DataFrame) -> DataFrame:
    """Deduplicate the feed's documents and add ``reject_reason`` and ``items``."""
    return feed.inspect(feed.choose(documents).dropDuplicates(list(feed.landed.key)))


def select_new_events(
    warehouse: Warehouse, feed: Feed, inspected: DataFrame
) -> DataFrame:
    """Return the earliest-arriving event for each key that is not yet in the target table."""
    events = feed.events(inspected)
    return feed.finish(
        warehouse.unseen(feed.target, events, feed.arrival_order, origin=inspected)
    )


def _store_events(
    warehouse: Warehouse,
    feed: Feed,
    inspected: DataFrame,
    run_time: datetime,
    work_dir: str,
) -> DataFrame:
    """Append the new events and return the outcome of each request."""
    events = select_new_events(warehouse, feed, inspected).withColumn(
        "ingested_at", F.lit(run_time)
    )
    events = events.select(*feed.target.columns, F.col(feed.input_id).alias("input_id"))
    # Materialize first: recomputing after the append would exclude these events as already stored.
    events = materialize(events, f"{work_dir}/events")
    outcomes, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            _request_outcomes(warehouse, feed, inspected, events),
            f"{work_dir}/outcomes",
        ),
        lambda: warehouse.append(feed.target, events),
    )
    return outcomes


def _archive(warehouse: Warehouse, feed: Feed, inspected: DataFrame) -> None:
    if feed.source in ARCHIVED_SOURCES:
        archive_pages(warehouse, feed.source, inspected)


def _next_cursors(
    warehouse: Warehouse,
    feed: Feed,
    inspected: DataFrame,
    run_time: datetime,
    work_dir: str,
) -> DataFrame | None:
    """Return the cursors to write once the documents are stored, or None if none would advance."""
    if feed.progress is None:
        return None
    cursors = warehouse.read(LOAD_CURSORS.of(feed.source))
    updates = compute_cursor_updates(
        cursors, feed.progress(warehouse, inspected), feed.source, run_time
    )
    updates = materialize(updates, f"{work_dir}/advances")
    return None if updates.isEmpty() else upsert(cursors, updates, LOAD_CURSORS.key)


def _write_cursors(warehouse: Warehouse, feed: Feed, cursors: DataFrame | None) -> None:
    if cursors is not None:
        warehouse.replace(LOAD_CURSORS.of(feed.source), cursors)


def _mark_as_loaded(warehouse: Warehouse, feed: Feed, inspected: DataFrame) -> None:
    markers = inspected.select(F.lit(feed.name), *feed.landed.key).toDF(
        *LOADED_DOCUMENTS.columns
    )
    warehouse.append(LOADED_DOCUMENTS.of(feed.name), markers)


def _request_outcomes(
    warehouse: Warehouse, feed: Feed, inspected: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return per-request counts and, on failure, the ``reason`` of the first rejected document."""
    sort_columns = [
        name for name in (*feed.landed.key, "member") if name in inspected.columns
    ]
    error_struct = F.struct(
        *sort_columns, "reject_reason", "error_code", "error_detail"
    )
    requests = inspected.groupBy(
        "listener_id", F.col(feed.input_id).alias("input_id")
    ).agg(
        F.sum(F.array_size("items")).alias("extracted"),
        F.count("reject_reason").alias("rejected_documents"),
        F.min(F.when(F.col("reject_reason").isNotNull(), error_struct)).alias("cause"),
    )
    is_failed = F.expr("cause IS NOT NULL OR extracted IS NULL")
    default_reason = "no_history"
    if feed.completeness:
        runs = feed.completeness(warehouse, inspected).withColumnRenamed(
            feed.input_id, "input_id"
        )
        requests = requests.join(runs.select(*REQUEST_KEY, "complete"), REQUEST_KEY)
        is_failed = ~F.col("complete")
        default_reason = "incomplete"
    requests = requests.withColumns(
        {
            "reason": F.when(
                is_failed, F.coalesce("cause.reject_reason", F.lit(default_reason))
            ),
            "error_code": F.when(is_failed, F.col("cause.error_code")),
            "error_detail": F.when(is_failed, F.col("cause.error_detail")),
        }
    )
    insert_counts = new_events.groupBy(*REQUEST_KEY).agg(F.count("*").alias("inserted"))
    return requests.join(insert_counts, REQUEST_KEY, "left").fillna(
        0, ["extracted", "inserted"]
    )


def _build_load_report(outcomes: DataFrame) -> LoadReport:
    totals = outcomes.agg(
        F.count("*"),
        F.count("reason"),
        F.zeroifnull(F.sum("rejected_documents")),
        F.zeroifnull(F.sum("extracted")),
        F.zeroifnull(F.sum("inserted")),
    )
    return LoadReport(*totals.first())
