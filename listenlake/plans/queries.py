"""Dry runs of the jobs against a directory containing both stored tables and landed documents.

Each runs the real job in a new scratch warehouse overlaid on the stored tables and returns the
job's output. The input directory is never modified.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake import tables
from listenlake.execution import run_concurrently
from listenlake.operators.cursors import compute_cursor_updates
from listenlake.operators.genres import genre_play_counts, tag_sets
from listenlake.operators.joins import upsert
from listenlake.operators.periods import DEFAULT_PERIOD, Period
from listenlake.operators.plays import flatten_plays, read_plays, with_reject_reason
from listenlake.plans import (
    archive,
    audit,
    dashboards,
    enrich,
    feeds,
    ingest,
    listens,
    mart,
    refresh,
    rollups,
)
from listenlake.reports import views
from listenlake.reports.sketches import rolling_uniques
from listenlake.sources.landing import read_landed
from listenlake.storage.scratch import cached, materialize, scratch_folder
from listenlake.storage.warehouse import Warehouse, read_table

# Dry runs use fixed run times so their output is deterministic.
RUN_TIME = datetime(2024, 5, 1, tzinfo=UTC)
EARLIER_RUN_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed play responses and return the inserted plays with their page IDs."""
    inserted = _dry_run_load(spark, data_dir, feeds.PLAY_FEED)
    return inserted.selectExpr(
        "listener_id", "played_at", "track_id", "track.name AS track_name", "page_id"
    )


def ingest_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed scrobble pages and return the inserted scrobbles."""
    return _dry_run_load(spark, data_dir, feeds.SCROBBLE_FEED)


def import_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the standalone export files and return the inserted records."""
    return _dry_run_load(spark, data_dir, feeds.EXPORT_FILE_FEED)


def import_export_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the zipped exports and return the inserted records with their member paths."""
    return _dry_run_load(spark, data_dir, feeds.EXPORT_ARCHIVE_FEED)


def advance_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor table as it would be after loading the landed plays and scrobbles."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    cursors = warehouse.read(tables.LOAD_CURSORS)

    def compute_updates(feed: feeds.Feed) -> DataFrame:
        with cached(
            ingest.inspect(feed, read_landed(spark, data_dir, feed.landed))
        ) as pages:
            progress = feed.progress(warehouse, pages)
            return materialize(
                compute_cursor_updates(cursors, progress, feed.source, RUN_TIME)
            )

    updates = compute_updates(feeds.PLAY_FEED).unionByName(
        compute_updates(feeds.SCROBBLE_FEED)
    )
    return upsert(cursors, updates, tables.LOAD_CURSORS.key)


def archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all landed pages and return the archive with each body's size and SHA-256 digest."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    archive.archive_responses(warehouse, data_dir)
    return warehouse.read(tables.RESPONSE_ARCHIVE).select(
        "source",
        "page_id",
        "listener_id",
        "fetched_at",
        "fetch_date",
        "page",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed pages, replay them into an empty warehouse and return its plays."""
    original = Warehouse.on_top_of(spark, data_dir)
    archive.archive_responses(original, data_dir)
    rebuilt = Warehouse(spark, scratch_folder(spark, "rebuilt"))
    ingest.replay_archive(rebuilt, original.folder, feeds.PLAY_FEED, run_time=RUN_TIME)
    return rebuilt.read(tables.RAW_PLAYS).select(
        "listener_id", "played_at", "track_id", "page_id"
    )


def invalid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed documents of any type that would be quarantined or fail a strict job."""
    return audit.invalid_documents(spark, data_dir)


def audit_play_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected load outcome for each landed play response."""
    return audit.audit_play_loads(Warehouse.on_top_of(spark, data_dir), data_dir)


def audit_export_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected import outcome for each standalone export file."""
    return audit.audit_export_imports(Warehouse.on_top_of(spark, data_dir), data_dir)


def audit_export_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected import outcome for each history file in each ZIP archive."""
    return audit.audit_export_archives(Warehouse.on_top_of(spark, data_dir), data_dir)


def log_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three sources and return the final logged status of each poll, fetch and upload."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    loaders = (ingest.ingest_plays, ingest.ingest_scrobbles, ingest.import_exports)
    run_concurrently(
        spark, *(partial(loader, warehouse, data_dir, RUN_TIME) for loader in loaders)
    )
    finished_runs = warehouse.read_appended(tables.RUN_EVENTS).where(
        "status != 'running'"
    )
    return finished_runs.select(
        "listener_id",
        "job_name",
        "input_id",
        "status",
        "reason",
        "error_code",
        "error_detail",
    )


def flatten_play_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new landed plays flattened to mart columns, or with a ``reject_reason`` if invalid."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    pages = read_landed(spark, data_dir, tables.PLAY_PAGES)
    with cached(ingest.inspect(feeds.PLAY_FEED, pages)) as inspected:
        new_plays = with_reject_reason(
            ingest.select_new_events(warehouse, feeds.PLAY_FEED, inspected)
        )
        validated = materialize(new_plays.withColumn("ingested_at", F.lit(RUN_TIME)))
    rejects = mart.rejected_plays(validated)
    warehouse.append_unseen(tables.REJECTED_PLAYS, rejects)
    accepted = flatten_plays(validated.where(F.col("reject_reason").isNull()))
    return rejects.drop("payload").unionByName(
        accepted.drop("artist_ids", "raw_ingested_at"), allowMissingColumns=True
    )


def refresh_mart(
    spark: SparkSession,
    data_dir: str,
    earlier_run_time: datetime = EARLIER_RUN_TIME,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the mart as of ``earlier_run_time``, refresh it incrementally and return it."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    mart.refresh_mart(warehouse, earlier_run_time, ingested_before=earlier_run_time)
    mart.refresh_mart(warehouse, run_time)
    return warehouse.read(tables.PLAYS).select(*tables.PLAYS.columns)


def pending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played artists that have not yet been looked up in the tag service."""
    raw_plays = read_table(spark, data_dir, tables.RAW_PLAYS)
    return enrich.pending_artists(
        raw_plays, read_table(spark, data_dir, tables.ARTISTS)
    )


def enrich_artists(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Enrich the pending artists and return the full artists table with each artist's tags."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    enrich.enrich_artists(warehouse, data_dir, run_time)
    return (
        warehouse.read(tables.ARTISTS)
        .join(tag_sets(warehouse.read(tables.ARTIST_GENRES)), "artist_id", "left")
        .withColumn("genres", F.coalesce("genres", F.array()))
    )


def refresh_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the tags of all looked-up artists and return each tag as added, removed or kept."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    before = warehouse.read(tables.ARTIST_GENRES)
    enrich.refresh_artist_genres(warehouse, data_dir)
    return enrich.tag_changes(before, warehouse.read(tables.ARTIST_GENRES))


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end refresh and return total and newly loaded play counts per genre."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    # Use the current time, since a fixed one could match an existing row's ingestion time.
    run_time = datetime.now(UTC)
    refresh.refresh(warehouse, data_dir, run_time)
    plays = warehouse.read(tables.PLAYS).withColumn(
        "is_new", F.col("raw_ingested_at") == run_time
    )
    counts = genre_play_counts(plays, warehouse.read(tables.ARTIST_GENRES), ["is_new"])
    return counts.groupBy("genre").agg(
        F.sum("play_count").alias("play_count"),
        F.sum(F.when(F.col("is_new"), F.col("play_count")).otherwise(0)).alias(
            "new_play_count"
        ),
    )


def refresh_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from all sources and return every listen with its changes from this load."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    listens.build_canonical_listens(warehouse)
    previous_listens = warehouse.read(tables.CANONICAL_LISTENS)
    refresh.refresh_all_sources(warehouse, data_dir, RUN_TIME)
    return listens.listen_changes(
        previous_listens, warehouse.read(tables.CANONICAL_LISTENS)
    )


def analytics_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five SQL views and query the leaderboards from them."""
    views.publish_views(Warehouse.on_top_of(spark, data_dir))
    return views.leaderboards(spark)


def listener_dashboards(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write every listener's dashboard and return one overview row per listener."""
    return dashboards.build_overview(_write_panels(spark, data_dir, None, period))


def default_period_dashboards(
    spark: SparkSession,
    data_dir: str,
    zone: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return each listener's dashboard metrics, defaulting to their time zone and full history."""
    return dashboards.flatten_panels(_write_panels(spark, data_dir, zone, period))


def staged_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the events from all three sources and return the staging table."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    listens.stage_listens(warehouse)
    return warehouse.read(tables.STAGED_LISTENS).select(*tables.STAGED_LISTENS.columns)


def canonical_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three sources and return the canonical listens table."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    listens.build_canonical_listens(warehouse)
    return warehouse.read(tables.CANONICAL_LISTENS)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run ledger from the run log and return it."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    rollups.write_run_ledger(warehouse)
    return warehouse.read(tables.RUN_LEDGER)


def approx_rolling_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summaries and use them to estimate rolling 28-day distinct counts."""
    warehouse = Warehouse.on_top_of(spark, data_dir)
    rollups.update_daily_summaries(warehouse)
    return rolling_uniques(warehouse.read(tables.DAILY_SUMMARIES))


def _write_panels(
    spark: SparkSession, data_dir: str, zone: str | None, period: Period | None
) -> dict[str, DataFrame]:
    return dashboards.write_dashboards(
        read_plays(spark, data_dir),
        read_table(spark, data_dir, tables.LISTENERS) if zone is None else zone,
        read_table(spark, data_dir, tables.ARTIST_GENRES),
        period,
        scratch_folder(spark, "dashboards"),
    )


def _dry_run_load(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    warehouse = Warehouse.on_top_of(spark, data_dir)
    ingest.load_landed(warehouse, data_dir, feed, run_time=RUN_TIME)
    inserted = warehouse.read_appended(feed.target).select(*feed.target.columns)
    return inserted.drop("payload", "ingested_at")
