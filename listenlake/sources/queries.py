"""Predefined queries that parse and validate a landing directory without loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake import tables
from listenlake.operators.cursors import filter_since_cursor
from listenlake.sources import exports, lookups, plays, scrobbles
from listenlake.sources.landing import read_landed
from listenlake.storage.scratch import materialize
from listenlake.storage.warehouse import read_table
from listenlake.tables import Table

_ITEM_LINEAGE_COLUMNS = ["page_id", "position", "listener_id", "fetched_at"]


def read_play_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items from valid play responses, including duplicates and already loaded plays."""
    return plays.as_raw_plays(_read_play_items(spark, data_dir)).select(
        *_ITEM_LINEAGE_COLUMNS,
        "played_at",
        "track_id",
        F.col("track.name").alias("track_name")
    )


def read_scrobble_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items from valid scrobble pages. Now-playing items have a null timestamp."""
    return _read_scrobble_items(spark, data_dir).select(
        *_ITEM_LINEAGE_COLUMNS, "batch_id", "scrobbled_at"
    )


def normalize_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize usable items from valid scrobble pages and add event keys, keeping duplicates."""
    return scrobbles.as_raw_scrobbles(_read_scrobble_items(spark, data_dir)).select(
        *_ITEM_LINEAGE_COLUMNS,
        "event_key",
        "scrobbled_at",
        "artist_name",
        "track_name",
        "album_name"
    )


def normalize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize music records from valid standalone export files to one schema with event keys."""
    inspected = exports.inspect_files(
        _read_documents(spark, data_dir, tables.EXPORT_FILES)
    )
    return exports.as_raw_export(inspected).select(
        "file_id",
        "position",
        "listener_id",
        "uploaded_at",
        "file_path",
        "event_key",
        "ended_at",
        "track_uri",
        "track_name",
        "artist_name",
        "album_name",
        "ms_played",
        "source_file",
    )


def read_export_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts or a rejection reason for each history file in the ZIP archives."""
    inspected = exports.inspect_archives(
        _read_documents(spark, data_dir, tables.EXPORT_FILES)
    )
    return exports.summarize_members(inspected).drop("upload_id")


def complete_scrobble_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated scrobble batch is complete enough to advance a cursor."""
    pages = scrobbles.inspect_pages(
        _read_documents(spark, data_dir, tables.SCROBBLE_PAGES)
    )
    return scrobbles.batch_completeness(materialize(scrobbles.page_receipts(pages)))


def extract_since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed plays and scrobbles since each listener's cursor, with a small overlap."""
    cursors = read_table(spark, data_dir, tables.LOAD_CURSORS)

    def extract_events(
        items: DataFrame, time_column: str, stream_name: str
    ) -> DataFrame:
        events = items.withColumnRenamed(time_column, "event_at").where(
            "event_at IS NOT NULL"
        )
        return filter_since_cursor(events, cursors, stream_name).select(
            F.lit(stream_name).alias("stream_name"),
            "page_id",
            "position",
            "listener_id",
            "event_at",
            "since",
        )

    return extract_events(
        _read_play_items(spark, data_dir), "played_at", tables.PLAY_SOURCE
    ).unionByName(
        extract_events(
            _read_scrobble_items(spark, data_dir),
            "scrobbled_at",
            tables.SCROBBLE_SOURCE,
        )
    )


def match_artist_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist lookup with its outcome and normalized tags."""
    inspected = lookups.inspect_lookups(
        _read_documents(spark, data_dir, tables.ARTIST_LOOKUPS)
    )
    return inspected.select(
        "lookup_id", "artist_id", "artist_name", "outcome", "error_code", "genres"
    )


def _read_documents(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_landed(spark, data_dir, table).dropDuplicates(list(table.key))


def _read_play_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays.page_items(
        plays.inspect_pages(_read_documents(spark, data_dir, tables.PLAY_PAGES))
    )


def _read_scrobble_items(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _read_documents(spark, data_dir, tables.SCROBBLE_PAGES)
    return scrobbles.page_items(scrobbles.inspect_pages(pages))
