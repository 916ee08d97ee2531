"""Names, schemas and keys of the tables that the library reads and writes."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        name: The table name, also used as its folder name.
        fields: Ordered mapping of column names to SQL types.
        key: The columns that uniquely identify a row.
        time_column: For event tables, the timestamp column whose UTC date partitions the rows.
        folders: For other tables, the partition columns.
        versioned: Whether each write creates a full snapshot instead of appending rows.
        source_column: For tables shared by several loads, the column that identifies the source.
            Each load writes to its own partition, so loads can run concurrently.
        source: The ``source_column`` value that this definition is scoped to, set by ``of``.
    """

    name: str
    fields: dict[str, str]
    key: tuple[str, ...] = ()
    time_column: str | None = None
    folders: tuple[str, ...] = ()
    versioned: bool = False
    source_column: str | None = None
    source: str | None = None

    def of(self, source: str) -> "Table":
        """Return a copy of this definition scoped to one source's partition."""
        return replace(self, source=source)

    @property
    def has_parts(self) -> bool:
        """Whether this is an unscoped shared table, which is only written per source partition."""
        return self.source_column is not None and self.source is None

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.fields)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.fields.items())


CREDITS_TYPE = "array<struct<id: string, name: string>>"
ALBUM_TYPE = "struct<id: string, name: string, release_date: string>"
TRACK_TYPE = (
    f"struct<name: string, artists: {CREDITS_TYPE}, album: {ALBUM_TYPE}, "
    "duration_ms: int, explicit: boolean, popularity: smallint, url: string>"
)

# Event source names used in cursors, the response archive, reject tables and the run log.
PLAY_SOURCE = "recently_played"
SCROBBLE_SOURCE = "scrobbles"
EXPORT_SOURCE = "export_import"

# Landing tables: one API response or uploaded file per row, with its request metadata.

PLAY_PAGES = Table(
    "play_pages",
    {
        "page_id": "bigint",
        "listener_id": "bigint",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("page_id",),
)
SCROBBLE_PAGES = Table(
    "scrobble_pages",
    {
        "page_id": "bigint",
        "listener_id": "bigint",
        "username": "string",
        "batch_id": "bigint",
        "page": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("page_id",),
)
EXPORT_FILES = Table(
    "export_files",
    {
        "file_id": "bigint",
        "listener_id": "bigint",
        "upload_id": "bigint",
        "uploaded_at": "timestamp",
        "file_path": "string",
        "body": "string",
        "zip_bytes": "binary",
    },
    key=("file_id",),
)
ARTIST_LOOKUPS = Table(
    "artist_lookups",
    {
        "lookup_id": "bigint",
        "artist_id": "string",
        "artist_name": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("lookup_id",),
)
LANDED_TABLES = (PLAY_PAGES, SCROBBLE_PAGES, EXPORT_FILES, ARTIST_LOOKUPS)

# Raw events: append-only, one row per event, with the original record as JSON.

RAW_PLAYS = Table(
    "raw_plays",
    {
        "listener_id": "bigint",
        "played_at": "timestamp",
        "track_id": "string",
        "track": TRACK_TYPE,
        "ingested_at": "timestamp",
        # Null in rows that were not loaded from a landed page.
        "page_id": "bigint",
        "payload": "string",
    },
    key=("listener_id", "played_at"),
    time_column="played_at",
)
RAW_SCROBBLES = Table(
    "raw_scrobbles",
    {
        "listener_id": "bigint",
        "event_key": "string",
        "scrobbled_at": "timestamp",
        "artist_name": "string",
        "track_name": "string",
        "album_name": "string",
        "payload": "string",
        "ingested_at": "timestamp",
    },
    key=("listener_id", "event_key"),
    time_column="scrobbled_at",
)
RAW_EXPORT = Table(
    "raw_export",
    {
        "listener_id": "bigint",
        "event_key": "string",
        "ended_at": "timestamp",
        "track_uri": "string",
        "track_name": "string",
        "artist_name": "string",
        "album_name": "string",
        "ms_played": "int",
        "source_file": "string",
        "payload": "string",
        "ingested_at": "timestamp",
    },
    key=("listener_id", "event_key"),
    time_column="ended_at",
)

# Dimensions and settings.

LISTENERS = Table(
    "listeners",
    {"listener_id": "bigint", "timezone_name": "string", "updated_at": "timestamp"},
    key=("listener_id",),
    versioned=True,
)
INVALID_ZONES = Table(
    "invalid_timezones",
    {"listener_id": "bigint", "timezone_name": "string", "problem": "string"},
    key=("listener_id",),
    versioned=True,
)
ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "artist_name": "string",
        "artist_url": "string",
        "popularity": "smallint",
        "genres_fetched_at": "timestamp",
        "registry_id": "string",
        "registry_fetched_at": "timestamp",
        "tags_fetched_at": "timestamp",
    },
    key=("artist_id",),
    versioned=True,
)
ARTIST_GENRES = Table(
    "artist_genres",
    {"artist_id": "string", "genre": "string"},
    key=("artist_id", "genre"),
    versioned=True,
)

# Load control and audit tables.

LOAD_CURSORS = Table(
    "load_cursors",
    {
        "listener_id": "bigint",
        "stream_name": "string",
        "played_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("listener_id", "stream_name"),
    versioned=True,
    source_column="stream_name",
)
RUN_EVENTS = Table(
    "run_events",
    {
        "run_id": "bigint",
        "listener_id": "bigint",
        "job_name": "string",
        "logged_at": "timestamp",
        "status": "string",
        "extracted_count": "int",
        "inserted_count": "int",
        "error_message": "string",
        # The page, batch or upload ID, and structured error fields. Null in imported rows.
        "input_id": "bigint",
        "reason": "string",
        "error_code": "string",
        "error_detail": "string",
    },
    time_column="logged_at",
    source_column="job_name",
)
LOADED_DOCUMENTS = Table(
    "loaded_documents",
    {"feed": "string", "document_id": "bigint"},
    source_column="feed",
)
CONSUMED_FILES = Table(
    "consumed_files", {"consumer": "string", "path": "string"}, source_column="consumer"
)
RESPONSE_ARCHIVE = Table(
    "response_archive",
    {"source": "string", **SCROBBLE_PAGES.fields, "fetch_date": "date"},
    key=("source", "page_id"),
    folders=("fetch_date",),
    source_column="source",
)
PAGE_RECEIPTS = Table(
    "scrobble_page_receipts",
    {
        "page_id": "bigint",
        "listener_id": "bigint",
        "batch_id": "bigint",
        "page": "int",
        "good": "boolean",
        "is_last": "boolean",
        "item_count": "int",
        "newest_at": "timestamp",
    },
    key=("page_id",),
)
REJECTED_DOCUMENTS = Table(
    "rejected_documents",
    {
        "source": "string",
        "document_id": "bigint",
        # The member path within an archive; empty when the whole document is rejected.
        "member": "string",
        "listener_id": "bigint",
        "received_at": "timestamp",
        "reject_reason": "string",
        "body": "string",
    },
    key=("source", "document_id", "member"),
    folders=("reject_reason",),
    source_column="source",
)
REJECTED_PLAYS = Table(
    "rejected_plays",
    {
        "listener_id": "bigint",
        "played_at": "timestamp",
        "reject_reason": "string",
        "payload": "string",
    },
    key=("listener_id", "played_at"),
    time_column="played_at",
)

# Marts.

PLAYS = Table(
    "plays",
    {
        "listener_id": "bigint",
        "played_at": "timestamp",
        "track_id": "string",
        "track_name": "string",
        "artist_ids": "array<string>",
        "artist_names": "array<string>",
        "album_id": "string",
        "album_name": "string",
        "album_release_date": "string",
        "duration_ms": "int",
        "explicit": "boolean",
        "popularity": "smallint",
        "track_url": "string",
        "raw_ingested_at": "timestamp",
        "transformed_at": "timestamp",
    },
    key=("listener_id", "played_at"),
    time_column="played_at",
)
STAGED_LISTENS = Table(
    "staged_listens",
    {
        "listener_id": "bigint",
        "source": "string",
        "source_key": "string",
        "listened_at": "timestamp",
        "track_id": "string",
        "track_name": "string",
        "artist_name": "string",
        "album_name": "string",
        "ms_played": "int",
    },
    key=("listener_id", "source", "source_key"),
    time_column="listened_at",
)
CANONICAL_LISTENS = Table(
    "canonical_listens",
    {
        "listener_id": "bigint",
        "track_key": "string",
        "artist_key": "string",
        "listened_at": "timestamp",
        "play_events": "bigint",
        "scrobble_events": "bigint",
        "export_events": "bigint",
        "track_id": "string",
        "ms_played": "int",
    },
    key=("listener_id", "track_key", "artist_key", "listened_at"),
    versioned=True,
)
LISTEN_LINKS = Table(
    "listen_links",
    {
        "listener_id": "bigint",
        "source": "string",
        "source_key": "string",
        "track_key": "string",
        "artist_key": "string",
        "listened_at": "timestamp",
        "track_id": "string",
        "ms_played": "int",
    },
    key=("listener_id", "source", "source_key"),
    versioned=True,
)

# Rollups.

RUN_LEDGER = Table(
    "run_ledger",
    {
        "run_id": "bigint",
        "listener_id": "bigint",
        "job_name": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "status": "string",
        "extracted_count": "int",
        "inserted_count": "int",
        "error_message": "string",
    },
    key=("run_id", "listener_id", "job_name"),
    versioned=True,
)
DAILY_SUMMARIES = Table(
    "daily_summaries",
    {
        "played_date": "date",
        "play_count": "bigint",
        "listener_sketch": "binary",
        "track_sketch": "binary",
    },
    key=("played_date",),
    versioned=True,
)

STORED_TABLES = (
    RAW_PLAYS,
    RAW_SCROBBLES,
    RAW_EXPORT,
    LISTENERS,
    INVALID_ZONES,
    ARTISTS,
    ARTIST_GENRES,
    LOAD_CURSORS,
    RUN_EVENTS,
    LOADED_DOCUMENTS,
    RESPONSE_ARCHIVE,
    PAGE_RECEIPTS,
    REJECTED_DOCUMENTS,
    REJECTED_PLAYS,
    PLAYS,
    STAGED_LISTENS,
    CANONICAL_LISTENS,
    LISTEN_LINKS,
    RUN_LEDGER,
    DAILY_SUMMARIES,
)
