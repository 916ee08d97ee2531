"""Parse account exports: JSON arrays of listening records, in standalone files or ZIP archives."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions import variants
from listenlake.functions.binding import let
from listenlake.functions.text import casefold, composite_key, non_empty, strip
from listenlake.functions.times import canonical_time_text, parse_instant
from listenlake.sources.items import error_columns, explode_items
from listenlake.sources.zips import CHUNK_BYTES, unpack_members

# File name prefixes and suffix that identify an export's music history files.
HISTORY_PREFIXES = ("endsong_", "streaming_history_audio_")
HISTORY_SUFFIX = ".json"

# Fields of the current record schema, followed by those of the legacy schema.
RECORD_SCHEMA = (
    "struct<ts: variant, master_metadata_track_name: string, "
    "master_metadata_album_artist_name: string, master_metadata_album_album_name: string, "
    "track_uri: string, ms_played: variant, "
    "endTime: variant, trackName: string, artistName: string, msPlayed: variant>"
)

# Sort columns that define arrival order; deduplication keeps the first record per key.
ARRIVAL_ORDER = (
    "uploaded_at",
    "loose_path",
    "file_id",
    "member",
    "entry",
    "run",
    "position",
)

# In priority order: an archive member with multiple errors reports the first one listed.
_REJECT_REASONS = (
    "unreadable_member bad_encoding malformed not_array bad_time bad_ms_played".split()
)

_IS_LOOSE = "body IS NOT NULL OR zip_bytes IS NULL"
_UPLOAD_COLUMNS = ["file_id", "listener_id", "upload_id", "uploaded_at", "file_path"]


def is_archive(path: Column) -> Column:
    """Check whether a path has a ``.zip`` extension, ignoring case."""
    return path.rlike(r"(?i)\.zip\z")


def loose_files(uploads: DataFrame) -> DataFrame:
    """Filter ``export_files`` rows to standalone files."""
    return uploads.where(_IS_LOOSE)


def archives(uploads: DataFrame) -> DataFrame:
    """Filter ``export_files`` rows to ZIP archives."""
    return uploads.where(is_archive(F.col("file_path")))


def inspect_files(uploads: DataFrame) -> DataFrame:
    """Validate each standalone file, returning a ``reject_reason`` or music records in ``items``.

    A file uploaded individually is parsed regardless of its name. In a directory, files that are
    not music history are ignored: both ``reject_reason`` and ``items`` are null.
    """
    return _inspect(_file_parts(uploads))


def inspect_archives(uploads: DataFrame, run_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Validate the history files in each archive using the same rules as standalone files.

    A valid member yields one row per chunk (``run``) of records. An invalid member yields only
    the first chunk with its highest-priority error.
    """
    error_rank = F.array_position(F.lit(_REJECT_REASONS), F.col("reject_reason"))
    first_error = F.min(F.when(error_rank.isNotNull(), F.struct(error_rank, "run")))
    return (
        _inspect(_archive_parts(uploads, run_bytes))
        .withColumn("_fault", first_error.over(Window.partitionBy("file_id", "entry")))
        .where("_fault IS NULL OR _fault.run = run")
        .drop("_fault")
    )


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Validate both standalone files and archive members. Other binary files are not parsed."""
    ignored_files = uploads.where(
        ~F.expr(_IS_LOOSE) & ~is_archive(F.col("file_path"))
    ).select(*_UPLOAD_COLUMNS)
    inspected = inspect_files(uploads).unionByName(inspect_archives(uploads))
    return inspected.unionByName(ignored_files, allowMissingColumns=True)


def summarize_members(inspected: DataFrame) -> DataFrame:
    """Aggregate record counts per archive member path. A path is valid if any of its members is."""
    extracted_count = F.sum(F.array_size("items")).cast("int")
    reject_reason = F.min_by(
        "reject_reason",
        F.array_position(F.lit(_REJECT_REASONS), F.col("reject_reason")),
    )
    return inspected.groupBy(
        "file_id", "member", "listener_id", "upload_id", "file_path"
    ).agg(
        F.when(extracted_count.isNull(), reject_reason).alias("reject_reason"),
        extracted_count.alias("extracted_count"),
        F.sum("skipped_count").cast("int").alias("skipped_count"),
    )


def as_raw_export(inspected: DataFrame) -> DataFrame:
    """Return one normalized row per music record in the valid files, with its ``event_key``.

    The key excludes the album and source file, so events deduplicate across overlapping exports.
    """
    natural_key = composite_key(
        canonical_time_text(F.col("time_text")),
        F.col("track_uri"),
        casefold(composite_key(F.col("track_name"), F.col("artist_name"))),
        F.when(F.col("ms_played") != 0, F.col("ms_played").cast("string")),
    )
    trimmed_names = {
        name: strip(F.col(name)) for name in ("track_name", "artist_name", "album_name")
    }
    return (
        explode_items(
            inspected,
            [*_UPLOAD_COLUMNS, "loose_path", "member", "entry", "run", "source_file"],
        )
        .withColumns(trimmed_names)
        .withColumn("event_key", F.sha2(natural_key, 256))
        .drop("given_time", "time_text", "has_ms_played")
    )


def _file_parts(uploads: DataFrame) -> DataFrame:
    base_name = F.substring_index("file_path", "/", -1)
    has_history_prefix = casefold(base_name).rlike(f"^({'|'.join(HISTORY_PREFIXES)})")
    should_parse = ~F.col("file_path").contains("/") | (
        has_history_prefix & base_name.endswith(HISTORY_SUFFIX)
    )
    return loose_files(uploads).select(
        *_UPLOAD_COLUMNS,
        F.col("file_path").alias("loose_path"),
        F.lit("").alias("member"),
        F.lit(0).alias("entry"),
        F.lit(0).alias("run"),
        base_name.alias("source_file"),
        "body",
        should_parse.alias("_wanted"),
        F.lit(None).cast("string").alias("_problem"),
    )


def _archive_parts(uploads: DataFrame, run_bytes: int) -> DataFrame:
    members = unpack_members(
        archives(uploads).select(*_UPLOAD_COLUMNS, "zip_bytes"),
        HISTORY_PREFIXES,
        HISTORY_SUFFIX,
        run_bytes,
    )
    text = F.col("content").cast("string")
    # One archive can hold years of history, so repartition to parse its members in parallel. A
    # member's chunks share a partition, which avoids a second shuffle for per-member validation.
    return members.repartition("file_id", "entry").select(
        *_UPLOAD_COLUMNS,
        F.lit(None).cast("string").alias("loose_path"),
        "member",
        "entry",
        "run",
        F.col("member").alias("source_file"),
        F.make_valid_utf8(text).alias("body"),
        F.lit(True).alias("_wanted"),
        F.coalesce("problem", F.when(~F.is_valid_utf8(text), "bad_encoding")).alias(
            "_problem"
        ),
    )


def _inspect(chunks: DataFrame) -> DataFrame:
    spark, body = chunks.sparkSession, F.col("body")
    parsed = F.col("_parsed")
    items = F.col("items")
    should_parse = F.col("_wanted")
    reject_reason = (
        F.when(~should_parse, None)
        .when(F.col("_problem").isNotNull(), F.col("_problem"))
        .when(parsed.isNull() & variants.parse(spark, body).isNull(), "malformed")
        .when(parsed.isNull(), "not_array")
        .when(F.exists(items.ended_at, F.isnull), "bad_time")
        .when(
            F.exists(
                items, lambda entry: entry.has_ms_played & entry.ms_played.isNull()
            ),
            "bad_ms_played",
        )
    )
    records = F.zip_with(
        F.transform(parsed, lambda element: variants.read(element, RECORD_SCHEMA)),
        F.when(parsed.isNotNull(), F.from_json(body, "array<string>")),
        _normalize_record,
    )
    invalid_timestamps = F.filter(
        items, lambda entry: entry.ended_at.isNull()
    ).given_time
    return (
        chunks.withColumn(
            "_parsed", F.when(should_parse, variants.parse_elements(spark, body))
        )
        .withColumn("items", F.filter(records, _is_music))
        .withColumn("reject_reason", reject_reason)
        .withColumns(error_columns(invalid_timestamps))
        .withColumn("body", F.when(F.col("reject_reason").isNotNull(), body))
        .withColumn("items", F.when(F.col("reject_reason").isNull(), items))
        .withColumn("skipped_count", F.array_size(parsed) - F.array_size(items))
        .drop("_wanted", "_problem", "_parsed")
    )


def _normalize_record(record: Column, payload: Column) -> Column:
    """Map a record to the common schema, with each field falling back to its legacy equivalent."""

    def first_non_empty(*field_names: str) -> Column:
        return F.coalesce(*(non_empty(record[name]) for name in field_names))

    raw_timestamp = F.when(variants.text(record.ts) != "", record.ts).otherwise(
        record.endTime
    )
    time_text = let(variants.text(raw_timestamp), non_empty)
    # Unlike the name fields, an explicit JSON null does not fall back to the legacy field.
    raw_ms_played = F.coalesce(record.ms_played, record.msPlayed)
    return F.struct(
        payload.alias("payload"),
        first_non_empty("master_metadata_track_name", "trackName").alias("track_name"),
        first_non_empty("master_metadata_album_artist_name", "artistName").alias(
            "artist_name"
        ),
        first_non_empty("master_metadata_album_album_name").alias("album_name"),
        F.coalesce(record.track_uri, _extract_service_track_uri(payload)).alias(
            "track_uri"
        ),
        raw_timestamp.alias("given_time"),
        time_text.alias("time_text"),
        let(time_text, parse_instant).alias("ended_at"),
        variants.text(raw_ms_played).isNotNull().alias("has_ms_played"),
        variants.integer(raw_ms_played, "int").alias("ms_played"),
    )


def _extract_service_track_uri(payload: Column) -> Column:
    """Extract the ``<service>_track_uri`` field for any service name.

    The URI is part of the event key, so it must not depend on configuration.
    """
    field_name = F.regexp_extract(payload, r'[{,]"(\w+_track_uri)":', 1)
    track_uri = F.call_function(
        "get_json_object", payload, F.concat(F.lit("$."), field_name)
    )
    return F.when(payload.contains('_track_uri":'), track_uri)


def _is_music(entry: Column) -> Column:
    return (
        entry.track_name.isNotNull()
        & entry.artist_name.isNotNull()
        & entry.time_text.isNotNull()
    )
