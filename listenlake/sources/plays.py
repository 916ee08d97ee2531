"""Parse streaming service API responses, with up to 50 recently played tracks per page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions import variants
from listenlake.functions.binding import let
from listenlake.functions.times import parse_instant
from listenlake.service import service_names
from listenlake.sources.items import error_columns, explode_items
from listenlake.tables import ALBUM_TYPE, CREDITS_TYPE

RESPONSE_SCHEMA = (
    "struct<error: variant, items: array<struct<played_at: variant, track: variant>>>"
)
TRACK_SCHEMA = (
    f"struct<id: string, name: string, artists: {CREDITS_TYPE}, album: {ALBUM_TYPE}, "
    "duration_ms: variant, explicit: string, popularity: variant, "
    "external_urls: map<string, string>>"
)

# Sort order for deduplication: the earliest item for each key is stored.
ARRIVAL_ORDER = ("fetched_at", "page_id", "position")


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Add ``reject_reason``, error details and, for valid pages, ``items``, without a shuffle.

    A single invalid item rejects the whole page, because the response cannot be trusted.
    """
    body = F.col("body")
    response = F.col("_response")
    items = F.col("items")
    payloads = F.from_json(body, "struct<items: array<string>>").items
    parsed_items = F.coalesce(
        F.zip_with(response.items, payloads, _parse_item),
        F.when(~variants.has_key(body, "items"), F.array()),
    )
    reject_reason = (
        F.when(response.isNull(), "malformed")
        .when(response.error.isNotNull(), "api_error")
        .when(items.isNull() | F.exists(items, F.isnull), "bad_items")
        .when(F.exists(items.played_at, F.isnull), "bad_time")
        .when(F.exists(items.track, _is_invalid_track), "bad_track")
    )
    error = variants.read(response.error, "struct<status: variant, message: variant>")
    invalid_times = F.filter(
        response.items.played_at, lambda _, i: items[i].played_at.isNull()
    )
    error_details = error_columns(
        invalid_times, *map(variants.quotable, (error.status, error.message))
    )
    return (
        pages.withColumn(
            "_response", variants.parse(pages.sparkSession, body, RESPONSE_SCHEMA)
        )
        .withColumn("items", parsed_items)
        .withColumn("reject_reason", reject_reason)
        .withColumns(error_details)
        .withColumn("items", F.when(F.col("reject_reason").isNull(), items))
        .drop("_response")
    )


def page_items(inspected: DataFrame) -> DataFrame:
    """Explode valid pages into item rows with ``played_at``, ``track`` and the raw ``payload``."""
    return explode_items(inspected, ["page_id", "listener_id", "fetched_at"])


def as_raw_plays(items: DataFrame) -> DataFrame:
    """Add ``track_id`` and convert ``track`` to the raw table's typed struct.

    Values that cannot be cast are null in ``track``; the mart validates them using the payload.
    """
    parsed_track = F.col("_track")
    track = F.struct(
        parsed_track["name"].alias("name"),
        parsed_track.artists.alias("artists"),
        parsed_track.album.alias("album"),
        variants.integer(parsed_track.duration_ms, "int").alias("duration_ms"),
        variants.parse_boolean(parsed_track.explicit).alias("explicit"),
        variants.integer(parsed_track.popularity, "smallint").alias("popularity"),
        parsed_track.external_urls[service_names(items.sparkSession).link].alias("url"),
    )
    return (
        items.withColumn("_track", variants.read(F.col("track"), TRACK_SCHEMA))
        .withColumns(
            {
                "track_id": parsed_track.id,
                "track": F.when(parsed_track.isNotNull(), track),
            }
        )
        .drop("_track")
    )


def _parse_item(fields: Column, payload: Column) -> Column:
    """Build an item struct with a parsed timestamp, or null if the item is not a JSON object."""
    played_at = let(variants.text(fields.played_at), parse_instant).alias("played_at")
    item = F.struct(played_at, fields.track.alias("track"), payload.alias("payload"))
    return F.when(fields.isNotNull(), item)


def _is_invalid_track(track: Column) -> Column:
    return track.isNotNull() & ~variants.is_object(track)
