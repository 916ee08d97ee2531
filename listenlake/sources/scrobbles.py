"""Parse scrobble service API responses: completed listens fetched in paginated batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions import variants
from listenlake.functions.text import casefold, composite_key, non_empty, strip
from listenlake.operators.joins import join_dimension
from listenlake.sources.items import error_columns, explode_items

RESPONSE_SCHEMA = (
    "struct<error: variant, message: variant, "
    "recenttracks: struct<track: variant, `@attr`: struct<totalPages: variant>>>"
)
ITEM_SCHEMA = (
    "struct<name: string, mbid: string, artist: variant, album: variant, "
    "date: struct<uts: variant>>"
)
_ITEMS_PATH = "$.recenttracks.track"
_PAYLOADS_SCHEMA = "struct<recenttracks: struct<track: array<string>>>"

# Sort order for deduplication: the earliest item for each key is stored.
ARRIVAL_ORDER = ("fetched_at", "page_id", "position")

BATCH_KEY = ["listener_id", "batch_id"]


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Add ``reject_reason``, error details and, for valid pages, ``items`` and ``total_pages``."""
    response = F.col("_response")
    items = F.col("items")
    raw_items = response.recenttracks.track
    payloads = (
        F.when(raw_items.isNull(), F.array())
        .when(
            variants.is_object(raw_items),
            F.array(F.get_json_object("body", _ITEMS_PATH)),
        )
        .otherwise(F.from_json("body", _PAYLOADS_SCHEMA).recenttracks.track)
    )
    reject_reason = (
        F.when(response.isNull(), "malformed")
        .when(response.error.isNotNull(), "api_error")
        .when(items.isNull() | F.exists(items, F.isnull), "bad_items")
        .when(F.exists(items.uts, _is_invalid_epoch), "bad_time")
    )
    raw_total = response.recenttracks["@attr"].totalPages
    total_pages = F.when(raw_total.isNull(), 1).otherwise(
        variants.integer(raw_total, "bigint")
    )
    is_valid = F.col("reject_reason").isNull()
    parsed = variants.parse(pages.sparkSession, F.col("body"), RESPONSE_SCHEMA)
    error_details = error_columns(
        F.filter(items, lambda item: _is_invalid_epoch(item.uts)).fields.date.uts,
        variants.quotable(response.error),
        F.nvl2(
            response.message,
            variants.quotable(response.message),
            F.lit("Unknown error"),
        ),
    )
    return (
        pages.withColumn("_response", parsed)
        .withColumn(
            "items",
            F.zip_with(
                variants.as_array(raw_items, ITEM_SCHEMA), payloads, _parse_item
            ),
        )
        .withColumn("reject_reason", reject_reason)
        .withColumns(error_details)
        .withColumns(
            {
                "items": F.when(is_valid, items),
                "total_pages": F.when(is_valid, total_pages),
            }
        )
        .drop("_response")
    )


def page_items(inspected: DataFrame) -> DataFrame:
    """Explode valid pages into item rows. ``scrobbled_at`` is null for now-playing tracks."""
    lineage_columns = ["page_id", "listener_id", "username", "batch_id", "fetched_at"]
    return explode_items(inspected, lineage_columns).withColumn(
        "scrobbled_at", _epoch_to_timestamp(F.col("uts"))
    )


def as_raw_scrobbles(items: DataFrame) -> DataFrame:
    """Filter to completed listens with an artist and a track name, and add ``event_key``.

    Timestamps only have second precision, so the key also includes the case-folded names.
    """

    def extract_name(value: Column) -> Column:
        nested_text = F.try_variant_get(value, "$['#text']", "string")
        return strip(
            F.when(variants.is_object(value), nested_text).otherwise(
                variants.text(value)
            )
        )

    fields = F.col("fields")
    name_columns = {
        "artist_name": extract_name(fields.artist),
        "track_name": strip(fields["name"]),
        "album_name": extract_name(fields.album),
    }
    key_prefix = composite_key(*map(F.col, ["username", "uts", *name_columns]))
    derived_columns = {
        "event_key": F.sha2(
            composite_key(casefold(key_prefix), strip(fields.mbid)), 256
        ),
        "album_name": non_empty(F.col("album_name")),
    }
    return (
        items.where(F.col("uts").isNotNull())
        .withColumns(name_columns)
        .where("artist_name != '' AND track_name != ''")
        .withColumns(derived_columns)
        .drop("fields", "uts", "username")
    )


def page_receipts(inspected: DataFrame) -> DataFrame:
    """Return the per-page metadata needed to check batch completeness later."""
    timestamps = F.transform("items", lambda item: _epoch_to_timestamp(item.uts))
    return inspected.select(
        "page_id",
        *BATCH_KEY,
        "page",
        F.col("reject_reason").isNull().alias("good"),
        F.coalesce(F.col("total_pages") <= F.col("page"), F.lit(False)).alias(
            "is_last"
        ),
        F.coalesce(F.array_size("items"), F.lit(0)).alias("item_count"),
        F.array_max(timestamps).alias("newest_at"),
    )


def batch_completeness(receipts: DataFrame) -> DataFrame:
    """Check whether each batch has contiguous valid pages from page 1 to a final page.

    Pages are ordered newest first, so advancing a cursor on an incomplete batch would permanently
    skip the older scrobbles. Duplicate receipts inflate the counts but do not affect ``complete``.
    """
    page_stats = receipts.groupBy(*BATCH_KEY, "page").agg(
        F.bool_or("good").alias("good"),
        F.count_if(~F.col("good")).alias("failed_documents"),
        F.sum("item_count").alias("item_count"),
        F.max("newest_at").alias("newest_at"),
    )
    last_pages = (
        receipts.where("is_last AND page >= 1")
        .groupBy(*BATCH_KEY)
        .agg(F.min("page").alias("last_page"))
    )
    valid_required_count = F.count_if(
        F.col("good") & F.col("page").between(1, F.col("last_page"))
    )
    return (
        join_dimension(page_stats, last_pages, BATCH_KEY, "left")
        .groupBy(*BATCH_KEY)
        .agg(
            valid_required_count.eqNullSafe(F.max("last_page")).alias("complete"),
            F.count_if("good").alias("good_pages"),
            F.sum("failed_documents").alias("failed_documents"),
            F.sum("item_count").alias("extracted_count"),
            F.max("newest_at").alias("newest_at"),
        )
    )


def _parse_item(fields: Column, payload: Column) -> Column:
    """Build an item struct with ``uts`` as a string, or null if the item is not a JSON object."""
    uts = non_empty(variants.text(fields.date.uts)).alias("uts")
    item = F.struct(uts, fields.alias("fields"), payload.alias("payload"))
    return F.when(fields.isNotNull(), item)


def _is_invalid_epoch(epoch_seconds: Column) -> Column:
    return ~epoch_seconds.rlike(r"\A\d{1,10}\z")


def _epoch_to_timestamp(epoch_seconds: Column) -> Column:
    return F.timestamp_seconds(epoch_seconds.try_cast("bigint"))
