"""Dry-run loads that report the outcome for each document. Only rejected documents are written."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.execution import run_concurrently
from listenlake.plans import feeds, ingest
from listenlake.plans.quarantine import quarantine, rejected_documents, require_valid
from listenlake.sources.exports import summarize_members
from listenlake.sources.landing import read_landed
from listenlake.sources.lookups import inspect_lookups
from listenlake.storage.scratch import cached, materialize
from listenlake.storage.warehouse import Warehouse
from listenlake.tables import ARTIST_LOOKUPS, EXPORT_FILES, PLAY_PAGES


def audit_play_loads(
    warehouse: Warehouse, landing: str, *, strict: bool = False
) -> DataFrame:
    """Report the reject reason or extracted and inserted counts for each landed play response."""
    pages = read_landed(warehouse.spark, landing, PLAY_PAGES)
    audited = _audit_feed(warehouse, feeds.PLAY_FEED, pages, strict)
    status = F.when(F.col("reject_reason").isNull(), "succeeded").otherwise("failed")
    return audited.select(
        "page_id",
        "listener_id",
        status.alias("status"),
        "reject_reason",
        "extracted_count",
        "inserted_count",
    )


def audit_export_imports(
    warehouse: Warehouse, landing: str, *, strict: bool = False
) -> DataFrame:
    """Report each non-ZIP export file as ignored, rejected with a reason, or loaded with counts."""
    uploads = read_landed(warehouse.spark, landing, EXPORT_FILES)
    audited = _audit_feed(warehouse, feeds.EXPORT_FILE_FEED, uploads, strict)
    audited = audited.join(uploads.where("zip_bytes IS NULL"), "file_id", "left_semi")
    accepted_outcome = F.when(F.col("extracted_count").isNull(), "ignored").otherwise(
        "loaded"
    )
    return audited.select(
        "file_id",
        "listener_id",
        "upload_id",
        "file_path",
        F.coalesce("reject_reason", accepted_outcome).alias("outcome"),
        "extracted_count",
        "skipped_count",
        "inserted_count",
    )


def audit_export_archives(warehouse: Warehouse, landing: str) -> DataFrame:
    """Report the outcome and record counts for each history file in each ZIP archive."""
    feed = feeds.EXPORT_ARCHIVE_FEED
    key_cols = ["file_id", "member"]
    uploads = read_landed(warehouse.spark, landing, EXPORT_FILES)
    with cached(ingest.inspect(feed, uploads)) as inspected:
        inserted_counts = (
            ingest.select_new_events(warehouse, feed, inspected)
            .groupBy(*key_cols)
            .count()
        )
        members = materialize(
            summarize_members(inspected).join(inserted_counts, key_cols, "left")
        )
    return members.selectExpr(
        "file_id",
        "nullif(member, '') AS member_path",
        "listener_id",
        "upload_id",
        "coalesce(reject_reason, 'loaded') AS outcome",
        "extracted_count",
        "skipped_count",
        "int(if(reject_reason IS NULL, zeroifnull(count), NULL)) AS inserted_count",
    )


def invalid_documents(spark: SparkSession, landing: str) -> DataFrame:
    """Return every landed document or archive member that a load would reject, with the reason."""
    inspected = [
        (feed.landed, ingest.inspect(feed, read_landed(spark, landing, feed.landed)))
        for feed in (feeds.PLAY_FEED, feeds.SCROBBLE_FEED, feeds.EXPORT_FEED)
    ]
    lookups = read_landed(spark, landing, ARTIST_LOOKUPS).dropDuplicates(
        list(ARTIST_LOOKUPS.key)
    )
    inspected.append((ARTIST_LOOKUPS, inspect_lookups(lookups)))
    rejects = (
        rejected_documents(documents, landing_table)
        for landing_table, documents in inspected
    )
    return reduce(DataFrame.unionByName, rejects).drop("body")


def _audit_feed(
    warehouse: Warehouse, feed: feeds.Feed, documents: DataFrame, strict: bool
) -> DataFrame:
    key_cols = list(feed.landed.key)
    with cached(ingest.inspect(feed, documents)) as inspected:
        if strict:
            require_valid(rejected_documents(inspected, feed.landed), "document_id")
        inserted_counts = (
            ingest.select_new_events(warehouse, feed, inspected)
            .groupBy(*key_cols)
            .count()
        )
        count_cols = {
            "extracted_count": F.array_size("items"),
            "inserted_count": F.when(F.col("items").isNotNull(), 0),
        }
        audited = (
            inspected.withColumns(count_cols)
            .drop("items", "body")
            .join(inserted_counts, key_cols, "left")
            .withColumn(
                "inserted_count", F.coalesce("count", "inserted_count").cast("int")
            )
        )
        result, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(audited),
            lambda: quarantine(warehouse, inspected, feed.landed),
        )
    return result
