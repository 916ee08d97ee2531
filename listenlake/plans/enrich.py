"""Enrich artists with genre tags from landed lookup responses."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.execution import run_concurrently
from listenlake.operators.joins import join_dimension
from listenlake.plans.quarantine import quarantine, rejected_documents, require_valid
from listenlake.sources.landing import read_landed
from listenlake.sources.lookups import deduplicate_lookups, inspect_lookups
from listenlake.storage.scratch import cached, materialize, workspace
from listenlake.storage.warehouse import Warehouse
from listenlake.tables import ARTIST_GENRES, ARTIST_LOOKUPS, ARTISTS, RAW_PLAYS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichmentReport:
    """Counts of artists with a lookup result and of the tags in those results."""

    artists: int
    tags: int


def pending_artists(raw_plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the distinct ``artist_id`` and ``artist_name`` of played artists not yet looked up."""
    played_artists = (
        raw_plays.select(F.inline("track.artists").alias("artist_id", "artist_name"))
        .where(F.col("artist_id").isNotNull())
        .distinct()
    )
    enriched_ids = artists.where(F.col("tags_fetched_at").isNotNull()).select(
        "artist_id"
    )
    return join_dimension(played_artists, enriched_ids, "artist_id", "left_anti")


def enrich_artists(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime | None = None,
    *,
    strict: bool = False,
) -> EnrichmentReport:
    """Store the landed lookup results for pending artists, including results with no tags.

    Tags are written before artists are marked as looked up. If the job stops between the two
    writes, the artists remain pending and the next run completes them.
    """
    pending = pending_artists(warehouse.read(RAW_PLAYS), warehouse.read(ARTISTS))
    with _materialize_lookup_results(
        warehouse, landing, strict, only=pending
    ) as lookups:
        report = store_tags(warehouse, lookups)
        if report.artists:
            run_time = run_time or datetime.now(UTC)
            warehouse.replace(
                ARTISTS, upsert_artists(warehouse.read(ARTISTS), lookups, run_time)
            )
    return report


def refresh_artist_genres(
    warehouse: Warehouse, landing: str, *, strict: bool = False
) -> EnrichmentReport:
    """Replace the tags of every artist with a landed lookup result, even if already enriched."""
    with _materialize_lookup_results(warehouse, landing, strict) as lookups:
        return store_tags(warehouse, lookups)


def replace_artist_genres(artist_genres: DataFrame, lookups: DataFrame) -> DataFrame:
    """Replace all tags of each artist in ``lookups``. An empty result clears the artist's tags."""
    unchanged = join_dimension(
        artist_genres, lookups.select("artist_id"), "artist_id", "left_anti"
    )
    replacements = lookups.select("artist_id", F.explode("genres").alias("genre"))
    return unchanged.unionByName(replacements).distinct()


def upsert_artists(
    artists: DataFrame, lookups: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the names and fetch timestamps of looked-up artists, preserving other columns."""
    incoming = lookups.select(
        "artist_id",
        F.col("artist_name").alias("asked_name"),
        F.lit(run_time).alias("asked_at"),
    )
    updates = {
        "artist_name": F.coalesce("asked_name", "artist_name"),
        "genres_fetched_at": F.coalesce("asked_at", "genres_fetched_at"),
        "tags_fetched_at": F.coalesce("asked_at", "tags_fetched_at"),
    }
    merged = artists.join(incoming, "artist_id", "full_outer")
    return merged.withColumns(updates).select(*artists.columns)


def tag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of the tag table, setting ``change`` to added, removed or kept."""
    combined = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    change = (
        F.when(F.bool_and("is_after"), "added")
        .when(F.bool_or("is_after"), "kept")
        .otherwise("removed")
    )
    return combined.groupBy(*ARTIST_GENRES.key).agg(change.alias("change"))


@contextmanager
def _materialize_lookup_results(
    warehouse: Warehouse, landing: str, strict: bool, only: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Quarantine failed lookups and yield one result per artist, valid only inside the context."""
    lookups = read_landed(warehouse.spark, landing, ARTIST_LOOKUPS)
    with cached(inspect_lookups(lookups)) as inspected, workspace(
        warehouse.spark
    ) as work_dir:
        if strict:
            require_valid(rejected_documents(inspected, ARTIST_LOOKUPS), "document_id")
        filtered = inspected
        if only is not None:
            filtered = join_dimension(
                inspected, only, ["artist_id", "artist_name"], "left_semi"
            )
        results, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(deduplicate_lookups(filtered), f"{work_dir}/answers"),
            lambda: quarantine(warehouse, inspected, ARTIST_LOOKUPS),
        )
        yield results


def store_tags(warehouse: Warehouse, lookups: DataFrame) -> EnrichmentReport:
    """Write a new version of the tag table if there are any lookup results."""
    totals = lookups.agg(F.count("*"), F.zeroifnull(F.sum(F.array_size("genres"))))
    report = EnrichmentReport(*totals.first())
    if report.artists:
        tags = replace_artist_genres(warehouse.read(ARTIST_GENRES), lookups)
        warehouse.replace(ARTIST_GENRES, tags)
    logger.info("Stored tags: %s", report)
    return report
