"""Archive raw response pages from the landing zone into a single compacted, replayable table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.execution import run_concurrently
from listenlake.functions.times import utc_date
from listenlake.sources.landing import read_landed
from listenlake.storage.warehouse import Warehouse, empty_table
from listenlake.tables import (
    PLAY_PAGES,
    PLAY_SOURCE,
    RESPONSE_ARCHIVE,
    SCROBBLE_PAGES,
    SCROBBLE_SOURCE,
)

ARCHIVED_SOURCES = {PLAY_SOURCE: PLAY_PAGES, SCROBBLE_SOURCE: SCROBBLE_PAGES}


def archive_responses(warehouse: Warehouse, landing: str) -> int:
    """Archive play and scrobble pages from a landing directory and return the new page count."""

    def archive_source(source: str) -> int:
        pages = read_landed(warehouse.spark, landing, ARCHIVED_SOURCES[source])
        return archive_pages(warehouse, source, pages.dropDuplicates(["page_id"]))

    jobs = (partial(archive_source, source) for source in ARCHIVED_SOURCES)
    return sum(run_concurrently(warehouse.spark, *jobs))


def archive_pages(warehouse: Warehouse, source: str, pages: DataFrame) -> int:
    """Archive already deduplicated pages from one source and return the new page count."""
    pages_with_metadata = pages.select(
        *ARCHIVED_SOURCES[source].columns,
        F.lit(source).alias("source"),
        utc_date("fetched_at").alias("fetch_date"),
    )
    empty_archive = empty_table(warehouse.spark, RESPONSE_ARCHIVE.schema)
    archive_rows = pages_with_metadata.unionByName(
        empty_archive, allowMissingColumns=True
    )
    return warehouse.append_unseen(RESPONSE_ARCHIVE.of(source), archive_rows)


def archived_pages(
    warehouse: Warehouse,
    source: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Read a source's archived pages for replay, filtered to an inclusive UTC fetch date range."""
    if source not in ARCHIVED_SOURCES:
        raise ValueError(f"Documents of {source} are not archived")
    return (
        warehouse.read(RESPONSE_ARCHIVE.of(source))
        .where(f"fetch_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
        .select(*ARCHIVED_SOURCES[source].columns)
    )
