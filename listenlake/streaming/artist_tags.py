"""Streaming cache of artist tags, updated from incoming lookups."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listenlake.execution import run_concurrently
from listenlake.plans.enrich import store_tags
from listenlake.plans.quarantine import quarantine
from listenlake.sources.lookups import deduplicate_lookups, inspect_lookups
from listenlake.storage.scratch import cached
from listenlake.storage.warehouse import Warehouse
from listenlake.streaming import runner
from listenlake.streaming.results import ResultTable
from listenlake.tables import ARTIST_LOOKUPS, Table

ARTIST_TAGS = Table(
    "artist_tags",
    {
        "artist_id": "string",
        "lookup_id": "bigint",
        "artist_name": "string",
        "fetched_at": "timestamp",
        "genres": "array<string>",
    },
    key=("artist_id",),
)


def follow_artist_tags(
    lookups: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``ARTIST_TAGS`` and the warehouse tag table in ``folder``."""
    warehouse = Warehouse(lookups.sparkSession, folder)
    cache = ResultTable(warehouse.spark, folder, ARTIST_TAGS)
    process_batch = partial(apply_lookups, warehouse, cache)
    return runner.start(
        lookups, process_batch, f"{folder}/checkpoints/{ARTIST_TAGS.name}", every
    )


def apply_lookups(
    warehouse: Warehouse, cache: ResultTable, lookups: DataFrame, batch_id: int
) -> None:
    """Upsert the tags from one micro-batch of lookups and quarantine failed lookups.

    Cached and new lookups are deduplicated together using a fixed precedence, so the result is
    independent of arrival order.
    """
    with cached(inspect_lookups(lookups)) as parsed:
        artist_ids = parsed.where("genres IS NOT NULL").select("artist_id").distinct()
        existing = cache.read(before_batch=batch_id, among=artist_ids)
        with cached(
            deduplicate_lookups(parsed.select(*existing.columns).union(existing))
        ) as deduped:
            run_concurrently(
                warehouse.spark,
                lambda: cache.upsert(batch_id, deduped),
                lambda: store_tags(warehouse, deduped),
                lambda: quarantine(warehouse, parsed, ARTIST_LOOKUPS),
            )
