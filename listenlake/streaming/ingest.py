"""Streaming ingestion from a landing folder."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listenlake.plans.feeds import Feed
from listenlake.plans.ingest import load
from listenlake.sources.landing import stream_landed
from listenlake.storage.warehouse import Warehouse
from listenlake.streaming import runner

logger = logging.getLogger(__name__)


def follow_landing(
    warehouse: Warehouse,
    landing: str,
    feed: Feed,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that runs a feed's load pipeline on each micro-batch of landed documents.

    Events are deduplicated against the raw table rather than within a watermark, so backfills of
    any age are stored and replaying a batch is idempotent.
    """

    def load_batch(documents: DataFrame, batch_id: int) -> None:
        logger.info(
            "Batch %d of %s: %s",
            batch_id,
            feed.source,
            load(warehouse, feed, documents),
        )

    documents = stream_landed(warehouse.spark, landing, feed.landed, files_per_batch)
    checkpoint = f"{warehouse.folder}/checkpoints/{feed.source}"
    return runner.start(documents, load_batch, checkpoint, every)
