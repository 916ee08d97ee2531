"""Reconcile plays, scrobbles and export records into canonical listens, preserving lineage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.execution import run_concurrently
from listenlake.operators.listens import (
    link_to_listens,
    stage_events,
    summarize_listens,
)
from listenlake.operators.plays import accepted_plays
from listenlake.storage.increments import Increment
from listenlake.storage.scratch import workspace
from listenlake.storage.warehouse import Warehouse
from listenlake.tables import (
    CANONICAL_LISTENS,
    LISTEN_LINKS,
    RAW_EXPORT,
    RAW_PLAYS,
    RAW_SCROBBLES,
    STAGED_LISTENS,
)

_SOURCES = (RAW_PLAYS, RAW_SCROBBLES, RAW_EXPORT)


def stage_listens(warehouse: Warehouse) -> int:
    """Append new events from all sources to the staging table and return the number inserted."""
    increments = [Increment(warehouse, source, STAGED_LISTENS) for source in _SOURCES]
    if not any(increments):
        return 0
    inserted_count = warehouse.append_unseen(
        STAGED_LISTENS, _stage_source_events(*(inc.read() for inc in increments))
    )
    run_concurrently(warehouse.spark, *(increment.commit for increment in increments))
    return inserted_count


def build_canonical_listens(warehouse: Warehouse) -> None:
    """Write the canonical listens table and the table linking each source event to its listen.

    Both are overwritten rather than appended to, because a late-arriving event can shift or merge
    listens. Nothing is written if no source has new data.
    """
    increments = [
        Increment(warehouse, source, CANONICAL_LISTENS) for source in _SOURCES
    ]
    if not any(increments):
        return
    with workspace(warehouse.spark) as work_dir:
        events = _stage_source_events(*map(warehouse.read, _SOURCES))
        warehouse.replace(LISTEN_LINKS, link_to_listens(events, f"{work_dir}/events"))
    warehouse.replace(
        CANONICAL_LISTENS, summarize_listens(warehouse.read(LISTEN_LINKS))
    )
    run_concurrently(warehouse.spark, *(increment.commit for increment in increments))


def listen_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return each listen with counts of its ``new_events`` and the ``earlier_listens`` it contains.

    Events are append-only, so each previous listen is fully contained in the latest current listen
    of the same track that starts at or before it. This avoids an event-level comparison.
    """
    *track_key, start_col = CANONICAL_LISTENS.key
    value_columns = [
        name for name in current.columns if name not in CANONICAL_LISTENS.key
    ]
    event_count = F.expr("play_events + scrobble_events + export_events")
    previous_counts = previous.select(
        *track_key, start_col, event_count.alias("earlier_events")
    )
    is_current = F.col("earlier_events").isNull()
    current_start = F.max(F.when(is_current, F.col(start_col))).over(
        Window.partitionBy(*track_key).orderBy(start_col)
    )
    return (
        current.unionByName(previous_counts, allowMissingColumns=True)
        .withColumn(start_col, current_start)
        .groupBy(*track_key, start_col)
        .agg(
            *(F.max(name).alias(name) for name in value_columns),
            (F.sum(event_count) - F.zeroifnull(F.sum("earlier_events"))).alias(
                "new_events"
            ),
            F.count("earlier_events").alias("earlier_listens"),
        )
    )


def _stage_source_events(
    raw_plays: DataFrame, scrobbles: DataFrame, export: DataFrame
) -> DataFrame:
    return stage_events(accepted_plays(raw_plays), scrobbles, export)
