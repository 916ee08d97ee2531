"""The listening mart: an append-only table with one flat, typed row per play."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.execution import run_concurrently
from listenlake.operators.periods import invalid_zones
from listenlake.operators.plays import flatten_plays, with_reject_reason
from listenlake.plans.quarantine import require_valid
from listenlake.storage import layout
from listenlake.storage.increments import Increment
from listenlake.storage.warehouse import Warehouse
from listenlake.tables import INVALID_ZONES, LISTENERS, PLAYS, RAW_PLAYS, REJECTED_PLAYS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MartReport:
    """Summary counts for one mart refresh."""

    inserted: int
    rejected: int
    invalid_zones: int


def refresh_mart(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    *,
    ingested_before: datetime | None = None,
    strict: bool = False,
) -> MartReport:
    """Append new raw plays to the mart, including late arrivals, and quarantine invalid ones.

    Reads only the raw files added since the last refresh, and only the mart keys for the dates
    those files cover.

    Args:
        run_time: Timestamp for new rows. Defaults to the current time.
        ingested_before: Defer raw rows ingested at or after this time to a later refresh.
        strict: Fail before any write if a new play is invalid.
    """
    run_time = run_time or datetime.now(UTC)
    increment = Increment(warehouse, RAW_PLAYS, PLAYS)
    if not increment:
        return MartReport(0, 0, report_invalid_zones(warehouse))
    raw_plays = increment.read()
    event_dates = layout.distinct_event_dates(raw_plays, RAW_PLAYS.time_column)
    if ingested_before:
        raw_plays = raw_plays.where(F.col("ingested_at") < ingested_before)

    validated = with_reject_reason(raw_plays)
    plays = flatten_plays(validated.where(F.col("reject_reason").isNull()))
    plays = plays.withColumn("transformed_at", F.lit(run_time))
    rejects = warehouse.unseen(
        REJECTED_PLAYS, rejected_plays(validated), dates=event_dates
    )
    if strict:
        require_valid(rejects, *REJECTED_PLAYS.key)
    report = MartReport(
        *run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                PLAYS, warehouse.unseen(PLAYS, plays, dates=event_dates)
            ),
            lambda: warehouse.append(REJECTED_PLAYS, rejects),
            lambda: report_invalid_zones(warehouse),
        )
    )
    if not ingested_before:
        increment.commit()
    logger.info("Refreshed the mart: %s", report)
    return report


def rejected_plays(validated: DataFrame) -> DataFrame:
    """Return the raw plays that have a ``reject_reason``, with their available data as JSON."""
    payload = F.coalesce("payload", F.to_json(F.struct("track_id", "track")))
    return validated.where(F.col("reject_reason").isNotNull()).select(
        *REJECTED_PLAYS.key, "reject_reason", payload.alias("payload")
    )


def report_invalid_zones(warehouse: Warehouse) -> int:
    """Refresh the table of listeners with an invalid time zone and return their count.

    These listeners are excluded from local-time reports.
    """
    current = invalid_zones(warehouse.read(LISTENERS))
    stored = warehouse.read(INVALID_ZONES)
    combined = current.withColumn("now", F.lit(1)).unionByName(
        stored.withColumn("now", F.lit(0))
    )
    invalid_count, changed_count = (
        combined.groupBy(*INVALID_ZONES.columns)
        .agg(F.max("now").alias("now"), F.count("*").alias("sides"))
        .agg(F.count_if(F.col("now") == 1), F.count_if(F.col("sides") == 1))
        .first()
    )
    if changed_count:
        warehouse.replace(INVALID_ZONES, current)
    return invalid_count
