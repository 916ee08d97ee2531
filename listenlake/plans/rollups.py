"""Small rollup tables that let readers avoid scanning the large source tables."""

from pyspark.sql import functions as F

from listenlake.operators.joins import upsert
from listenlake.operators.plays import flatten_plays
from listenlake.reports.ledger import run_ledger
from listenlake.reports.sketches import daily_summaries
from listenlake.storage import layout
from listenlake.storage.increments import Increment
from listenlake.storage.warehouse import Warehouse
from listenlake.tables import DAILY_SUMMARIES, RAW_PLAYS, RUN_EVENTS, RUN_LEDGER


def write_run_ledger(warehouse: Warehouse) -> None:
    """Aggregate the run log to one row per run and overwrite the ledger table."""
    warehouse.replace(RUN_LEDGER, run_ledger(warehouse.read(RUN_EVENTS)))


def update_daily_summaries(warehouse: Warehouse) -> int:
    """Recompute the summaries for dates with new plays and return the number of those dates.

    The affected dates come from raw files added since the last update. No other dates are read.
    """
    increment = Increment(warehouse, RAW_PLAYS, DAILY_SUMMARIES)
    if not increment:
        return 0
    has_track_name = F.col("track.name").isNotNull()
    dates = layout.distinct_event_dates(
        increment.read().where(has_track_name), RAW_PLAYS.time_column
    )
    if dates:
        raw_plays = layout.filter_by_dates(
            warehouse.read(RAW_PLAYS).where(has_track_name), dates
        )
        updates = daily_summaries(flatten_plays(raw_plays))
        existing = warehouse.read(DAILY_SUMMARIES)
        warehouse.replace(
            DAILY_SUMMARIES, upsert(existing, updates, DAILY_SUMMARIES.key)
        )
    increment.commit()
    return len(dates)
