"""Incremental fetch cursors that track the latest event time per listener and source.

A cursor tells a fetcher where to resume. It is not a Spark watermark: late events are stored no
matter how far behind the cursor they are.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.times import to_micros, floor_to_units
from listenlake.operators.joins import join_dimension
from listenlake.tables import PLAY_SOURCE, SCROBBLE_SOURCE

# Timestamp resolution of each source. Consecutive fetches overlap by one unit to avoid missing
# other events that fall in the same unit as the cursor.
OVERLAPS = {
    PLAY_SOURCE: timedelta(milliseconds=1),
    SCROBBLE_SOURCE: timedelta(seconds=1),
}


def compute_cursor_updates(
    cursors: DataFrame, events: DataFrame, stream_name: str, run_time: datetime
) -> DataFrame:
    """Return new cursor rows for listeners with no cursor or with events strictly after it.

    ``events`` has ``listener_id`` and ``event_at``, with any number of rows per listener.
    """
    latest_events = events.groupBy("listener_id").agg(
        F.max("event_at").alias("event_at")
    )
    current = cursors.where(F.col("stream_name") == stream_name).select(
        "listener_id", "played_at"
    )
    return (
        latest_events.where(F.col("event_at").isNotNull())
        .join(current, "listener_id", "left")
        .where("played_at IS NULL OR event_at > played_at")
        .select(
            "listener_id",
            F.lit(stream_name).alias("stream_name"),
            F.col("event_at").alias("played_at"),
            F.lit(run_time).alias("updated_at"),
        )
    )


def fetch_bounds(cursors: DataFrame, stream_name: str) -> DataFrame:
    """Return ``since``, the lower bound of the next fetch, for each listener with a cursor."""
    unit = OVERLAPS[stream_name]
    since_units = F.greatest(
        floor_to_units(F.unix_micros("played_at"), unit) - 1, F.lit(0)
    )
    return cursors.where(F.col("stream_name") == stream_name).select(
        "listener_id", F.timestamp_micros(since_units * to_micros(unit)).alias("since")
    )


def next_fetches(listeners: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the ``since`` bound per listener and polled source; null means a full fetch."""
    plays, scrobbles = (
        listeners.join(
            fetch_bounds(cursors, stream_name), "listener_id", "full_outer"
        ).select("listener_id", F.lit(stream_name).alias("stream_name"), "since")
        for stream_name in OVERLAPS
    )
    return plays.unionByName(scrobbles)


def filter_since_cursor(
    events: DataFrame, cursors: DataFrame, stream_name: str
) -> DataFrame:
    """Keep events with ``event_at >= since``, and all events of listeners without a cursor."""
    joined = join_dimension(
        events, fetch_bounds(cursors, stream_name), "listener_id", "left"
    )
    return joined.where("since IS NULL OR event_at >= since")
