"""Completeness checks for the stored history: source coverage, cursor drift and poll gaps."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.times import to_micros, utc_date
from listenlake.operators.listens import CLOCK_TOLERANCE
from listenlake.operators.timeline import with_history
from listenlake.storage.scratch import materialize
from listenlake.tables import PLAY_SOURCE, SCROBBLE_SOURCE

# Maximum number of plays that the streaming service returns per poll.
POLL_LIMIT = 50


def event_times(
    raw_plays: DataFrame, scrobbles: DataFrame, export: DataFrame
) -> DataFrame:
    """Union the raw tables as ``listener_id``, ``source``, ``event_at`` and ``ingested_at``."""
    sources = (
        ("play", raw_plays, "played_at"),
        ("scrobble", scrobbles, "scrobbled_at"),
        ("export", export, "ended_at"),
    )
    source_dfs = (
        df.selectExpr(
            "listener_id",
            f"'{name}' AS source",
            f"{time_column} AS event_at",
            "ingested_at",
        )
        for name, df, time_column in sources
    )
    return reduce(DataFrame.unionByName, source_dfs)


def source_coverage(events: DataFrame) -> DataFrame:
    """Count events by source and active days without plays, per listener and UTC month.

    ``events`` is the output of ``event_times``.
    """
    sources = ("play", "scrobble", "export")
    daily_counts = events.groupBy("listener_id", utc_date("event_at").alias("day")).agg(
        *(F.count_if(F.col("source") == source).alias(source) for source in sources)
    )
    return daily_counts.groupBy(
        "listener_id", F.trunc("day", "month").alias("month_start")
    ).agg(
        *(F.sum(source).alias(f"{source}_count") for source in sources),
        F.count("*").alias("active_days"),
        F.count_if(F.col("play") == 0).alias("days_without_plays"),
    )


def cursor_drift(
    cursors: DataFrame, raw_plays: DataFrame, scrobbles: DataFrame
) -> DataFrame:
    """Compare each cursor with the latest stored event time.

    A cursor that is ahead skips data; one that is behind rereads it.
    """

    def get_high_watermarks(
        df: DataFrame, stream_name: str, time_column: str
    ) -> DataFrame:
        latest = df.groupBy("listener_id").agg(
            F.max(time_column).alias("newest_stored_at")
        )
        return latest.withColumn("stream_name", F.lit(stream_name))

    watermarks = get_high_watermarks(raw_plays, PLAY_SOURCE, "played_at").unionByName(
        get_high_watermarks(scrobbles, SCROBBLE_SOURCE, "scrobbled_at")
    )
    cursor_at = F.col("cursor_at")
    stored_at = F.col("newest_stored_at")
    state = (
        F.when(cursor_at.isNull(), "missing")
        .when(stored_at.isNull(), "no_events")
        .when(cursor_at < stored_at, "behind")
        .when(cursor_at > stored_at, "ahead")
        .otherwise("current")
    )
    return (
        cursors.where(F.col("stream_name").isin(PLAY_SOURCE, SCROBBLE_SOURCE))
        .select("listener_id", "stream_name", F.col("played_at").alias("cursor_at"))
        .join(watermarks, ["listener_id", "stream_name"], "full_outer")
        .withColumn("state", state)
    )


def poll_gaps(raw_plays: DataFrame, scrobbles: DataFrame) -> DataFrame:
    """Return the gap in plays before each poll and the number of scrobbles in that gap.

    Scrobbles within ``CLOCK_TOLERANCE`` of either bound are excluded. A full poll after a gap with
    scrobbles means that plays were lost to the poll limit.
    """
    polls = raw_plays.groupBy("listener_id", "ingested_at").agg(
        F.count("*").alias("stored_plays"), F.min("played_at").alias("gap_end")
    )
    play_times = raw_plays.selectExpr(
        "listener_id", "played_at gap_end", "played_at gap_start"
    )
    gaps = materialize(
        with_history(
            polls, play_times, ["listener_id"], "gap_end", {"gap_start": F.max}
        )
    )

    # The count in a gap is the cumulative count at its upper bound minus that at its lower bound.
    def make_bound(time_column: str, offset: timedelta, sign: int):
        timestamp = F.timestamp_micros(F.unix_micros(time_column) + to_micros(offset))
        return F.struct(timestamp.alias("scrobbled_at"), F.lit(sign).alias("sign"))

    lower = make_bound("gap_start", CLOCK_TOLERANCE + timedelta(microseconds=1), -1)
    upper = make_bound("gap_end", -CLOCK_TOLERANCE, 1)
    bounds = gaps.select("*", F.inline(F.array(lower, upper))).where(
        "scrobbled_at IS NOT NULL"
    )
    scrobble_counts = scrobbles.groupBy("listener_id", "scrobbled_at").count()
    cumulative_counts = with_history(
        bounds, scrobble_counts, ["listener_id"], "scrobbled_at", {"count": F.sum}
    )
    scrobbles_in_gap = F.greatest(F.sum(F.col("sign") * F.col("count")), F.lit(0))
    return (
        cumulative_counts.groupBy(*gaps.columns)
        .agg(scrobbles_in_gap.alias("scrobbles_in_gap"))
        .select(
            "listener_id",
            "ingested_at",
            "stored_plays",
            (F.col("stored_plays") >= POLL_LIMIT).alias("is_full"),
            "gap_start",
            "gap_end",
            "scrobbles_in_gap",
        )
    )
