"""Streaming listening metrics that handle late and out-of-order plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.operators.genres import genre_play_counts
from listenlake.operators.joins import join_dimension
from listenlake.operators.periods import with_local_time
from listenlake.operators.plays import flatten_plays
from listenlake.storage import layout
from listenlake.storage.scratch import cached
from listenlake.storage.warehouse import Warehouse
from listenlake.streaming import runner
from listenlake.streaming.results import ResultTable
from listenlake.tables import Table

DAILY_ACTIVITY = Table(
    "daily_activity",
    {
        "listener_id": "bigint",
        "played_date_local": "date",
        "play_count": "bigint",
        "unique_tracks": "bigint",
        "last_played_at": "timestamp",
    },
    key=("listener_id", "played_date_local"),
)
# Per-batch partial aggregates by day and track, used for exact distinct track counts.
DAILY_TRACKS = Table(
    "daily_tracks",
    {
        "listener_id": "bigint",
        "played_date_local": "date",
        "track_id": "string",
        "batch_id": "bigint",
        "play_count": "bigint",
        "last_played_at": "timestamp",
    },
    time_column="last_played_at",
)
GENRE_COUNTS = Table(
    "genre_counts",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "genre": "string",
        "play_count": "bigint",
    },
    key=("window_start", "genre"),
)


def follow_daily_activity(
    raw_plays: DataFrame, listeners: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain play and distinct track counts per listener and local day in ``DAILY_ACTIVITY``.

    A late play can update any day, so the full history must be retained. It is stored in a table
    clustered by date rather than in the state store, and each batch reads only the affected days.
    """
    warehouse = Warehouse(raw_plays.sparkSession, folder)
    result_table = ResultTable(raw_plays.sparkSession, folder, DAILY_ACTIVITY)
    key_cols = list(DAILY_ACTIVITY.key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        track_counts = (
            with_local_time(batch_df, listeners)
            .groupBy(*key_cols, "track_id")
            .agg(
                F.count("*").alias("play_count"),
                F.max("played_at").alias("last_played_at"),
            )
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        with cached(track_counts):
            warehouse.append(DAILY_TRACKS, track_counts)
            # A 25-hour local day can span three UTC dates.
            dates = layout.expand_dates(
                layout.distinct_event_dates(track_counts, "last_played_at"), days=2
            )
            history_df = layout.filter_by_dates(warehouse.read(DAILY_TRACKS), dates)
            affected_df = join_dimension(
                history_df,
                track_counts.select(*key_cols).distinct(),
                key_cols,
                "left_semi",
            )
            # Deduplicate first, since a replayed batch appends the same rows again.
            daily_totals = (
                affected_df.distinct()
                .groupBy(*key_cols)
                .agg(
                    F.sum("play_count").alias("play_count"),
                    F.count_distinct("track_id").alias("unique_tracks"),
                    F.max("last_played_at").alias("last_played_at"),
                )
            )
            result_table.upsert(batch_id, daily_totals)

    plays = flatten_plays(raw_plays).select("listener_id", "played_at", "track_id")
    return runner.start(
        plays, process_batch, f"{folder}/checkpoints/{DAILY_ACTIVITY.name}", every
    )


def follow_genre_counts(
    raw_plays: DataFrame,
    artist_genres: DataFrame,
    folder: str,
    every: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain ``GENRE_COUNTS``: plays per genre in sliding windows starting at each UTC midnight.

    Plays are pre-aggregated by day, so only daily counts are expanded into the overlapping windows.
    """
    result_table = ResultTable(raw_plays.sparkSession, folder, GENRE_COUNTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        plays_with_day = batch_df.withColumn(
            "day", F.window("played_at", "1 day")["start"]
        )
        batch_counts = (
            genre_play_counts(plays_with_day, artist_genres, ["day"])
            .groupBy(F.window("day", f"{window_days} days", "1 day"), "genre")
            .agg(F.sum("play_count").alias("added"))
            .selectExpr(
                "window.start window_start", "window.end window_end", "genre", "added"
            )
        )
        previous_counts = result_table.read(before_batch=batch_id).drop("window_end")
        totals = batch_counts.join(previous_counts, list(GENRE_COUNTS.key), "left")
        result_table.upsert(
            batch_id,
            totals.withColumn(
                "play_count", F.col("added") + F.zeroifnull("play_count")
            ),
        )

    plays = flatten_plays(raw_plays).select("played_at", "artist_ids")
    return runner.start(
        plays, process_batch, f"{folder}/checkpoints/{GENRE_COUNTS.name}", every
    )
