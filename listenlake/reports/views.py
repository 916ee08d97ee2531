"""The five core analytics views over plays, as DataFrames and as temp views for ad-hoc SQL.

``by`` adds grouping columns: ``()`` aggregates across listeners, ``("listener_id",)`` per listener.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.genres import genre_play_counts
from listenlake.operators.periods import with_local_time
from listenlake.operators.plays import current_plays
from listenlake.operators.ranking import top_k
from listenlake.storage.warehouse import Warehouse
from listenlake.tables import ARTIST_GENRES, LISTENERS, PLAYS, RAW_PLAYS, Table


def play_count() -> Column:
    """Return an aggregate expression that counts plays."""
    return F.count("*").alias("play_count")


def unique_tracks() -> Column:
    """Return a distinct track count expression. Local files have no ID and are excluded."""
    return F.count_distinct("track_id").alias("unique_tracks")


def played_bounds() -> list[Column]:
    """Return aggregate expressions for the first and last play times."""
    return [
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
    ]


def track_stats(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return play count and time range per track ID, name and artists.

    Re-releases get separate rows.
    """
    grouped = plays.groupBy(*by, "track_id", "track_name", "artist_names")
    return grouped.agg(play_count(), *played_bounds())


def artist_stats(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return play count, distinct tracks and time range per credited artist name.

    Each credit counts as a play, and artists with the same name are grouped together.
    """
    return (
        plays.select(
            *by, "played_at", "track_id", F.explode("artist_names").alias("artist_name")
        )
        .groupBy(*by, "artist_name")
        .agg(play_count(), unique_tracks(), *played_bounds())
    )


def listening_by_day(
    plays: DataFrame, zones: str | DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by time zone and local date. ``explicit_track_plays`` counts distinct tracks."""
    group_cols = [*by, "timezone_name", "played_date_local"]
    daily_track_counts = (
        with_local_time(plays, zones)
        .groupBy(*group_cols, "track_id")
        .agg(play_count(), F.bool_or("explicit").alias("explicit"))
    )
    return daily_track_counts.groupBy(*group_cols).agg(
        F.sum("play_count").alias("play_count"),
        F.count("track_id").alias("unique_tracks"),
        F.count(F.when(F.col("explicit"), F.col("track_id"))).alias(
            "explicit_track_plays"
        ),
    )


def listening_by_hour(
    plays: DataFrame, zones: str | DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate plays by time zone and local hour of day."""
    grouped = with_local_time(plays, zones).groupBy(*by, "timezone_name", "hour_local")
    return grouped.agg(play_count(), unique_tracks())


def genre_stats(
    plays: DataFrame, artist_genres: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count plays per genre tag. A tag shared by multiple artists on a play counts once."""
    return genre_play_counts(plays, artist_genres, by)


def register_views(
    plays: DataFrame, zones: str | DataFrame, artist_genres: DataFrame
) -> None:
    """Register the five ``analytics_*`` temp views for use with ``spark.sql``."""
    views = {
        "analytics_top_tracks": track_stats(plays),
        "analytics_top_artists": artist_stats(plays),
        "analytics_listening_by_day": listening_by_day(plays, zones),
        "analytics_listening_by_hour": listening_by_hour(plays, zones),
        "analytics_top_genres": genre_stats(plays, artist_genres),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def publish_views(warehouse: Warehouse) -> None:
    """Register the views over a warehouse and refresh them when its jobs write.

    Spark snapshots a view's file list at registration. Call again after a load in another process.
    """

    def refresh_views(changed_table: Table) -> None:
        if changed_table in (PLAYS, RAW_PLAYS, LISTENERS, ARTIST_GENRES):
            plays = current_plays(warehouse)
            register_views(
                plays, warehouse.read(LISTENERS), warehouse.read(ARTIST_GENRES)
            )

    refresh_views(PLAYS)
    warehouse.watch("analytics views", refresh_views)


def leaderboards(spark: SparkSession, k: int = 20) -> DataFrame:
    """Return the top tracks, top artists and hourly activity from the registered views."""

    def build_leaderboard(
        view_name: str, label_col: str, order_by: list, limit: int
    ) -> DataFrame:
        ranked = top_k(
            spark.table(view_name).withColumnRenamed(label_col, "label"),
            order_by,
            limit,
        )
        return ranked.withColumn("view_name", F.lit(view_name))

    play_count_order = [F.desc("play_count"), F.asc_nulls_last("label")]
    # The hourly view has at most 24 rows per time zone, so an unpartitioned window is safe.
    hourly_activity = spark.sql("""
        SELECT 'analytics_listening_by_hour' AS view_name,
               row_number() OVER (ORDER BY hour_local, timezone_name) AS position,
               timezone_name AS label, hour_local, play_count, unique_tracks
        FROM analytics_listening_by_hour
        """)
    leaderboard_dfs = [
        build_leaderboard("analytics_top_tracks", "track_name", play_count_order, k),
        build_leaderboard("analytics_top_artists", "artist_name", play_count_order, k),
        hourly_activity,
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), leaderboard_dfs
    )
    return combined.select(*hourly_activity.columns)
