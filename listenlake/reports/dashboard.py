"""Queries for the listening dashboard panels.

Panels expect pre-filtered plays: apply ``with_local_time`` for the time zone and period, plus any
filters, once for all panels. Pass ``by=("listener_id",)`` for per-listener results. Every top-k
list has a deterministic total order, with strings compared by code point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.times import format_russian_datetime
from listenlake.operators.genres import LIST_SEPARATOR, genre_label, genre_list
from listenlake.operators.joins import join_dimension
from listenlake.operators.ranking import top_k
from listenlake.reports.views import (
    artist_stats,
    genre_stats,
    play_count,
    unique_tracks,
)


def filter_by_artist(plays: DataFrame, artist_name: str) -> DataFrame:
    """Filter to plays that credit ``artist_name`` (exact match)."""
    return plays.where(F.array_contains("artist_names", artist_name))


def date_bounds(local_plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first and last local play dates, which bound the selectable period."""
    return local_plays.groupBy(*by).agg(
        F.min("played_date_local").alias("first_play_date"),
        F.max("played_date_local").alias("last_play_date"),
    )


def period_summary(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the summary metrics, excluding plays with no credited artist."""
    credits = F.posexplode("artist_names").alias("credit", "artist_name")
    return (
        plays.select(*by, "played_at", "track_id", credits)
        .groupBy(*by)
        .agg(
            F.count_if(F.col("credit") == 0).alias("total_plays"),
            unique_tracks(),
            F.count_distinct("artist_name").alias("unique_artists"),
            F.min("played_at").alias("first_play"),
            F.max("played_at").alias("last_play"),
        )
    )


def period_daily(local_plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count plays per local date; dates without plays are omitted."""
    return local_plays.groupBy(*by, "played_date_local").agg(play_count())


def period_hourly(local_plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count plays per local hour of day; hours without plays are omitted."""
    return local_plays.groupBy(*by, "hour_local").agg(play_count())


def daily_reach(local_plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count plays, distinct tracks and distinct listeners per local date."""
    return local_plays.groupBy(*by, "played_date_local").agg(
        play_count(),
        unique_tracks(),
        F.count_distinct("listener_id").alias("listener_count"),
    )


def top_tracks(plays: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the most played tracks with ``artists`` as a string; re-releases count together."""
    tracks = _title_counts(plays, by).select(
        *by, "track_name", _artists_label(), "play_count"
    )
    return top_k(tracks, [F.desc("play_count"), "track_name", "artists"], k, by)


def top_track_credits(
    plays: DataFrame, k: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most played tracks like ``top_tracks``, keeping ``artist_names`` as an array."""
    nulls_last = F.transform("artist_names", lambda name: F.struct(name.isNull(), name))
    return top_k(
        _title_counts(plays, by),
        [F.desc("play_count"), "track_name", nulls_last],
        k,
        by,
    )


def top_artists(plays: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the most credited artist names with their distinct track counts."""
    artists = artist_stats(plays, by).select(
        *by, "artist_name", "play_count", "unique_tracks"
    )
    return top_k(
        artists, [F.desc("play_count"), F.asc_nulls_last("artist_name")], k, by
    )


def top_genres(
    plays: DataFrame, artist_genres: DataFrame, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most played genre tags."""
    return top_k(
        genre_stats(plays, artist_genres, by), [F.desc("play_count"), "genre"], k, by
    )


def recent_plays(
    local_plays: DataFrame,
    artist_genres: DataFrame,
    k: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest plays with a formatted timestamp. Tags are joined to those plays only."""
    latest = top_k(local_plays, [F.desc("played_at"), "listener_id"], k, by)
    display_columns = [
        *by,
        "position",
        "played_at_local",
        "track_name",
        "artist_names",
        "album_name",
    ]
    credits = latest.select(
        *display_columns, F.explode_outer("artist_ids").alias("artist_id")
    )
    with_genres = join_dimension(credits, artist_genres, "artist_id", "left")
    return (
        with_genres.groupBy(*display_columns)
        .agg(genre_list())
        .select(
            *by,
            "position",
            "played_at_local",
            format_russian_datetime(F.col("played_at_local")).alias("played_label"),
            "track_name",
            _artists_label(),
            "album_name",
            genre_label(),
        )
    )


def latest_raw_plays(raw_plays: DataFrame, k: int = 20) -> DataFrame:
    """Return the latest raw plays, including invalid ones, to verify that a load has landed."""
    projected = raw_plays.select(
        "listener_id",
        "played_at",
        F.col("track.name").alias("track_name"),
        F.get("track.artists.name", 0).alias("artist_name"),
    )
    return top_k(projected, [F.desc("played_at"), "listener_id"], k)


def _title_counts(plays: DataFrame, by: Sequence[str]) -> DataFrame:
    return plays.groupBy(*by, "track_name", "artist_names").agg(play_count())


def _artists_label() -> Column:
    return F.array_join("artist_names", LIST_SEPARATOR).alias("artists")
