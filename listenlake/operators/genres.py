"""Derive play genres from artist tags.

A play's genres are the distinct tags of all its artists. They depend only on its line-up (the list
of credited artist ids), and there are far fewer line-ups than plays. Tags are therefore resolved
per line-up, which avoids shuffling plays just to deduplicate tags.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.operators.joins import join_dimension
from listenlake.operators.plays import explode_artist_ids

# Display separator for lists of names, and the placeholder for plays without tags.
LIST_SEPARATOR = ", "
NO_GENRES = "—"


def genre_list() -> Column:
    """Aggregate the distinct tags of an artist or line-up into a sorted array."""
    return F.sort_array(F.collect_set("genre")).alias("genres")


def tag_sets(artist_genres: DataFrame) -> DataFrame:
    """Return each tagged artist's ``genres`` as a sorted array."""
    return artist_genres.groupBy("artist_id").agg(genre_list())


def with_genres(df: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Add ``genres``, the sorted distinct tags of ``artist_ids``; null if there are none."""
    lineup_artists = (
        df.select("artist_ids").distinct().select("artist_ids", explode_artist_ids())
    )
    tagged_artists = join_dimension(lineup_artists, artist_genres, "artist_id")
    lineup_genres = tagged_artists.groupBy("artist_ids").agg(genre_list())
    return join_dimension(df, lineup_genres, "artist_ids", "left")


def genre_label() -> Column:
    """Format the ``genres`` array as a display string."""
    label = F.when(F.array_size("genres") > 0, F.array_join("genres", LIST_SEPARATOR))
    return label.otherwise(NO_GENRES).alias("genres")


def play_genres(plays: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Return one row per play and distinct genre."""
    tagged_plays = with_genres(plays, artist_genres)
    return tagged_plays.select(
        "listener_id", "played_at", F.explode("genres").alias("genre")
    )


def play_genre_labels(plays: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Return one row per play, with its genres formatted as a display string."""
    return with_genres(plays, artist_genres).select(
        "listener_id", "played_at", genre_label()
    )


def genre_play_counts(
    plays: DataFrame, artist_genres: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count plays by ``group_cols`` and genre in a single pass over the plays."""
    lineup_counts = plays.groupBy(*group_cols, "artist_ids").agg(
        F.count("*").alias("play_count")
    )
    return (
        join_dimension(
            lineup_counts.select("*", explode_artist_ids()), artist_genres, "artist_id"
        )
        .select(*group_cols, "artist_ids", "genre", "play_count")
        .distinct()
        .groupBy(*group_cols, "genre")
        .agg(F.sum("play_count").alias("play_count"))
    )


def filter_by_genre(
    plays: DataFrame, artist_genres: DataFrame, genre: str
) -> DataFrame:
    """Keep plays where at least one artist is tagged with ``genre``."""
    tagged_plays = with_genres(plays, artist_genres.where(F.col("genre") == genre))
    return tagged_plays.where(F.col("genres").isNotNull()).select(*plays.columns)
