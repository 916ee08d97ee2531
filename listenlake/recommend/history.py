"""Recommendations based only on listening history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.sets import set_digest
from listenlake.functions.text import distinct_values
from listenlake.functions.times import elapsed
from listenlake.operators.joins import join_dimension
from listenlake.operators.plays import artist_play_counts, primary_artist
from listenlake.operators.ranking import top_k, with_rank
from listenlake.operators.shelves import join_unheard_candidates
from listenlake.storage.scratch import materialize

# Minimum play count for a track or artist to qualify as a listener's favourite.
MIN_FAVOURITE_PLAYS = 3


def favourite_artists(plays: DataFrame) -> DataFrame:
    """Return each listener's favourite ``artist_id`` values with their ``play_count``."""
    counts = artist_play_counts(plays, ["listener_id"])
    return counts.where(F.col("play_count") >= MIN_FAVOURITE_PLAYS)


def heard_albums(plays: DataFrame) -> DataFrame:
    """Return the distinct non-null ``listener_id`` and ``album_id`` pairs."""
    return plays.select("listener_id", "album_id").dropna().distinct()


def rank_albums(
    albums: DataFrame, heard: DataFrame, partition_column: str
) -> DataFrame:
    """Add ``album_listeners`` and a ``rank`` by that count within ``partition_column``."""
    listener_counts = heard.groupBy("album_id").agg(
        F.count("*").alias("album_listeners")
    )
    order = [F.desc("album_listeners"), "album_id"]
    return with_rank(
        join_dimension(albums, listener_counts, "album_id"), order, [partition_column]
    )


def listen_again(plays: DataFrame, k: int = 10, min_days: int = 30) -> DataFrame:
    """Return favourite tracks and artists unplayed for ``min_days`` at the listener's last play."""
    items = F.posexplode(F.concat(F.array("track_id"), distinct_values("artist_ids")))
    kind = F.when(F.col("pos") == 0, "track").otherwise("artist")
    favourites = (
        plays.select("listener_id", "played_at", items.alias("pos", "item_id"))
        .where(F.col("item_id").isNotNull())
        .groupBy("listener_id", kind.alias("kind"), "item_id")
        .agg(
            F.count("*").alias("play_count"), F.max("played_at").alias("last_played_at")
        )
        .where(F.col("play_count") >= MIN_FAVOURITE_PLAYS)
    )
    last_play_times = plays.groupBy("listener_id").agg(
        F.max("played_at").alias("latest")
    )
    days_since = elapsed("last_played_at", "latest", timedelta(days=1)).cast("int")
    inactive_favourites = (
        join_dimension(favourites, last_play_times, "listener_id")
        .withColumn("days_since", days_since)
        .where(F.col("days_since") >= min_days)
        .drop("latest")
    )
    order = [F.desc("play_count"), "last_played_at", "item_id"]
    return top_k(inactive_favourites, order, k, ["listener_id", "kind"])


def unheard_albums(plays: DataFrame, k: int = 10) -> DataFrame:
    """Recommend unheard albums whose primary artist is one of the listener's favourites."""
    heard = materialize(heard_albums(plays))
    artist_albums = (
        plays.select(primary_artist("artist_ids").alias("artist_id"), "album_id")
        .dropna()
        .distinct()
    )
    ranked_albums = rank_albums(artist_albums, heard, "artist_id")
    candidates = join_unheard_candidates(
        favourite_artists(plays), ranked_albums, heard, "artist_id", "album_id", k
    )
    albums = candidates.groupBy("listener_id", "album_id").agg(
        F.min_by("artist_id", F.struct(-F.col("play_count"), "artist_id")).alias(
            "artist_id"
        ),
        F.max("play_count").alias("artist_plays"),
        F.max("album_listeners").alias("album_listeners"),
    )
    order = [F.desc("artist_plays"), F.desc("album_listeners"), "album_id"]
    return top_k(albums, order, k, ["listener_id"])


def co_listened_artists(
    plays: DataFrame, k: int = 10, fan_percent: int = 2, min_shared_fans: int = 2
) -> DataFrame:
    """For each artist, return the top ``k`` other artists by number of shared fans.

    A fan is a listener with at least ``fan_percent`` percent of plays crediting the artist. This
    also bounds the self-join: only about ``100 / fan_percent`` line-ups qualify per listener.
    Artists with identical fan sets, such as those on one long credit list, are joined as one group
    (``circle``). Ties break on artist id, so only a group's smallest ids can be recommended.
    """
    totals = plays.groupBy("listener_id").agg(F.count("*").alias("all_plays"))
    fans = materialize(
        join_dimension(
            artist_play_counts(plays, ["listener_id"]), totals, "listener_id"
        )
        .where(F.col("play_count") * 100 >= F.col("all_plays") * fan_percent)
        .select("listener_id", "artist_id")
    )
    artists = materialize(
        fans.groupBy("artist_id")
        .agg(F.count("*").alias("fans"), set_digest("listener_id").alias("circle"))
        .where(F.col("fans") >= min_shared_fans)
    )
    # Keep k + 1 rows to allow for the self-match, which is filtered out at the end.
    candidates = top_k(artists, ["artist_id"], k + 1, ["circle"])
    group_fans = join_dimension(fans, candidates.where("position = 1"), "artist_id")
    group_fans = group_fans.select("listener_id", "circle")
    cooccurrences = (
        join_dimension(
            group_fans, group_fans.toDF("listener_id", "other_circle"), "listener_id"
        )
        .groupBy("circle", "other_circle")
        .agg(F.count("*").alias("shared_fans"))
        .where(F.col("shared_fans") >= min_shared_fans)
    )
    other_artists = candidates.selectExpr(
        "circle other_circle", "artist_id other_artist_id", "fans others"
    )
    order = [F.desc("shared_fans"), "other_artist_id"]
    neighbours = top_k(
        join_dimension(cooccurrences, other_artists, "other_circle"),
        order,
        k + 1,
        ["circle"],
    )
    pairs = join_dimension(artists, neighbours, "circle").selectExpr(
        "artist_id",
        "other_artist_id",
        "shared_fans",
        "shared_fans / sqrt(fans * others) affinity",
    )
    return top_k(pairs.where("artist_id != other_artist_id"), order, k, ["artist_id"])
