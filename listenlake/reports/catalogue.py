"""Album, recording and artist reports derived from listening history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.text import casefold, distinct_values, name_key, non_empty
from listenlake.operators.graph import connect_members
from listenlake.operators.joins import join_dimension
from listenlake.operators.plays import primary_artist
from listenlake.operators.ranking import first_per_key
from listenlake.reports.views import play_count, played_bounds, unique_tracks
from listenlake.storage.scratch import materialize


def album_stats(plays: DataFrame) -> DataFrame:
    """Aggregate plays, distinct tracks, distinct listeners and duration per album.

    The album name and release year come from its latest play.
    """
    album_plays = plays.where(F.col("album_id").isNotNull())
    metrics = album_plays.groupBy("album_id").agg(
        play_count(),
        unique_tracks(),
        F.count_distinct("listener_id").alias("listener_count"),
        F.zeroifnull(F.sum("duration_ms")).alias("total_duration_ms"),
        *played_bounds(),
    )
    latest = first_per_key(
        album_plays.select(
            "album_id", "album_name", "album_release_date", "played_at", "listener_id"
        ),
        ["album_id"],
        [-F.unix_micros("played_at"), "listener_id"],
    )
    year = F.regexp_extract("album_release_date", r"\A(?!0000)\d{4}", 0).try_cast("int")
    metadata = latest.select("album_id", "album_name", year.alias("release_year"))
    return metadata.join(metrics, "album_id")


def tag_coverage(
    plays: DataFrame, artists: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Return tagged, untagged and pending artist counts and the tagged play share per listener."""
    fetched_artists = artists.where(F.col("tags_fetched_at").isNotNull())
    tag_status = (
        artist_genres.select("artist_id", F.lit(True).alias("tagged"))
        .union(fetched_artists.select("artist_id", F.lit(False)))
        .groupBy("artist_id")
        .agg(F.bool_or("tagged").alias("tagged"))
    )
    credits = (
        plays.groupBy("listener_id", "artist_ids")
        .agg(play_count())
        .withColumn("artist_id", F.explode_outer(distinct_values("artist_ids")))
    )
    credits_with_status = materialize(
        join_dimension(credits, tag_status, "artist_id", "left")
    )
    is_tagged = F.col("tagged")

    artist_coverage = (
        credits_with_status.select("listener_id", "artist_id", "tagged")
        .distinct()
        .groupBy("listener_id")
        .agg(
            F.count_if(is_tagged).alias("tagged_artists"),
            F.count_if(~is_tagged).alias("untagged_artists"),
            (F.count("artist_id") - F.count(is_tagged)).alias("pending_artists"),
        )
    )
    tagged_plays = F.sum(F.when(is_tagged, F.col("play_count")).otherwise(0))
    play_coverage = (
        credits_with_status.groupBy("listener_id", "artist_ids", "play_count")
        .agg(F.bool_or(is_tagged).alias("tagged"))
        .groupBy("listener_id")
        .agg(
            F.sum("play_count").alias("play_count"),
            (tagged_plays / F.sum("play_count")).alias("tagged_share"),
        )
    )
    return artist_coverage.join(play_coverage, "listener_id")


def artist_name_conflicts(raw_plays: DataFrame) -> DataFrame:
    """Find artist ids with multiple names, and case-folded names shared by multiple ids."""
    credits = F.inline(F.array_distinct("track.artists")).alias(
        "artist_id", "artist_name"
    )
    pairs = materialize(
        raw_plays.select(credits)
        .dropna()
        .groupBy("artist_id", "artist_name")
        .agg(play_count())
        .withColumn("folded_name", casefold(F.col("artist_name")))
    )
    name_counts = pairs.groupBy("artist_id").agg(F.count("*").alias("names_of_id"))
    id_counts = pairs.groupBy("folded_name").agg(
        F.count_distinct("artist_id").alias("ids_of_name")
    )
    return (
        join_dimension(
            join_dimension(pairs, name_counts, "artist_id"), id_counts, "folded_name"
        )
        .where("names_of_id > 1 OR ids_of_name > 1")
        .select("artist_id", "artist_name", "names_of_id", "ids_of_name", "play_count")
    )


def recording_identity(plays: DataFrame) -> DataFrame:
    """Resolve track ids to recordings so that re-releases and renamed tracks count together.

    Track ids are linked, transitively, if any of their plays share a normalised title and primary
    artist id. The smallest track id in each connected component becomes the ``recording_id``.
    """
    signatures = materialize(
        plays.where(F.col("track_id").isNotNull())
        .groupBy(
            "track_id", "track_name", primary_artist("artist_ids").alias("artist_id")
        )
        .agg(play_count())
        .withColumn("track_name", non_empty(name_key(F.col("track_name"))))
    )
    components = connect_members(
        signatures.dropna(), ["track_name", "artist_id"], "track_id"
    )
    tracks = (
        signatures.groupBy("track_id")
        .agg(F.sum("play_count").alias("play_count"))
        .join(components, "track_id", "left")
        .withColumn("recording_id", F.coalesce("component", "track_id"))
    )
    recordings = tracks.groupBy("recording_id").agg(
        F.count("*").alias("track_count"), F.sum("play_count").alias("recording_plays")
    )
    return join_dimension(tracks, recordings, "recording_id").select(
        "track_id", "recording_id", "track_count", "recording_plays"
    )
