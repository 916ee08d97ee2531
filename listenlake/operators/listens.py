"""Record linkage of listens across plays, scrobbles and export records.

The sources share no ids, spell names differently and have slight clock skew. Events are matched
by listener, by trimmed and case-folded names, and by timestamp within a tolerance.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.text import name_key
from listenlake.operators import timeline
from listenlake.operators.joins import join_dimension
from listenlake.operators.plays import primary_artist
from listenlake.service import service_names

CLOCK_TOLERANCE = timedelta(seconds=60)

_NAME_KEYS = ["track_key", "artist_key"]
_LISTENER_TRACK_KEY = ["listener_id", *_NAME_KEYS]


def stage_events(
    plays: DataFrame, scrobbles: DataFrame, export: DataFrame
) -> DataFrame:
    """Union the events of all three sources into one schema with ``source`` and ``source_key``."""
    staged_plays = plays.select(
        "listener_id",
        F.lit("play").alias("source"),
        F.unix_micros("played_at").cast("string").alias("source_key"),
        F.col("played_at").alias("listened_at"),
        "track_id",
        "track_name",
        primary_artist("artist_names").alias("artist_name"),
        "album_name",
    )
    common_cols = [
        "listener_id",
        F.col("event_key").alias("source_key"),
        "track_name",
        "artist_name",
        "album_name",
    ]
    staged_scrobbles = scrobbles.select(
        *common_cols,
        F.lit("scrobble").alias("source"),
        F.col("scrobbled_at").alias("listened_at"),
    )
    uri = F.col("track_uri")
    prefix = service_names(export.sparkSession).uri_prefix
    track_id = F.when(uri.startswith(prefix), F.substr(uri, F.lit(len(prefix) + 1)))
    staged_export = export.select(
        *common_cols,
        F.lit("export").alias("source"),
        F.col("ended_at").alias("listened_at"),
        track_id.alias("track_id"),
        "ms_played",
    )
    return staged_plays.unionByName(
        staged_scrobbles, allowMissingColumns=True
    ).unionByName(staged_export, allowMissingColumns=True)


def link_to_listens(events: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Assign each staged event its listen key: the normalized names and the listen's start time.

    A listen is a session of events for one listener and track, each within the clock tolerance of
    the previous one. Sessionization writes the keyed events once, to ``staging_dir`` or to scratch
    space.
    """
    keyed = _with_name_keys(events).drop("track_name", "artist_name", "album_name")
    sessionized = timeline.with_session_starts(
        keyed, _LISTENER_TRACK_KEY, "listened_at", CLOCK_TOLERANCE, staging_dir
    )
    return sessionized.withColumn("listened_at", F.col("session_start")).drop(
        "session_start"
    )


def summarize_listens(linked_events: DataFrame) -> DataFrame:
    """Aggregate linked events to one row per listen, with an event count for each source."""
    source_counts = (
        F.count_if(F.col("source") == source).alias(f"{source}_events")
        for source in ("play", "scrobble", "export")
    )
    return linked_events.groupBy(*_LISTENER_TRACK_KEY, "listened_at").agg(
        *source_counts,
        F.min(F.when(F.col("source") == "play", F.col("track_id"))).alias("track_id"),
        F.max("ms_played").alias("ms_played"),
    )


def keyed_plays(plays: DataFrame) -> DataFrame:
    """Select the join keys, timestamp and track id of plays that have an artist."""
    with_artist = plays.withColumn("artist_name", primary_artist("artist_names")).where(
        "artist_name IS NOT NULL"
    )
    return _with_name_keys(with_artist).select(
        *_LISTENER_TRACK_KEY, "played_at", "track_id"
    )


def keyed_scrobbles(scrobbles: DataFrame) -> DataFrame:
    """Select the join keys, event key and timestamp of each scrobble."""
    return _with_name_keys(scrobbles).select(
        *_LISTENER_TRACK_KEY, "event_key", "scrobbled_at"
    )


def match_scrobbles_to_plays(scrobbles: DataFrame, plays: DataFrame) -> DataFrame:
    """Match each scrobble to the nearest play of its track, if any, and add the clock offset."""
    matched = timeline.join_nearest(
        keyed_scrobbles(scrobbles),
        keyed_plays(plays),
        _LISTENER_TRACK_KEY,
        "scrobbled_at",
        "played_at",
        CLOCK_TOLERANCE,
    )
    offset = (F.unix_micros("scrobbled_at") - F.unix_micros("played_at")).alias(
        "offset_us"
    )
    return matched.select(
        "listener_id", "event_key", "scrobbled_at", "played_at", "track_id", offset
    )


def link_scrobbles(plays: DataFrame, scrobbles: DataFrame) -> DataFrame:
    """Return all pairs of a keyed play and a keyed scrobble that may be the same listen.

    Adding a time bucket to the join key avoids a Cartesian product of the plays and scrobbles of
    a frequently repeated track.
    """
    play_bucket = timeline.bucket_of("played_at", CLOCK_TOLERANCE)
    candidate_buckets = timeline.buckets_within("scrobbled_at", CLOCK_TOLERANCE)
    return (
        plays.withColumn("bucket", play_bucket)
        .join(
            scrobbles.withColumn("bucket", F.explode(candidate_buckets)),
            [*_LISTENER_TRACK_KEY, "bucket"],
        )
        .where(timeline.within("played_at", "scrobbled_at", CLOCK_TOLERANCE))
        .select("listener_id", "played_at", "event_key", "scrobbled_at", "track_id")
    )


def resolve_scrobble_tracks(scrobbles: DataFrame, plays: DataFrame) -> DataFrame:
    """Resolve scrobble names to their most played track and artist ids across all listeners."""
    resolved = join_dimension(
        _with_name_keys(scrobbles), _most_frequent_ids(plays), _NAME_KEYS, "left"
    )
    candidate_count = F.zeroifnull("candidates").alias("candidates")
    return resolved.select(
        "listener_id", "event_key", "track_id", "artist_id", candidate_count
    )


def genre_listen_counts(
    listens: DataFrame, plays: DataFrame, tags: DataFrame
) -> DataFrame:
    """Count deduplicated listens per genre across all sources, and those with no play event.

    Scrobbles and exports include only the primary artist, so regardless of source, a listen uses
    the tags of the most played primary artist for its name keys.
    """
    track_counts = listens.groupBy(*_NAME_KEYS).agg(
        F.count("*").alias("listens"),
        F.count_if(F.col("play_events") == 0).alias("missed"),
    )
    return (
        join_dimension(
            track_counts.join(_most_frequent_ids(plays), _NAME_KEYS), tags, "artist_id"
        )
        .groupBy("genre")
        .agg(
            F.sum("listens").alias("listen_count"),
            F.sum("missed").alias("missed_by_plays"),
        )
    )


def _most_frequent_ids(plays: DataFrame) -> DataFrame:
    """Return the most played ids and the number of ``candidates`` for each pair of name keys."""
    identified_plays = plays.select(
        "track_id",
        "track_name",
        primary_artist("artist_ids").alias("artist_id"),
        primary_artist("artist_names").alias("artist_name"),
    ).dropna()
    play_counts = (
        _with_name_keys(identified_plays)
        .groupBy(*_NAME_KEYS, "track_id", "artist_id")
        .count()
    )
    most_frequent = play_counts.groupBy(*_NAME_KEYS).agg(
        F.min(F.struct(-F.col("count"), "track_id", "artist_id")).alias("best"),
        F.count("*").alias("candidates"),
    )
    return most_frequent.select(
        *_NAME_KEYS, "best.track_id", "best.artist_id", "candidates"
    )


def _with_name_keys(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "track_key": name_key(F.col("track_name")),
            "artist_key": name_key(F.col("artist_name")),
        }
    )
