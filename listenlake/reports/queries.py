"""Predefined read-only reports over a warehouse or a plain directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake import tables
from listenlake.operators import cursors, genres, listens, periods
from listenlake.operators import plays as play_rows
from listenlake.operators.periods import (
    DEFAULT_PERIOD,
    DEFAULT_ZONE,
    Period,
    with_local_time,
)
from listenlake.operators.plays import read_plays
from listenlake.reports import (
    catalogue,
    completeness,
    dashboard,
    ledger,
    listening_time,
    sketches,
    views,
)
from listenlake.storage.warehouse import read_table

PER_LISTENER = ("listener_id",)

# Core analytics views.


def track_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count and first and last play times for each track."""
    return views.track_stats(read_plays(spark, data_dir))


def artist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play count, distinct tracks and first and last play times per artist name."""
    return views.artist_stats(read_plays(spark, data_dir))


def listening_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by time zone and local date, using each listener's time zone."""
    return views.listening_by_day(
        read_plays(spark, data_dir), _read_listeners(spark, data_dir)
    )


def listening_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by time zone and local hour, using each listener's time zone."""
    return views.listening_by_hour(
        read_plays(spark, data_dir), _read_listeners(spark, data_dir)
    )


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per genre tag."""
    return views.genre_stats(
        read_plays(spark, data_dir), _read_artist_genres(spark, data_dir)
    )


# Play-level reports.


def filter_period(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the plays in a period with each listener's local time, date and hour."""
    local_plays = with_local_time(
        read_plays(spark, data_dir), _read_listeners(spark, data_dir), period
    )
    return local_plays.select(
        "listener_id",
        "played_at",
        "track_id",
        "track_name",
        "played_at_local",
        "played_date_local",
        "hour_local",
    )


def play_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play and credited artist."""
    return play_rows.play_artists(read_plays(spark, data_dir))


def play_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play and distinct genre tag."""
    return genres.play_genres(
        read_plays(spark, data_dir), _read_artist_genres(spark, data_dir)
    )


def play_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with its genre tags concatenated into one label."""
    return genres.play_genre_labels(
        read_plays(spark, data_dir), _read_artist_genres(spark, data_dir)
    )


def latest_raw_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest raw plays with their title and first artist."""
    return dashboard.latest_raw_plays(read_table(spark, data_dir, tables.RAW_PLAYS))


# Dashboard reports.


def date_bounds(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the earliest and latest local play dates."""
    return dashboard.date_bounds(with_local_time(read_plays(spark, data_dir), zone))


def period_summary(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Count plays, distinct tracks and distinct artists in a period."""
    return dashboard.period_summary(
        with_local_time(read_plays(spark, data_dir), zone, period)
    )


def period_daily(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Count plays per local date in a period, sorted by date."""
    local_plays = with_local_time(read_plays(spark, data_dir), zone, period)
    return dashboard.period_daily(local_plays).orderBy("played_date_local")


def period_hourly(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Count plays per local hour in a period, sorted by hour."""
    local_plays = with_local_time(read_plays(spark, data_dir), zone, period)
    return dashboard.period_hourly(local_plays).orderBy("hour_local")


def top_tracks(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the 10 most played tracks in a period."""
    return dashboard.top_tracks(
        with_local_time(read_plays(spark, data_dir), zone, period)
    )


def top_tracks_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's 20 most played tracks of all time."""
    return dashboard.top_track_credits(read_plays(spark, data_dir), by=PER_LISTENER)


def top_artists(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the 10 most played artists in a period."""
    return dashboard.top_artists(
        with_local_time(read_plays(spark, data_dir), zone, period)
    )


def top_genres(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the 10 most played genre tags in a period."""
    local_plays = with_local_time(read_plays(spark, data_dir), zone, period)
    return dashboard.top_genres(local_plays, _read_artist_genres(spark, data_dir))


def recent_plays(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return each listener's 20 latest plays in a period, with tags and a formatted timestamp."""
    local_plays = with_local_time(read_plays(spark, data_dir), zone, period)
    return dashboard.recent_plays(
        local_plays, _read_artist_genres(spark, data_dir), by=PER_LISTENER
    )


def filtered_activity(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    period: Period = DEFAULT_PERIOD,
    artist: str = "Vorlum Tevquin",
    genre: str = "driftrock",
) -> DataFrame:
    """Return daily activity in a period, filtered separately by artist and by genre."""
    local_plays = with_local_time(read_plays(spark, data_dir), zone, period)
    artist_plays = dashboard.filter_by_artist(local_plays, artist).withColumn(
        "filter_name", F.lit("artist")
    )
    genre_plays = genres.filter_by_genre(
        local_plays, _read_artist_genres(spark, data_dir), genre
    )
    combined = artist_plays.unionByName(
        genre_plays.withColumn("filter_name", F.lit("genre"))
    )
    return dashboard.daily_reach(combined, by=["filter_name"])


# Trend reports.


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skip rate and listening time per track from account exports."""
    return listening_time.track_skip_rates(
        read_table(spark, data_dir, tables.RAW_EXPORT)
    )


def monthly_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's monthly listening time from account exports."""
    return listening_time.monthly_listening_time(
        read_table(spark, data_dir, tables.RAW_EXPORT)
    )


# Catalogue reports.


def album_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play count, audience size, duration and release year for each album."""
    return catalogue.album_stats(read_plays(spark, data_dir))


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre tag coverage of each listener's history."""
    artists = read_table(spark, data_dir, tables.ARTISTS)
    return catalogue.tag_coverage(
        read_plays(spark, data_dir), artists, _read_artist_genres(spark, data_dir)
    )


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared and changed artist names, which distort name-based reports and lookups."""
    return catalogue.artist_name_conflicts(
        read_table(spark, data_dir, tables.RAW_PLAYS)
    )


def recording_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each track ID to its underlying recording."""
    return catalogue.recording_identity(read_plays(spark, data_dir))


# Cross-source comparisons.


def match_scrobbles_to_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scrobble to the nearest play of the same track."""
    scrobbles = read_table(spark, data_dir, tables.RAW_SCROBBLES)
    return listens.match_scrobbles_to_plays(scrobbles, read_plays(spark, data_dir))


def resolve_scrobble_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scrobble's track and artist names to their most likely IDs."""
    scrobbles = read_table(spark, data_dir, tables.RAW_SCROBBLES)
    return listens.resolve_scrobble_tracks(scrobbles, read_plays(spark, data_dir))


def genre_stats_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated listens per genre across all sources, and those missing from plays."""
    plays = read_plays(spark, data_dir)
    _, scrobbles, export_df = _read_raw_tables(spark, data_dir).values()
    links = listens.link_to_listens(listens.stage_events(plays, scrobbles, export_df))
    artist_genres = _read_artist_genres(spark, data_dir).distinct()
    return listens.genre_listen_counts(
        listens.summarize_listens(links), plays, artist_genres
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coverage of the three sources per listener and month."""
    return completeness.source_coverage(_read_event_times(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll with indicators that plays were missed before it."""
    raw_plays, scrobbles, _ = _read_raw_tables(spark, data_dir).values()
    return completeness.poll_gaps(raw_plays, scrobbles)


# Load monitoring.


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's 20 latest load runs."""
    return ledger.latest_runs(_build_run_ledger(spark, data_dir), by=PER_LISTENER)


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily health metrics for each load job."""
    return ledger.load_health(_build_run_ledger(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged and stored row counts per listener and job."""
    return ledger.ledger_reconciliation(
        _build_run_ledger(spark, data_dir), _read_raw_tables(spark, data_dir)
    )


def cursor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load cursor with its latest stored event."""
    raw_plays, scrobbles, _ = _read_raw_tables(spark, data_dir).values()
    load_cursors = read_table(spark, data_dir, tables.LOAD_CURSORS)
    return completeness.cursor_drift(load_cursors, raw_plays, scrobbles)


def next_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start timestamp of the next fetch for each listener and source."""
    load_cursors = read_table(spark, data_dir, tables.LOAD_CURSORS)
    return cursors.next_fetches(_read_listeners(spark, data_dir), load_cursors)


def invalid_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listeners excluded from local-time reports, with their play counts."""
    play_counts = (
        read_plays(spark, data_dir).groupBy("listener_id").agg(views.play_count())
    )
    listener_settings = play_counts.join(
        _read_listeners(spark, data_dir), "listener_id", "full_outer"
    )
    return (
        periods.invalid_zones(listener_settings)
        .join(play_counts, "listener_id", "left")
        .fillna(0)
    )


# Approximate aggregations.


def approx_artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners and tracks per artist."""
    return sketches.approx_artist_audience(read_plays(spark, data_dir))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between event time and ingestion time."""
    return sketches.approx_ingest_delay(_read_event_times(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's heavy-hitter tracks with estimated play counts."""
    return sketches.approx_heavy_tracks(read_plays(spark, data_dir))


def _read_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, tables.LISTENERS)


def _read_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, tables.ARTIST_GENRES)


def _build_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.run_ledger(read_table(spark, data_dir, tables.RUN_EVENTS))


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        tables.PLAY_SOURCE: read_table(spark, data_dir, tables.RAW_PLAYS),
        tables.SCROBBLE_SOURCE: read_table(spark, data_dir, tables.RAW_SCROBBLES),
        tables.EXPORT_SOURCE: read_table(spark, data_dir, tables.RAW_EXPORT),
    }


def _read_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness.event_times(*_read_raw_tables(spark, data_dir).values())
