"""Flatten raw plays and explode their artist credits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions import variants
from listenlake.functions.text import distinct_values
from listenlake.storage.warehouse import Warehouse, is_warehouse, read_table
from listenlake.tables import PLAYS, RAW_PLAYS

_PAYLOAD_SCHEMA = (
    "struct<track: struct<"
    "artists: variant, duration_ms: string, popularity: string, explicit: string>>"
)


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plays from a warehouse, or flatten raw plays from a plain directory of tables."""
    if is_warehouse(spark, data_dir):
        return current_plays(Warehouse(spark, data_dir))
    return flatten_plays(read_table(spark, data_dir, RAW_PLAYS))


def current_plays(warehouse: Warehouse) -> DataFrame:
    """Read the plays mart, falling back to flattened raw plays if it has not been built yet."""
    if warehouse.holds(PLAYS):
        return warehouse.read(PLAYS)
    return accepted_plays(warehouse.read(RAW_PLAYS))


def accepted_plays(raw_plays: DataFrame) -> DataFrame:
    """Flatten the raw plays that pass validation for the mart."""
    return flatten_plays(
        with_reject_reason(raw_plays).where(F.col("reject_reason").isNull())
    )


def flatten_plays(raw_plays: DataFrame) -> DataFrame:
    """Flatten raw plays, dropping those with a null track name.

    ``artist_ids`` and ``artist_names`` preserve credit order, duplicates and nulls.
    The ids are included so genre reports do not need to join back to the raw table.
    """
    return raw_plays.where(F.col("track.name").isNotNull()).selectExpr(
        "listener_id",
        "played_at",
        "track_id",
        "track.name AS track_name",
        "coalesce(track.artists.id, array()) AS artist_ids",
        "coalesce(track.artists.name, array()) AS artist_names",
        "track.album.id AS album_id",
        "track.album.name AS album_name",
        "track.album.release_date AS album_release_date",
        "track.duration_ms AS duration_ms",
        "track.explicit AS explicit",
        "track.popularity AS popularity",
        "track.url AS track_url",
        "ingested_at AS raw_ingested_at",
    )


def with_reject_reason(raw_plays: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is non-null for raw plays that fail validation for the mart.

    A value that is null in the typed ``track`` but present in the payload indicates a type
    mismatch. The payload is only parsed for the few rows with such a null.
    """
    track = F.col("track")
    payload_track = variants.parse(
        raw_plays.sparkSession, F.col("payload"), _PAYLOAD_SCHEMA
    ).track
    reason = F.when(track["name"].isNull(), "no_name").when(
        track.artists.isNull() & payload_track.artists.isNotNull(), "bad_artists"
    )
    for field in ("duration_ms", "popularity", "explicit"):
        reason = reason.when(
            track[field].isNull() & payload_track[field].isNotNull(), "bad_value"
        )
    return raw_plays.withColumn("reject_reason", reason)


def primary_artist(artists_col: str) -> Column:
    """Return the first element of ``artist_ids`` or ``artist_names``, or null if it is empty."""
    return F.get(artists_col, 0)


def play_artists(plays: DataFrame) -> DataFrame:
    """Explode plays to one row per artist credit with a 1-based ``position``; keep duplicates."""
    credits = F.posexplode(F.arrays_zip("artist_ids", "artist_names"))
    return plays.select("listener_id", "played_at", "track_id", credits).select(
        "listener_id",
        "played_at",
        (F.col("pos") + 1).alias("position"),
        "track_id",
        F.col("col.artist_ids").alias("artist_id"),
        F.col("col.artist_names").alias("artist_name"),
    )


def explode_artist_ids() -> Column:
    """Explode a play's distinct, non-null artist ids into one ``artist_id`` row each."""
    return F.explode(distinct_values("artist_ids")).alias("artist_id")


def artist_play_counts(plays: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count plays by ``group_cols`` and ``artist_id``, counting each artist once per play."""
    return (
        plays.select(*group_cols, explode_artist_ids())
        .groupBy(*group_cols, "artist_id")
        .agg(F.count("*").alias("play_count"))
    )
