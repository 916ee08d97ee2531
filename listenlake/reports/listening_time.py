"""Listening time reports, based on the playback durations that only account exports provide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.times import utc_month

# Listens shorter than this count as skips.
SKIP_THRESHOLD_MS = 30_000


def is_timed() -> Column:
    """Check whether an export record has a valid (non-null, non-negative) playback duration."""
    return F.col("ms_played") >= 0


def is_skip() -> Column:
    """Check whether an export record has a valid playback duration below the skip threshold."""
    return is_timed() & (F.col("ms_played") < SKIP_THRESHOLD_MS)


def track_skip_rates(export_df: DataFrame) -> DataFrame:
    """Aggregate listens, listeners, skips and listening time by artist and track name."""
    return (
        export_df.groupBy("artist_name", "track_name")
        .agg(
            F.count("*").alias("listen_count"),
            F.count_distinct("listener_id").alias("listener_count"),
            F.count_if(is_timed()).alias("timed_count"),
            F.count_if(is_skip()).alias("skip_count"),
            F.sum(F.when(is_timed(), F.col("ms_played")).otherwise(0)).alias(
                "total_ms"
            ),
        )
        .withColumn("skip_rate", F.try_divide("skip_count", "timed_count"))
    )


def monthly_listening_time(export_df: DataFrame) -> DataFrame:
    """Return listening time, running total and top artist by time per listener and UTC month."""
    artist_totals = (
        export_df.where(is_timed())
        .groupBy(
            "listener_id", utc_month("ended_at").alias("month_start"), "artist_name"
        )
        .agg(F.count("*").alias("listen_count"), F.sum("ms_played").alias("artist_ms"))
    )
    monthly_totals = artist_totals.groupBy("listener_id", "month_start").agg(
        F.sum("listen_count").alias("listen_count"),
        F.sum("artist_ms").alias("total_ms"),
        F.min_by("artist_name", F.struct(-F.col("artist_ms"), "artist_name")).alias(
            "top_artist"
        ),
        F.max("artist_ms").alias("top_artist_ms"),
    )
    cumulative_window = Window.partitionBy("listener_id").orderBy("month_start")
    return monthly_totals.select(
        "listener_id",
        "month_start",
        "listen_count",
        "total_ms",
        F.sum("total_ms").over(cumulative_window).alias("running_ms"),
        "top_artist",
        "top_artist_ms",
    )
