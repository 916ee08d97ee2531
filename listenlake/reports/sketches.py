"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions.times import elapsed, utc_date, utc_month
from listenlake.operators.plays import explode_artist_ids
from listenlake.reports.views import play_count

# HyperLogLog precision (log2 of the register count): 1.6% and 0.6% standard error, respectively.
ARTIST_SKETCH_SIZE = 12
DAILY_SKETCH_SIZE = 15

# The maximum rank error of a quantile is the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# This many counters limits a track's count error to about 0.02% of the month's plays.
TRACK_COUNTERS = 10_000


def approx_artist_audience(plays: DataFrame) -> DataFrame:
    """Return the exact play count and estimated distinct listeners and tracks per artist."""

    def estimate_distinct(col_name: str) -> Column:
        return F.hll_sketch_estimate(_hll_sketch(col_name, ARTIST_SKETCH_SIZE))

    return (
        plays.select("listener_id", "track_id", explode_artist_ids())
        .groupBy("artist_id")
        .agg(
            play_count(),
            estimate_distinct("listener_id").alias("listener_estimate"),
            estimate_distinct("track_id").alias("track_estimate"),
        )
    )


def daily_summaries(plays: DataFrame) -> DataFrame:
    """Build play counts and HLL sketches per UTC date, mergeable over any period."""
    return plays.groupBy(utc_date("played_at").alias("played_date")).agg(
        play_count(),
        _hll_sketch("listener_id", DAILY_SKETCH_SIZE).alias("listener_sketch"),
        _hll_sketch("track_id", DAILY_SKETCH_SIZE).alias("track_sketch"),
    )


def merge_summaries(summaries: DataFrame, *by: str) -> DataFrame:
    """Merge daily summaries into total plays and estimated distinct listeners and tracks."""
    return summaries.groupBy(*by).agg(
        F.sum("play_count").alias("play_count"),
        F.hll_sketch_estimate(F.hll_union_agg("listener_sketch")).alias(
            "listener_estimate"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("track_sketch")).alias("track_estimate"),
    )


def rolling_uniques(summaries: DataFrame, window_days: int = 28) -> DataFrame:
    """Merge daily summaries over the trailing ``window_days`` days for each date with plays."""
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias(
        "days_later"
    )
    exploded = summaries.select("*", day_offset).withColumn(
        "played_date", F.date_add("played_date", "days_later")
    )
    active_date_summaries = exploded.join(
        summaries.select("played_date"), "played_date", "left_semi"
    )
    return merge_summaries(active_date_summaries, "played_date")


def approx_ingest_delay(events: DataFrame) -> DataFrame:
    """Estimate ingestion delay percentiles, in seconds, per source and UTC month.

    ``events`` is the output of ``completeness.event_times``.
    """
    delay_seconds = elapsed("event_at", "ingested_at", timedelta(seconds=1))
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_stats = events.groupBy(
        "source", utc_month("event_at").alias("month_start")
    ).agg(
        F.count("*").alias("event_count"),
        F.percentile_approx(delay_seconds, probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max(delay_seconds).alias("max_seconds"),
    )
    percentile_cols = (
        F.col("quantiles")[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(percentiles)
    )
    return monthly_stats.select(
        "source", "month_start", "event_count", *percentile_cols, "max_seconds"
    )


def approx_heavy_tracks(plays: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find tracks with roughly ``min_share`` or more of a UTC month's plays with a track ID."""
    max_candidates = math.ceil(1.1 / min_share)
    top_tracks = F.expr(f"approx_top_k(track_id, {max_candidates}, {TRACK_COUNTERS})")
    return (
        plays.where(F.col("track_id").isNotNull())
        .groupBy(utc_month("played_at").alias("month_start"))
        .agg(top_tracks.alias("frequent"), F.count("*").alias("month_plays"))
        .selectExpr(
            "month_start",
            "inline(frequent) AS (track_id, play_estimate)",
            "month_plays",
        )
        .where(F.col("play_estimate") >= F.col("month_plays") * min_share)
    )


def _hll_sketch(col_name: str, precision: int) -> Column:
    # HLL sketches ignore empty strings, so hash the values first to count them too.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), precision
    )
