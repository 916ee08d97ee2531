"""Queries that train models on a warehouse or a plain directory of tables.

Model outputs and metrics are written to the new directory ``output``, or scratch space if unset.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from listenlake.learning import artist_genres, artist_recommender, skips, tastes
from listenlake.operators.plays import read_plays
from listenlake.storage.scratch import materialize, scratch_folder
from listenlake.storage.warehouse import read_table
from listenlake.tables import ARTIST_GENRES, RAW_EXPORT

# Default train/test cutoffs: models train on earlier events and are evaluated on the rest.
RECOMMENDATION_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)
SKIP_CUTOFF = datetime(2024, 2, 15, tzinfo=UTC)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's five approximate nearest neighbors by genre preference."""
    tags = read_table(spark, data_dir, ARTIST_GENRES)
    return tastes.similar_listeners(read_plays(spark, data_dir), tags)


def taste_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each listener to one of eight clusters by genre preference."""
    tags = read_table(spark, data_dir, ARTIST_GENRES)
    output = output or scratch_folder(spark, "taste-clusters")
    return tastes.taste_clusters(read_plays(spark, data_dir), tags, output)


def predict_skips(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = SKIP_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict the skip probability for export records at or after the cutoff."""
    export_records = read_table(spark, data_dir, RAW_EXPORT)
    return skips.predict_skips(
        export_records, cut, output or scratch_folder(spark, "skips")
    ).predictions


def predict_artist_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a genre for each artist that is untagged or in the holdout set."""
    plays = read_plays(spark, data_dir)
    tags = read_table(spark, data_dir, ARTIST_GENRES)
    output = output or scratch_folder(spark, "artist-genres")
    return artist_genres.predict_artist_genres(plays, tags, output).predictions
