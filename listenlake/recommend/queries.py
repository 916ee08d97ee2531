"""Recommendation queries over a directory of ``<table>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession

from listenlake.operators.plays import read_plays
from listenlake.recommend import history, network, pages, tags
from listenlake.storage.scratch import scratch_folder
from listenlake.storage.warehouse import read_table
from listenlake.tables import ARTIST_GENRES


def listen_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top ten tracks and artists among those not played for a month."""
    return history.listen_again(read_plays(spark, data_dir))


def unheard_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unheard albums per listener by their favourite artists."""
    return history.unheard_albums(read_plays(spark, data_dir))


def co_listened_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, return the ten others with the most shared fans."""
    return history.co_listened_artists(read_plays(spark, data_dir))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, return the ten others with the most similar tags."""
    return tags.similar_artists(read_table(spark, data_dir, ARTIST_GENRES))


def recommend_artists_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unheard artists per listener by tag similarity to a favourite artist."""
    artist_genres = read_table(spark, data_dir, ARTIST_GENRES)
    return tags.recommend_artists_by_tags(read_plays(spark, data_dir), artist_genres)


def recommend_albums_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten popular unheard albums per listener from their most played genre."""
    artist_genres = read_table(spark, data_dir, ARTIST_GENRES)
    return tags.recommend_albums_by_tags(read_plays(spark, data_dir), artist_genres)


def recommendation_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each listener's four recommendation shelves, with item names and explanations."""
    return pages.publish_pages(
        spark, data_dir, output or scratch_folder(spark, "pages")
    )


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's connected component in the collaboration graph."""
    return network.collaboration_groups(read_plays(spark, data_dir))


def inherit_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest tags for untagged artists from their nearest tagged collaborator."""
    artist_genres = read_table(spark, data_dir, ARTIST_GENRES)
    return network.inherit_genres(read_plays(spark, data_dir), artist_genres)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over listening transitions, for cold-start recommendations."""
    return network.artist_flow_rank(read_plays(spark, data_dir))
