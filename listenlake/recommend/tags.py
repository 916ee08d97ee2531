"""Explainable recommendations based on genre tags."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.operators.genres import genre_play_counts, tag_sets
from listenlake.operators.joins import join_dimension
from listenlake.operators.plays import artist_play_counts, explode_artist_ids
from listenlake.operators.ranking import first_per_key, top_k
from listenlake.operators.set_similarity import top_k_similar_sets
from listenlake.operators.shelves import join_unheard_candidates
from listenlake.recommend.history import MIN_FAVOURITE_PLAYS, heard_albums, rank_albums
from listenlake.storage.scratch import materialize


def similar_artists(
    artist_genres: DataFrame, k: int = 10, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return each artist's ``k`` nearest neighbours by Jaccard similarity of their tag sets."""
    nearest = top_k_similar_sets(
        tag_sets(artist_genres).toDF("id", "elements"), k, threshold
    )
    return nearest.toDF(
        "artist_id", "position", "similar_artist_id", "shared_tags", "similarity"
    )


def recommend_artists_by_tags(
    plays: DataFrame, artist_genres: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend unheard artists similar to a favourite, with that favourite and the shared tags."""
    heard = artist_play_counts(plays, ["listener_id"])
    favourites = heard.where(F.col("play_count") >= MIN_FAVOURITE_PLAYS)
    candidates = (
        join_dimension(
            favourites, materialize(similar_artists(artist_genres)), "artist_id"
        )
        .selectExpr(
            "listener_id",
            "similar_artist_id AS artist_id",
            "artist_id AS because_artist_id",
            "play_count AS because_plays",
            "similarity",
        )
        .join(heard, ["listener_id", "artist_id"], "left_anti")
    )
    order = [-F.col("similarity"), -F.col("because_plays")]
    best_matches = first_per_key(
        candidates, ["listener_id", "artist_id"], [*order, "because_artist_id"]
    )
    recommendations = top_k(best_matches, [*order, "artist_id"], k, ["listener_id"])

    tags = tag_sets(artist_genres)
    with_tags = join_dimension(
        join_dimension(recommendations, tags, "artist_id"),
        tags.toDF("because_artist_id", "because_genres"),
        "because_artist_id",
    )
    shared_tags = F.array_intersect("genres", "because_genres").alias("shared_tags")
    return with_tags.select(*recommendations.columns, shared_tags)


def recommend_albums_by_tags(
    plays: DataFrame, artist_genres: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend unheard albums in each listener's most played genre, ranked by listener count."""
    genre_counts = genre_play_counts(plays, artist_genres, ["listener_id"])
    main_genres = top_k(
        genre_counts, [F.desc("play_count"), "genre"], 1, ["listener_id"]
    )

    heard = materialize(heard_albums(plays))
    album_artists = plays.select("album_id", explode_artist_ids()).dropna().distinct()
    album_genres = join_dimension(album_artists, artist_genres, "artist_id")
    ranked_albums = rank_albums(
        album_genres.select("album_id", "genre").distinct(), heard, "genre"
    )

    candidates = join_unheard_candidates(
        main_genres.select("listener_id", "genre"),
        ranked_albums,
        heard,
        "genre",
        "album_id",
        k,
    )
    return top_k(candidates, ["rank"], k, ["listener_id"]).select(
        "listener_id", "position", "album_id", "genre", "album_listeners"
    )
