"""Listener similarity and clustering based on genre profiles (play counts per genre)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.execution import run_concurrently
from listenlake.learning.vectors import sparse_vector
from listenlake.operators.genres import genre_play_counts, with_genres
from listenlake.operators.joins import join_dimension
from listenlake.operators.neighbours import nearest_vectors
from listenlake.operators.ranking import with_rank
from listenlake.storage.scratch import materialize

RESTARTS = 3


def genre_profiles(plays: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Return each listener's L2-normalised genre ``weight`` and its ``rank`` by listener count."""
    counts = materialize(genre_play_counts(plays, artist_genres, ["listener_id"]))
    l2_norm = F.sqrt(F.sum(F.pow("play_count", 2))).alias("length")
    norms = counts.groupBy("listener_id").agg(l2_norm)
    genre_ranks = with_rank(counts.groupBy("genre").count(), [F.desc("count"), "genre"])
    counts_with_norms = join_dimension(counts, norms, "listener_id")
    return join_dimension(counts_with_norms, genre_ranks, "genre").selectExpr(
        "listener_id", "genre", "rank", "play_count / length AS weight"
    )


def similar_listeners(
    plays: DataFrame, artist_genres: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``k`` neighbours per listener by genre profile, with their exact cosine similarity."""
    vectors = _build_profile_vectors(genre_profiles(plays, artist_genres)).toDF(
        "id", "features", "weights"
    )
    return nearest_vectors(vectors, k).toDF(
        "listener_id", "position", "neighbour_id", "similarity"
    )


def taste_clusters(
    plays: DataFrame, artist_genres: DataFrame, output_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Assign each listener to a taste cluster, with the squared ``distance`` to its centroid.

    Each cluster's size and centroid are written to ``<output_dir>/groups``, one row per genre.
    """
    profiles = materialize(genre_profiles(plays, artist_genres))
    assignments = materialize(_fit_clusters(profiles, num_clusters))
    member_weights = join_dimension(profiles, assignments, "listener_id")

    cluster_sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("size"))
    weight_sums = member_weights.groupBy("cluster_id", "genre").agg(
        F.sum("weight").alias("weight")
    )
    centroids = materialize(
        join_dimension(weight_sums, cluster_sizes, "cluster_id").selectExpr(
            "cluster_id", "size", "genre", "weight / size AS mean_weight"
        ),
        f"{output_dir}/groups",
    )

    # For a unit profile p and a centroid m, the squared distance is 1 - 2 * dot(p, m) + dot(m, m).
    sq_norms = centroids.groupBy("cluster_id").agg(
        F.sum(F.pow("mean_weight", 2)).alias("spread")
    )
    dot_products = (
        join_dimension(member_weights, centroids, ["cluster_id", "genre"])
        .groupBy("listener_id", "cluster_id")
        .agg(F.sum(F.col("weight") * F.col("mean_weight")).alias("overlap"))
    )
    distance = F.greatest(1 - 2 * F.col("overlap") + F.col("spread"), F.lit(0.0))
    return (
        join_dimension(dot_products, sq_norms, "cluster_id")
        .join(_count_tagged_plays(plays, artist_genres), "listener_id")
        .select("listener_id", "tagged_plays", "cluster_id", distance.alias("distance"))
    )


def _build_profile_vectors(profiles: DataFrame) -> DataFrame:
    """Collect each listener's genres into ascending ``dimensions`` and matching ``weights``."""
    entry = F.struct((F.col("rank") - 1).cast("int").alias("dimension"), "weight")
    entries = F.sort_array(F.collect_list(entry))
    return profiles.groupBy("listener_id").agg(
        entries["dimension"].alias("dimensions"), entries["weight"].alias("weights")
    )


def _fit_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Return each listener's ``cluster_id`` from the k-means restart with the lowest cost."""
    (genre_count,) = profiles.agg(F.max("rank")).first()
    if not genre_count:
        return profiles.select("listener_id", F.lit(0).alias("cluster_id"))
    features = sparse_vector(genre_count, F.col("dimensions"), F.col("weights")).alias(
        "features"
    )
    points = materialize(
        _build_profile_vectors(profiles).select("listener_id", features)
    )
    runs = (
        KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id")
        for seed in range(RESTARTS)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(run.fit, points) for run in runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select("listener_id", "cluster_id")


def _count_tagged_plays(plays: DataFrame, artist_genres: DataFrame) -> DataFrame:
    tagged_plays = with_genres(plays, artist_genres).where(F.col("genres").isNotNull())
    return tagged_plays.groupBy("listener_id").agg(F.count("*").alias("tagged_plays"))
