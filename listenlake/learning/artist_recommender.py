"""Artist recommendations using collaborative filtering on play counts."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.execution import run_concurrently
from listenlake.learning.factors import BLOCKS, dot, factorize
from listenlake.learning.outcome import ModelResult, report_metrics
from listenlake.learning.tiles import top_k_per_page
from listenlake.operators.joins import join_dimension
from listenlake.operators.plays import artist_play_counts
from listenlake.operators.ranking import top_k, with_rank
from listenlake.operators.shelves import join_unheard_candidates
from listenlake.storage.scratch import materialize

# Non-negative factors are interpretable as listening preferences.
MODEL_SETTINGS = {
    "rank": 12,
    "maxIter": 8,
    "regParam": 0.1,
    "alpha": 2.0,
    "nonnegative": True,
}

_CANDIDATE_GROWTH_FACTOR = 6
_LISTENER_ARTIST_KEY = ["listener_id", "artist_id"]


def recommend_artists(
    plays: DataFrame,
    cutoff: datetime,
    output_dir: str,
    k: int = 10,
    num_blocks: int = BLOCKS,
) -> ModelResult:
    """Train on plays before ``cutoff`` and write the top ``k`` unheard artists per listener.

    The top-k ranking is exact. The metrics count recommended artists played at or after
    ``cutoff``, for both the model and a baseline of the most popular unheard artists.
    ``num_blocks`` is passed to ``factorize``. Latent factors are also written to ``output_dir``.
    """
    spark = plays.sparkSession
    train_counts = materialize(
        artist_play_counts(plays.where(F.col("played_at") < cutoff), ["listener_id"])
    )
    listeners, artists = run_concurrently(
        spark,
        lambda: with_rank(
            train_counts.select("listener_id").distinct(), ["listener_id"]
        ),
        lambda: with_rank(
            train_counts.groupBy("artist_id").count(), [F.desc("count"), "artist_id"]
        ),
    )
    (listener_factors, artist_factors), baseline = run_concurrently(
        spark,
        lambda: _fit_latent_factors(
            train_counts, listeners, artists, num_blocks, output_dir
        ),
        lambda: materialize(_most_popular_unheard(train_counts, listeners, artists, k)),
    )
    recommendations = materialize(
        top_k_unheard_artists(train_counts, listener_factors, artist_factors, k),
        f"{output_dir}/recommendations",
    )

    test_counts = artist_play_counts(
        plays.where(F.col("played_at") >= cutoff), ["listener_id"]
    )
    all_recommendations = recommendations.unionByName(
        baseline, allowMissingColumns=True
    )
    hits, baseline_hits = (
        all_recommendations.join(test_counts, _LISTENER_ARTIST_KEY, "left_semi")
        .agg(F.count("score"), F.count_if(F.col("score").isNull()))
        .first()
    )
    return report_metrics(
        recommendations, output_dir, hits=hits, popularity_hits=baseline_hits
    )


def top_k_unheard_artists(
    play_counts: DataFrame,
    listener_factors: DataFrame,
    artist_factors: DataFrame,
    k: int,
    tile_side: int = 2**15,
) -> DataFrame:
    """Return each listener's top ``k`` unheard artists by ``score``, without a full cross join.

    Artists are split into pages and listeners into groups of about ``tile_side`` rows. Each task
    multiplies one group's factors by one page's factors and returns only top-k candidates.

    A score is bounded by the product of the two vector norms, and only popular artists have large
    norms. Pages are therefore scanned in descending norm order and pruned for a listener when
    their upper bound cannot exceed that listener's current ``k``-th score.
    """
    artists_with_norms = artist_factors.withColumn(
        "length", F.sqrt(dot("appeal", "appeal"))
    )
    ranked_artists = with_rank(artists_with_norms, [F.desc("length"), "artist_id"])
    paged_artists = materialize(
        ranked_artists.withColumn("page", F.expr(f"int((rank - 1) div {tile_side})"))
    )
    max_norms = dict(paged_artists.groupBy("page").agg(F.max("length")).collect()) or {
        0: 0.0
    }
    heard_artists = join_dimension(
        play_counts.select(*_LISTENER_ARTIST_KEY),
        paged_artists.select("artist_id", "page"),
        "artist_id",
    )
    heard_artists = materialize(
        heard_artists.groupBy("listener_id", "page").agg(
            F.collect_list("artist_id").alias("known")
        )
    )

    listener_factors = listener_factors.withColumn(
        "reach", F.sqrt(dot("taste", "taste"))
    )
    listeners, top_artists, pages = (
        listener_factors.withColumn("floor", F.lit(-math.inf)),
        None,
        range(1),
    )
    while pages:
        page_norms = F.create_map(
            *(F.lit(x) for page in pages for x in (page, max_norms[page]))
        )
        candidate_pages = listeners.select(
            "*", F.explode(page_norms).alias("page", "length")
        )
        candidate_pages = candidate_pages.where("reach * length > floor")
        if top_artists is not None and candidate_pages.isEmpty():
            break
        scored = top_k_per_page(
            candidate_pages, heard_artists, paged_artists, k, tile_side
        )
        if top_artists is not None:
            scored = scored.unionByName(top_artists.drop("position"))
        top_artists = materialize(
            top_k(scored, [F.desc("score"), "artist_id"], k, ["listener_id"])
        )

        thresholds = top_artists.where(F.col("position") == k).selectExpr(
            "listener_id", "score AS floor"
        )
        listeners = listener_factors.join(thresholds, "listener_id", "left").fillna(
            -math.inf, ["floor"]
        )
        pages = range(
            pages.stop, min(pages.stop * _CANDIDATE_GROWTH_FACTOR, len(max_norms))
        )
    return top_artists


def _fit_latent_factors(
    play_counts: DataFrame,
    listeners: DataFrame,
    artists: DataFrame,
    num_blocks: int,
    output_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Fit and write the latent factors for listeners (``taste``) and artists (``appeal``)."""
    listener_index = listeners.select(
        "listener_id", F.col("rank").cast("int").alias("row")
    )
    artist_index = artists.select(
        "artist_id", F.col("rank").cast("int").alias("column")
    )
    ratings = join_dimension(
        join_dimension(play_counts, listener_index, "listener_id"),
        artist_index,
        "artist_id",
    )
    ratings = materialize(
        ratings.select("row", "column", F.log1p("play_count").alias("strength"))
    )
    row_factors, column_factors = factorize(ratings, num_blocks, **MODEL_SETTINGS)
    listener_factors = listener_index.join(
        row_factors.toDF("row", "taste"), "row"
    ).drop("row")
    artist_factors = artist_index.join(
        column_factors.toDF("column", "appeal"), "column"
    ).drop("column")
    return run_concurrently(
        play_counts.sparkSession,
        lambda: materialize(listener_factors, f"{output_dir}/tastes"),
        lambda: materialize(artist_factors, f"{output_dir}/appeals"),
    )


def _most_popular_unheard(
    play_counts: DataFrame, listeners: DataFrame, artists: DataFrame, k: int
) -> DataFrame:
    constant_join_key = F.lit("all").alias("chart")
    candidates = join_unheard_candidates(
        listeners.select("listener_id", constant_join_key),
        artists.select(constant_join_key, "artist_id", "rank"),
        play_counts,
        "chart",
        "artist_id",
        k,
    )
    return top_k(candidates, ["rank"], k, ["listener_id"]).select(*_LISTENER_ARTIST_KEY)
