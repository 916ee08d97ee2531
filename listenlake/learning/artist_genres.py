"""Genre prediction for untagged artists, based on the other artists their listeners play."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.learning.outcome import ModelResult, report_metrics
from listenlake.operators.joins import join_dimension
from listenlake.operators.plays import artist_play_counts
from listenlake.operators.ranking import top_k
from listenlake.storage.scratch import materialize

# Minimum genre share counted in each voting pass, relative to the listener's top genre.
# Artists whose top genre could still change are retried at the next threshold.
_PRUNING_THRESHOLDS = (1 / 8, 1 / 256, 0.0)


def is_held_out() -> Column:
    """Return whether a tagged artist is in the holdout set, a deterministic 3/16 hash split."""
    return F.sha2("artist_id", 256).rlike("^[012]")


def predict_artist_genres(
    plays: DataFrame, artist_genres: DataFrame, output_dir: str
) -> ModelResult:
    """Predict and write one ``genre`` for each played artist that is untagged or held out.

    Labels propagate from training artists to their listeners, then to the other artists those
    listeners play. Artists with no votes fall back to the most common tag. Predictions are
    stored in a separate table from looked-up tags.
    """
    artist_genres = artist_genres.distinct()
    play_counts = materialize(artist_play_counts(plays, ["listener_id"]))
    tagged_artists = artist_genres.select(
        "artist_id", F.lit(True).alias("tagged")
    ).distinct()
    artists = materialize(
        play_counts.groupBy("artist_id")
        .agg(F.count("*").alias("audience"))
        .join(tagged_artists, "artist_id", "left")
        .withColumn("held_out", F.col("tagged").isNotNull() & is_held_out())
    )
    train_artists = artists.where("tagged AND NOT held_out").select(
        "artist_id", "audience"
    )
    train_tags = join_dimension(artist_genres, train_artists, "artist_id", "left_semi")
    target_artists = artists.where("tagged IS NULL OR held_out").select(
        "artist_id", "held_out"
    )

    target_play_counts = join_dimension(
        play_counts, target_artists, "artist_id", "left_semi"
    )
    top_genres = select_top_genres(
        target_play_counts,
        materialize(_compute_genre_shares(play_counts, train_artists, train_tags)),
    )
    most_common = (
        train_tags.groupBy("genre").count().orderBy(F.desc("count"), "genre").first()
    )
    genre = F.coalesce(
        "genre", F.lit(most_common.genre if most_common else None)
    ).alias("genre")
    predictions = materialize(
        target_artists.join(top_genres, "artist_id", "left").select(
            "artist_id", "held_out", genre
        ),
        f"{output_dir}/proposed_genres",
    )

    ground_truth = artist_genres.withColumn("right", F.lit(1.0))
    holdout_count, accuracy = (
        predictions.where("held_out")
        .join(ground_truth, ["artist_id", "genre"], "left")
        .agg(F.count("*"), F.avg(F.zeroifnull("right")))
        .first()
    )
    return report_metrics(
        predictions,
        output_dir,
        held_out_artists=holdout_count,
        held_out_accuracy=accuracy,
    )


def select_top_genres(play_counts: DataFrame, genre_shares: DataFrame) -> DataFrame:
    """Return the ``genre`` with the highest weighted listener vote for each ``artist_id``.

    Listeners with many artists and genres cause a large join fan-out, so low-share genres are
    counted only for artists whose top genre they could still change.
    """
    max_shares = genre_shares.groupBy("listener_id").agg(F.max("share").alias("peak"))
    genre_shares = join_dimension(genre_shares, max_shares, "listener_id")
    vote_weights = join_dimension(play_counts, max_shares, "listener_id").withColumn(
        "say", F.log1p("play_count")
    )
    resolved_dfs = []
    for threshold in _PRUNING_THRESHOLDS:
        top_shares = genre_shares.where(
            F.col("share") >= threshold * F.col("peak")
        ).drop("peak")
        votes = (
            join_dimension(vote_weights, top_shares, "listener_id")
            .groupBy("artist_id", "genre")
            .agg(F.expr("float(sum(share * say)) AS votes"))
        )
        top_genres = (
            top_k(votes, [F.desc("votes"), "genre"], 2, ["artist_id"])
            .groupBy("artist_id")
            .agg(
                F.min_by("genre", "position").alias("genre"),
                F.expr("sum(if(position = 1, votes, -votes)) AS margin"),
            )
        )
        pruned_vote_bounds = vote_weights.groupBy("artist_id").agg(
            F.expr(f"sum(peak * say) * {threshold}D AS slack")
        )
        resolved_artists = top_genres.join(pruned_vote_bounds, "artist_id").where(
            "margin >= slack"
        )
        resolved_dfs.append(materialize(resolved_artists.select("artist_id", "genre")))
        vote_weights = join_dimension(
            vote_weights, resolved_dfs[-1], "artist_id", "left_anti"
        )
    return reduce(DataFrame.union, resolved_dfs)


def _compute_genre_shares(
    play_counts: DataFrame, train_artists: DataFrame, train_tags: DataFrame
) -> DataFrame:
    """Compute each listener's ``share`` per genre, down-weighting popular artists."""
    weighted_plays = join_dimension(play_counts, train_artists, "artist_id").withColumn(
        "weight", F.log1p("play_count") / F.sqrt("audience")
    )
    listener_totals = weighted_plays.groupBy("listener_id").agg(
        F.sum("weight").alias("total")
    )
    genre_weights = (
        join_dimension(weighted_plays, train_tags, "artist_id")
        .groupBy("listener_id", "genre")
        .agg(F.sum("weight").alias("weight"))
    )
    shares = join_dimension(genre_weights, listener_totals, "listener_id")
    return shares.selectExpr("listener_id", "genre", "weight / total AS share")
