"""Tests that models beat simple baselines on held-out data and report accurate metrics."""

import json
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from listenlake import tables
from listenlake.learning import (
    artist_genres,
    artist_recommender,
    queries,
    skips,
    tastes,
)
from listenlake.operators.plays import read_plays
from listenlake.specification import build_specification_sql
from listenlake.storage.scratch import materialize
from listenlake.storage.warehouse import read_table
from tests.builders import utc_datetime, make_df, raw_play, collect_rows, write_tables
from tests.comparison import run_sql
from tests.metering import shuffle_meter


def table(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def compute_normalized_profiles(data_dir: str) -> pd.DataFrame:
    play_genres = table(data_dir, build_specification_sql("play_genres"))
    counts = pd.crosstab(play_genres.listener_id, play_genres.genre)
    return counts.div(np.linalg.norm(counts, axis=1), axis=0)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return 1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_recommendations_are_unheard_and_beat_popularity(
    spark, large_sample_dir, tmp_path
):
    cutoff = utc_datetime("2024-03-01")
    plays = read_plays(spark, large_sample_dir)
    result = artist_recommender.recommend_artists(plays, cutoff, str(tmp_path))
    recs_by_listener = (
        result.predictions.toPandas().sort_values("position").groupby("listener_id")
    )

    interactions = table(
        large_sample_dir, build_specification_sql("identified_credits")
    )
    training = interactions[interactions.played_at < cutoff]
    train_artists = training.groupby("listener_id").artist_id.agg(set)
    test_artists = (
        interactions[interactions.played_at >= cutoff]
        .groupby("listener_id")
        .artist_id.agg(set)
    )
    listener_counts = training.groupby("artist_id").listener_id.nunique()
    popular = sorted(
        listener_counts.index, key=lambda artist: (-listener_counts[artist], artist)
    )
    hits = popularity_hits = 0
    for listener_id, heard in train_artists.items():
        recs = recs_by_listener.get_group(listener_id)
        assert recs.position.tolist() == list(range(1, 11))
        assert recs.score.is_monotonic_decreasing
        assert len(set(recs.artist_id) & set(popular) - heard) == 10
        relevant = test_artists.get(listener_id, set())
        hits += len(relevant & set(recs.artist_id))
        popularity_hits += len(
            relevant & set([artist for artist in popular if artist not in heard][:10])
        )

    assert result.metrics == {"hits": hits, "popularity_hits": popularity_hits}
    assert json.loads((tmp_path / "metrics.json").read_text()) == result.metrics
    assert hits > popularity_hits

    artist_factors = pd.read_parquet(tmp_path / "appeals")
    artist_matrix = np.stack(artist_factors.appeal).astype(float)
    for listener_id, listener_vector in pd.read_parquet(tmp_path / "tastes").itertuples(
        index=False
    ):
        scores = (artist_matrix @ listener_vector)[
            ~artist_factors.artist_id.isin(train_artists[listener_id])
        ]
        assert np.allclose(
            recs_by_listener.get_group(listener_id).score, np.sort(scores)[:-11:-1]
        )


def make_equal_norm_factors(spark, num_listeners: int, num_artists: int):
    """Build synthetic histories and unit-norm factors, so no pair can be pruned by its norms."""
    rng = np.random.default_rng(0)
    factors = rng.random((num_listeners + num_artists, 12), np.float32)
    factors /= np.linalg.norm(factors, axis=1, keepdims=True)
    listener_factors = factors[:num_listeners]
    artist_factors = factors[num_listeners:]
    artist_factors[1::2] = artist_factors[::2]
    listener_ids = np.arange(num_listeners)
    artist_ids = np.array([f"{i:05}" for i in range(num_artists)])
    scores = listener_factors.astype(float) @ artist_factors.astype(float).T
    favourites = scores.argmax(axis=1)
    scores[listener_ids, favourites] = -1
    input_data = (
        {"listener_id": listener_ids, "artist_id": artist_ids[favourites]},
        {"listener_id": listener_ids, "taste": list(listener_factors)},
        {"artist_id": artist_ids, "appeal": list(artist_factors)},
    )
    top_artists = artist_ids[np.argsort(-scores, axis=1, kind="stable")[:, :10]]
    expected = [
        (listener, i + 1, artist)
        for (listener, i), artist in np.ndenumerate(top_artists)
    ]
    return [
        materialize(spark.createDataFrame(pa.table(data))) for data in input_data
    ], expected


def test_top_k_unheard_artists_is_exact_across_tiles(spark):
    inputs, expected = make_equal_norm_factors(spark, 40, 100)
    actual = artist_recommender.top_k_unheard_artists(*inputs, 10, tile_side=7)
    assert collect_rows(actual, "listener_id", "position", "artist_id") == expected


def test_top_k_unheard_artists_does_not_shuffle_all_pairs(spark):
    inputs, expected = make_equal_norm_factors(spark, 1000, 1000)
    with shuffle_meter(spark) as get_shuffle_size:
        actual = artist_recommender.top_k_unheard_artists(*inputs, 10)
        assert collect_rows(actual, "listener_id", "position", "artist_id") == expected
        assert get_shuffle_size() < 3_000_000


@pytest.mark.parametrize("folder", ["large_sample_dir", "messy_dir"])
def test_listener_cosine_similarities_are_correct_and_near_optimal(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    profiles = compute_normalized_profiles(data_dir)
    similarities = profiles.to_numpy() @ profiles.to_numpy().T
    np.fill_diagonal(similarities, -1)
    actual = queries.approx_similar_listeners(spark, data_dir).toPandas()
    actual = actual.sort_values(
        ["listener_id", "similarity", "neighbour_id"], ascending=[1, 0, 1]
    )
    assert actual.position.tolist() == [1, 2, 3, 4, 5] * len(profiles)
    pairs = tuple(
        map(profiles.index.get_indexer, (actual.listener_id, actual.neighbour_id))
    )
    assert np.allclose(actual.similarity, similarities[pairs], atol=1e-8)
    assert actual.similarity.sum() >= 0.95 * np.sort(similarities)[:, -5:].sum()


def test_similar_listeners_are_near_optimal_on_large_diverse_input(
    spark, large_sample_dir
):
    tags = pd.read_parquet(f"{large_sample_dir}/artist_genres.parquet")
    has_tag = pd.crosstab(tags.artist_id, tags.genre)
    sampled = np.random.default_rng(0).integers(len(has_tag), size=(40_000, 6))
    data = pa.table(
        {"id": np.arange(sampled.size) // 6, "artist": has_tag.index[sampled.ravel()]}
    )
    plays = spark.createDataFrame(data).selectExpr(
        "id listener_id", "array(artist) artist_ids"
    )
    tags_df = read_table(spark, large_sample_dir, tables.ARTIST_GENRES)
    actual = tastes.similar_listeners(materialize(plays), tags_df).where(
        "listener_id < 400"
    )

    profiles = sum(has_tag.to_numpy(np.float32)[artists] for artists in sampled.T)
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    top_similarities = np.sort(profiles[:400] @ profiles.T)[:, -6:-1]
    assert actual.toPandas().similarity.sum() >= 0.97 * top_similarities.sum()


def test_select_top_genres_sums_small_shares_across_listeners(spark):
    shares = [(listener, f"own {listener}", 1.0) for listener in range(30)]
    shares += [(listener, "common", 0.05) for listener in range(30)]
    play_counts = [(listener, "popular", 1) for listener in range(30)] + [
        (0, "rare", 1)
    ]
    actual = artist_genres.select_top_genres(
        spark.createDataFrame(play_counts, ["listener_id", "artist_id", "play_count"]),
        spark.createDataFrame(shares, ["listener_id", "genre", "share"]),
    )
    assert collect_rows(actual) == [("popular", "common"), ("rare", "own 0")]


@pytest.mark.parametrize("folder", ["large_sample_dir", "messy_dir"])
def test_taste_clusters_converge_with_cost_near_reference_kmeans(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    tags = read_table(spark, data_dir, tables.ARTIST_GENRES)
    actual = tastes.taste_clusters(
        read_plays(spark, data_dir), tags, str(tmp_path)
    ).toPandas()
    actual = actual.set_index("listener_id").sort_index()
    profiles = compute_normalized_profiles(data_dir)
    play_genres = table(data_dir, build_specification_sql("play_genres"))
    tagged_play_counts = play_genres.groupby("listener_id").played_at.nunique()
    assert actual.tagged_plays.to_dict() == tagged_play_counts.to_dict()

    points = profiles.to_numpy()
    centroids = profiles.groupby(actual.cluster_id).mean()
    distances = squared_distances(points, centroids.to_numpy())
    assigned_distances = distances[
        np.arange(len(points)), centroids.index.get_indexer(actual.cluster_id)
    ]
    assert np.allclose(actual.distance, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert len(centroids) == 8

    saved_clusters = pd.read_parquet(tmp_path / "groups")
    sizes = saved_clusters.groupby("cluster_id")["size"].max()
    assert dict(sizes) == dict(actual.cluster_id.value_counts())
    saved_centroids = saved_clusters.pivot(
        index="cluster_id", columns="genre", values="mean_weight"
    )
    assert np.allclose(saved_centroids.fillna(0), centroids)

    def reference_kmeans_cost(seed: int) -> float:
        centres = np.random.default_rng(seed).permutation(points)[:8]
        for _ in range(30):
            assignments = squared_distances(points, centres).argmin(axis=1)
            centres = profiles.groupby(assignments).mean().to_numpy()
        return squared_distances(points, centres).min(axis=1).sum()

    if len(points) >= 500:
        assert assigned_distances.sum() <= 1.2 * min(
            map(reference_kmeans_cost, range(10))
        )


def test_skip_model_beats_platform_and_shuffle_mode_baseline(
    spark, large_sample_dir, tmp_path
):
    cutoff = utc_datetime("2024-02-15")
    export = read_table(spark, large_sample_dir, tables.RAW_EXPORT)
    result = skips.predict_skips(export, cutoff, str(tmp_path))
    records = table(
        large_sample_dir,
        """SELECT listener_id, event_key, ended_at, ms_played < 30000 AS skipped,
                  concat(payload ->> 'platform', payload ->> 'shuffle') AS setting
           FROM raw_export WHERE ms_played >= 0""",
    )
    test_records = records[records.ended_at >= cutoff]
    scored = test_records.merge(result.predictions.toPandas())
    assert len(scored) == len(test_records) == result.predictions.count()
    assert scored.skip_probability.between(0, 1).all()

    baseline_rates = (
        records[records.ended_at < cutoff].groupby("setting").skipped.mean()
    )
    auc = area_under_roc(scored.skipped, scored.skip_probability)
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert auc > area_under_roc(scored.skipped, scored.setting.map(baseline_rates))


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], 0.5), ([10, None, -1], 1.0), ([30_000], 0.0), ([5, 90_000], 0.5)],
)
def test_predict_skips_handles_minimal_training_data(
    spark, tmp_path, training, expected
):
    records = [
        {"ended_at": utc_datetime("2024-01-01"), "ms_played": ms_played}
        for ms_played in training
    ]
    # An unseen listener with a deliberately malformed JSON payload.
    records.append(
        {
            "ended_at": utc_datetime("2024-02-15"),
            "ms_played": 0,
            "listener_id": 9,
            "payload": "{",
        }
    )
    export = make_df(spark, tables.RAW_EXPORT, records)
    result = skips.predict_skips(export, utc_datetime("2024-02-15"), str(tmp_path))
    assert collect_rows(result.predictions, "skip_probability") == [
        (pytest.approx(expected),)
    ]
    assert result.metrics == {"area_under_roc": None}


def test_genre_predictions_beat_most_frequent_tag_baseline(
    spark, large_sample_dir, tmp_path
):
    tags = read_table(spark, large_sample_dir, tables.ARTIST_GENRES)
    plays = read_plays(spark, large_sample_dir)
    result = artist_genres.predict_artist_genres(plays, tags, str(tmp_path))
    predictions = result.predictions.toPandas()
    played_artists = table(
        large_sample_dir,
        f"""SELECT artist_id, genre, genre IS NOT NULL AND sha256(artist_id) < '3' AS held_out
            FROM (SELECT DISTINCT artist_id FROM ({build_specification_sql("identified_credits")}))
            LEFT JOIN artist_genres USING (artist_id)""",
    )
    targets = played_artists[played_artists.held_out | played_artists.genre.isna()]
    training = played_artists.drop(targets.index)
    assert sorted(
        zip(predictions.artist_id, predictions.held_out, strict=True)
    ) == sorted(set(zip(targets.artist_id, targets.held_out, strict=True)))
    assert predictions.genre.isin(training.genre).all()

    num_correct = len(predictions.merge(targets))
    assert result.metrics["held_out_accuracy"] == pytest.approx(
        num_correct / predictions.held_out.sum()
    )
    assert num_correct > 2 * (targets.genre == training.genre.mode()[0]).sum()


def test_held_out_tags_do_not_leak_into_predictions(spark, tmp_path):
    # The SHA-256 of "c" begins with 2, so it is held out and the training set is empty.
    data_dir = write_tables(
        tmp_path,
        raw_plays=[raw_play("2024-01-01", artists="ac")],
        artist_genres=[
            {"artist_id": "c", "genre": "secret"},
            {"artist_id": "b", "genre": "unplayed"},
        ],
    )
    actual = queries.predict_artist_genres(spark, data_dir)
    assert collect_rows(actual) == [("a", False, None), ("c", True, None)]
