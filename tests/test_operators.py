"""Tests comparing distributed operators with brute-force references on multi-partition data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listenlake.operators import graph
from listenlake.operators.page_rank import page_rank
from listenlake.operators.plays import primary_artist, read_plays
from listenlake.operators.ranking import with_rank
from listenlake.operators.set_similarity import candidate_pairs, top_k_similar_sets
from listenlake.operators.shelves import join_unheard_candidates
from listenlake.recommend import queries
from tests.builders import utc_datetime, raw_play, collect_rows, write_tables


@pytest.fixture(autouse=True)
def keep_partitions_apart(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def shuffled_names(count: int) -> list[str]:
    return random.Random(count).sample([f"n{i}" for i in range(count)], count)


def test_ranks_are_consecutive_across_partitions(spark):
    values = [
        (group, value)
        for value in range(300)
        for group in "ab"
        if group == "a" or value < 9
    ]
    ranked = with_rank(
        spark.createDataFrame(values, "g string, v int"), [F.desc("v")], ["g"]
    )
    sizes = {"a": 300, "b": 9}
    assert collect_rows(ranked) == sorted(
        (group, value, sizes[group] - value) for group, value in values
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = shuffled_names(400)
    star = [("😀", f"Ｚ{i}") for i in range(200)]
    edges = spark.createDataFrame(
        [*pairwise(chain), *star, ("solo", "solo")], ["src", "dst"]
    )
    expected = dict.fromkeys(chain, "n0") | {
        node: "Ｚ0" for edge in star for node in edge
    }
    assert collect_rows(graph.connected_components(edges)) == sorted(expected.items())


def test_genres_are_inherited_along_long_chain(spark, tmp_path):
    chain = shuffled_names(41)
    credit_lists = [*pairwise(chain), ("lost", "stranded"), ("alone",)]
    plays = [
        raw_play(utc_datetime("2024-01-01") + timedelta(hours=i), artists=artists)
        for i, artists in enumerate(credit_lists)
    ]
    tags = [
        {"artist_id": artist, "genre": f"of {artist}"}
        for artist in (chain[0], chain[-1])
    ]
    data_dir = write_tables(tmp_path, raw_plays=plays, artist_genres=tags)

    expected = [(artist, None, None, []) for artist in ("alone", "lost", "stranded")]
    for index in range(1, 40):
        hops, source = min((index, chain[0]), (40 - index, chain[-1]))
        expected.append((chain[index], hops, source, [f"of {source}"]))
    assert collect_rows(queries.inherit_genres(spark, data_dir)) == sorted(expected)


def test_label_propagation_converges_when_component_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"})
    chain = shuffled_names(9)
    edges = spark.createDataFrame(list(pairwise(chain)), ["src", "dst"]).repartition(3)
    seeds = spark.createDataFrame(
        [(chain[0], 0, "x")], "node string, distance int, label string"
    )
    expected = sorted((node, distance, "x") for distance, node in enumerate(chain))
    assert collect_rows(graph.propagate_labels(edges, seeds)) == expected


def test_counts_collaborators_on_long_credit_list(spark, tmp_path):
    artist_ids = shuffled_names(20_000)
    credit_lists = [
        artist_ids,
        artist_ids[1:],
        ["n1", "n2"],
        ["n1", "n3", "guest"],
        ["guest", "n1"],
        ["alone"],
    ]
    plays = [
        raw_play(f"2024-01-0{day}", artists=artists)
        for day, artists in enumerate(credit_lists, 1)
    ]
    actual = queries.collaboration_groups(
        spark, write_tables(tmp_path, raw_plays=plays)
    )
    expected = dict.fromkeys(artist_ids, 19_999) | {
        "n1": 20_000,
        "n3": 20_000,
        "guest": 2,
        "alone": 0,
    }
    assert dict(collect_rows(actual, "artist_id", "collaborators")) == expected


def test_co_listened_artists_avoids_pair_explosion_on_long_credit_list(spark, tmp_path):
    artist_ids = sorted(shuffled_names(20_000))
    plays = [
        raw_play("2024-01-01", artists=artist_ids, listener_id=listener)
        for listener in (1, 2)
    ]
    actual = queries.co_listened_artists(spark, write_tables(tmp_path, raw_plays=plays))
    expected = [
        (artist, other)
        for artist in artist_ids
        for other in [x for x in artist_ids[:11] if x != artist][:10]
    ]
    assert collect_rows(actual, "artist_id", "other_artist_id") == expected


def test_large_sets_of_common_elements_yield_few_candidates(spark):
    rng = random.Random(0)
    rows = [(set_id, sorted(rng.sample(range(60), 12)), 12) for set_id in range(1000)]
    sets = spark.createDataFrame(rows, "set_id int, elements array<int>, size int")
    assert candidate_pairs(sets, Fraction(1, 2)).count() < 0.01 * 1000**2


def test_join_unheard_candidates_finds_low_ranked_items(spark):
    candidates = spark.range(1, 5001).selectExpr(
        "'only' AS shelf", "id AS item", "id AS rank"
    )
    listener_groups = spark.createDataFrame(
        [(1, "only"), (2, "only")], ["listener_id", "shelf"]
    )
    history = candidates.where("rank <= 4000 AND rank != 70").selectExpr(
        "1L AS listener_id", "item"
    )
    actual = join_unheard_candidates(
        listener_groups, candidates, history, "shelf", "item", 3
    )
    expected = [(1, 70), (1, 4001), (1, 4002), (2, 1), (2, 2), (2, 3)]
    assert collect_rows(actual, "listener_id", "item") == expected


def reference_flow_rank(artist_plays: list[tuple]) -> dict[str, tuple[int, float]]:
    artists = {artist for _, _, artist in artist_plays}
    transitions = defaultdict(Counter)
    for (listener, ts, src), (next_listener, next_ts, dst) in pairwise(
        sorted(artist_plays)
    ):
        if (
            listener == next_listener
            and src != dst
            and next_ts - ts <= timedelta(minutes=30)
        ):
            transitions[src][dst] += 1
    scores = dict.fromkeys(artists, 1 / len(artists))
    for _ in range(20):
        contributions = Counter()
        for src, score in scores.items():
            out_weights = transitions[src] or Counter(artists)
            share = score / out_weights.total()
            contributions.update(
                {dst: share * count for dst, count in out_weights.items()}
            )
        scores = {
            artist: 0.15 / len(artists) + 0.85 * contributions[artist]
            for artist in artists
        }
    in_weights = sum(transitions.values(), Counter())
    return {
        artist: (in_weights[artist], pytest.approx(scores[artist], rel=1e-9))
        for artist in artists
    }


@pytest.mark.parametrize("with_dead_ends", [False, True])
def test_flow_rank_matches_reference_page_rank(
    spark, messy_dir, tmp_path, with_dead_ends
):
    data_dir = messy_dir
    if with_dead_ends:
        artist_by_minute = {
            0: "a",
            30: "b",
            31: "a",
            32: "c",
            63: "d",
            200: "b",
            201: "b",
            202: "e",
        }
        plays = [
            raw_play(
                utc_datetime("2024-01-01 05:45") + timedelta(minutes=minute),
                artists=[artist],
            )
            for minute, artist in artist_by_minute.items()
        ]
        data_dir = write_tables(tmp_path, raw_plays=plays)
    plays_df = read_plays(spark, data_dir)
    artist_plays = plays_df.select(
        "listener_id", "played_at", primary_artist("artist_ids")
    ).dropna()
    actual = collect_rows(queries.artist_flow_rank(spark, data_dir))
    assert {
        artist: tuple(metrics) for artist, *metrics in actual
    } == reference_flow_rank(collect_rows(artist_plays))


def test_page_rank_distributes_full_score_of_sharded_hub(spark):
    weights = np.zeros((30, 30))
    weights[0, 1:], weights[1:10, 0] = np.arange(1, 30), 1
    edge_rows = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    edges = spark.createDataFrame(edge_rows, ["src", "dst", "weight"])
    actual = page_rank(spark.range(30).toDF("node"), edges, iterations=3, shard_edges=4)

    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(30, 1 / 30)
    for _ in range(3):
        expected = 0.15 / 30 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    assert [score for _, score in collect_rows(actual)] == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(1, 3)])
def test_top_k_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    sizes = [1, 2, 3, 4, 5, 6, 10, 12]
    sets = {
        name: set(rng.sample("abcdefghijklmnop", rng.choice(sizes)))
        for name in shuffled_names(200)
    } | {f"copy {i}": {"a", "b"} for i in range(100)}

    expected = []
    for name, left in sorted(sets.items()):
        scores = [
            (-Fraction(len(left & right), len(left | right)), other)
            for other, right in sets.items()
        ]
        neighbours = [
            other
            for score, other in sorted(scores)
            if other != name and -score >= threshold
        ]
        expected += [
            (name, rank, other, len(left & sets[other]))
            for rank, other in enumerate(neighbours[:3], 1)
        ]
    items = spark.createDataFrame(
        [(name, sorted(elements)) for name, elements in sets.items()]
    )
    actual = top_k_similar_sets(items.toDF("id", "elements"), 3, threshold)
    assert collect_rows(actual, "id", "position", "neighbour", "shared") == expected
