"""Tests that sketch estimates stay within their documented error bounds."""

import pytest

from listenlake.plans.queries import approx_rolling_uniques
from listenlake.reports import queries, sketches
from listenlake.specification import build_specification_sql
from tests.builders import collect_rows
from tests.comparison import run_sql

PLAYS_SUBQUERY = f"({build_specification_sql('plays')})"


@pytest.fixture(params=["large_sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(
    data_dir: str, sql: str, key_length: int = 1
) -> dict[tuple, tuple]:
    rows = (tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    return {row[:key_length]: row[key_length:] for row in rows}


def assert_close_counts(estimates: list[tuple], expected: dict[tuple, tuple]) -> None:
    assert [row[:1] for row in estimates] == sorted(expected)
    for key, play_count, *distinct_counts in estimates:
        exact_play_count, *exact_distinct_counts = expected[key,]
        assert play_count == exact_play_count
        assert distinct_counts == pytest.approx(exact_distinct_counts, rel=0.05, abs=2)


def test_artist_audience(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""SELECT artist_id, count(*), count(DISTINCT listener_id), count(DISTINCT track_id)
            FROM ({build_specification_sql("identified_credits")}) GROUP BY ALL""",
    )
    assert_close_counts(
        collect_rows(queries.approx_artist_audience(spark, data_dir)), expected
    )


def test_rolling_uniques(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""WITH dated AS (SELECT *, timezone('UTC', played_at)::DATE AS day FROM {PLAYS_SUBQUERY})
            SELECT last_day, count(*), count(DISTINCT listener_id), count(DISTINCT track_id)
            FROM (SELECT DISTINCT day AS last_day FROM dated)
            JOIN dated ON day BETWEEN last_day - 27 AND last_day GROUP BY ALL""",
    )
    assert_close_counts(collect_rows(approx_rolling_uniques(spark, data_dir)), expected)


def test_ingest_delay(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT source, date_trunc('month', timezone('UTC', event_at))::DATE,
                  list_sort(list(floor((epoch_us(ingested_at) - epoch_us(event_at)) / 1e6)))
           FROM (SELECT 'play' AS source, played_at AS event_at, ingested_at FROM raw_plays
                 UNION ALL SELECT 'scrobble', scrobbled_at, ingested_at FROM raw_scrobbles
                 UNION ALL SELECT 'export', ended_at, ingested_at FROM raw_export) GROUP BY ALL""",
        key_length=2,
    )
    actual = collect_rows(queries.approx_ingest_delay(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(expected)
    for source, month, count, *quantiles, max_delay in actual:
        (delays,) = expected[source, month]
        assert (count, max_delay) == (len(delays), delays[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_heavy_tracks(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""SELECT month, track_id, count(*), (sum(count(*)) OVER (PARTITION BY month))::BIGINT
            FROM (SELECT *, date_trunc('month', timezone('UTC', played_at))::DATE AS month
                  FROM {PLAYS_SUBQUERY} WHERE track_id IS NOT NULL) GROUP BY month, track_id""",
        key_length=2,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_heavy_tracks(spark, data_dir))
    }
    assert actual.keys() >= {
        key for key, (count, total) in expected.items() if count >= 0.005 * total
    }
    for key, (estimate, month_plays) in actual.items():
        count, total = expected[key]
        assert month_plays == total
        assert count >= 0.003 * total
        assert abs(estimate - count) <= 0.001 * total


def test_heavy_tracks_are_detected_when_sketch_capacity_is_exceeded(spark):
    # One track has 1% of the plays, one 0.5%, one 0.2%, and all others a single play.
    plays = spark.range(30 * sketches.TRACK_COUNTERS).selectExpr(
        "timestamp_seconds(id % 1000) AS played_at",
        """CASE WHEN id % 100 = 0 THEN 'hit' WHEN id % 200 = 1 THEN 'liked'
                WHEN id % 500 = 2 THEN 'minor' ELSE string(id) END AS track_id""",
    )
    actual = collect_rows(
        sketches.approx_heavy_tracks(plays), "track_id", "play_estimate", "month_plays"
    )
    shares = {track: estimate / total for track, estimate, total in actual}
    assert shares == pytest.approx({"hit": 0.01, "liked": 0.005}, abs=0.001)
