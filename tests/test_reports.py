"""Tests for views and dashboard panels, using six synthetic plays and hand-computed results."""

from datetime import date

import pytest

from listenlake import tables
from listenlake.operators.periods import Period, with_local_time
from listenlake.operators.plays import flatten_plays
from listenlake.reports import dashboard, views
from tests.builders import make_df, raw_play, collect_rows

# Seven hours ahead of UTC, so local midnight falls between the first two plays.
TIMEZONE = "Asia/Novosibirsk"


@pytest.fixture(scope="module")
def plays(spark):
    duet = {"artists": ("ana", "bo"), "explicit": True}
    local_file = {"name": "Demo", "artists": [{"id": None, "name": "Ana"}]}
    records = [
        raw_play("2024-01-01 16:59:59.999", **duet),
        raw_play("2024-01-01 17:00", **duet),
        raw_play("2024-01-01 18:00", **duet),
        raw_play("2024-01-02 03:00", "re-release", ("ana", "bo"), explicit=False),
        raw_play("2024-01-02 03:30", "uncredited", (), name="Noise"),
        raw_play("2024-01-02 05:00", None) | {"track": local_file},
    ]
    return flatten_plays(make_df(spark, tables.RAW_PLAYS, records))


@pytest.fixture(scope="module")
def tags(spark):
    rows = [("ana", "indie"), ("ana", "Rock"), ("ana", "rock"), ("bo", "rock")]
    return spark.createDataFrame(rows, tables.ARTIST_GENRES.schema)


def test_re_releases_are_separate_in_track_stats_and_merged_in_top_tracks(plays):
    assert collect_rows(views.track_stats(plays), "track_id", "play_count") == [
        (None, 1),
        ("re-release", 1),
        ("t1", 3),
        ("uncredited", 1),
    ]
    assert collect_rows(dashboard.top_tracks(plays)) == [
        (1, "Dawn", "Ana, Bo", 4),
        (2, "Demo", "Ana", 1),
        (3, "Noise", "", 1),
    ]


def test_local_file_counts_as_play_but_not_as_unique_track(plays):
    actual = collect_rows(
        views.artist_stats(plays), "artist_name", "play_count", "unique_tracks"
    )
    assert actual == [("Ana", 5, 2), ("Bo", 4, 2)]


def test_listening_by_day_uses_local_dates_and_counts_distinct_explicit_tracks(plays):
    assert collect_rows(views.listening_by_day(plays, TIMEZONE)) == [
        (TIMEZONE, date(2024, 1, 1), 1, 1, 1),
        (TIMEZONE, date(2024, 1, 2), 5, 3, 1),
    ]


def test_uncredited_play_is_counted_in_daily_chart_but_not_in_summary(plays):
    second_day_plays = with_local_time(
        plays, TIMEZONE, Period(date(2024, 1, 2), date(2024, 1, 2))
    )
    assert collect_rows(dashboard.period_daily(second_day_plays), "play_count") == [
        (5,)
    ]
    summary = dashboard.period_summary(second_day_plays)
    assert collect_rows(summary, "total_plays", "unique_tracks", "unique_artists") == [
        (4, 2, 2)
    ]


def test_top_genres_deduplicates_tags_per_play_and_is_case_sensitive(plays, tags):
    expected = [(1, "Rock", 4), (2, "indie", 4), (3, "rock", 4)]
    assert collect_rows(dashboard.top_genres(plays, tags)) == expected


def test_recent_plays_joins_tags_on_artist_id_not_name(plays, tags):
    recent = dashboard.recent_plays(with_local_time(plays, TIMEZONE), tags, k=3)
    assert collect_rows(recent, "position", "played_label", "artists", "genres") == [
        (1, "вторник, 2 января 2024 г., 12:00", "Ana", "—"),
        (2, "вторник, 2 января 2024 г., 10:30", "", "—"),
        (3, "вторник, 2 января 2024 г., 10:00", "Ana, Bo", "Rock, indie, rock"),
    ]
