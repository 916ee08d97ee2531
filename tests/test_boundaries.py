"""Boundary condition tests for reports, with hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from listenlake.catalog import discover_queries
from tests.builders import (
    utc_datetime,
    play_item,
    play_page,
    raw_play,
    raw_scrobble,
    collect_rows,
    scrobble_body,
    scrobble_item,
    scrobble_page,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **records: list[dict]) -> list[tuple]:
        return collect_rows(
            discover_queries()[name](spark, write_tables(tmp_path, **records))
        )

    return run_query


def test_poll_gaps_exclude_scrobbles_within_one_minute_of_either_bound(run):
    gap_start = utc_datetime("2024-01-01 10:00")
    gap_end = utc_datetime("2024-01-01 11:00")
    plays = [raw_play(gap_start) | {"ingested_at": gap_start}]
    plays += [raw_play(gap_end + timedelta(seconds=offset)) for offset in range(50)]
    times = ["09:00", "10:01:00", "10:01:01", "10:58:59", "10:59:00"]
    scrobbles = [raw_scrobble(f"2024-01-01 {time}", time) for time in times]
    rows = run("poll_gaps", raw_plays=plays, raw_scrobbles=scrobbles)
    assert [row[2:] for row in rows] == [
        (1, False, None, gap_start, 1),
        (50, True, gap_start, gap_end, 2),
    ]


def test_scrobble_matching_breaks_ties_by_earliest_play(run):
    plays = [
        raw_play("2024-01-01 10:00", "early"),
        raw_play("2024-01-01 10:02", "late"),
    ]
    scrobbles = [
        raw_scrobble(f"2024-01-01 {t}", t) for t in ("10:01:00", "10:03:00", "10:03:01")
    ]
    rows = run("match_scrobbles_to_plays", raw_plays=plays, raw_scrobbles=scrobbles)
    assert [row[4:] for row in rows] == [
        ("early", 60_000_000),
        ("late", 60_000_000),
        (None, None),
    ]


def test_load_health_reports_p95_duration_by_start_date(run):
    start = utc_datetime("2024-01-01 23:59:59")
    base_event = {"listener_id": 1, "job_name": "scrobbles", "inserted_count": 2}
    events = [
        base_event | {"run_id": n, "status": "running", "logged_at": start}
        for n in range(21)
    ]
    for run_id in range(1, 21):
        end_fields = {"logged_at": start + timedelta(seconds=run_id), "run_id": run_id}
        events.append(
            base_event
            | end_fields
            | {"status": "failed" if run_id == 1 else "succeeded"}
        )
    assert run("load_health", run_events=events * 2) == [
        ("scrobbles", date(2024, 1, 1), 21, 1, 1, 38, 19_000)
    ]


def test_incremental_extract_overlaps_cursor_by_one_source_time_unit(run):
    cursor = {"listener_id": 1, "played_at": utc_datetime("1970-01-01 00:01:00.0009")}
    items = [play_item(f"1970-01-01T00:00:59.{millis}Z") for millis in (998, 999)]
    rows = run(
        "extract_since_cursor",
        load_cursors=[
            cursor | {"stream_name": stream}
            for stream in ("recently_played", "scrobbles")
        ],
        play_pages=[play_page(1, items)],
        scrobble_pages=[
            scrobble_page(2, scrobble_body([scrobble_item(59), scrobble_item(58)]))
        ],
    )
    assert [row[:3] for row in rows] == [("recently_played", 1, 2), ("scrobbles", 2, 1)]


def test_fan_threshold_is_two_percent_of_plays_inclusive(run):
    plays = [
        raw_play(
            utc_datetime("2024-01-01") + timedelta(hours=n),
            artists="" if n else "ab",
            listener_id=play_count,
        )
        for play_count in (1, 50, 51)
        for n in range(play_count)
    ]
    plays += [
        raw_play("2024-01-01", artists="a", listener_id=fan_id)
        for fan_id in range(100, 106)
    ]
    rows = run("co_listened_artists", raw_plays=plays)
    assert rows == [("a", 1, "b", 2, 0.5), ("b", 1, "a", 2, 0.5)]
