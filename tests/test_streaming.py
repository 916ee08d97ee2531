"""Streaming tests for late and out-of-order data, restarts, and micro-batch replays."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from listenlake import tables
from listenlake.plans import feeds
from listenlake.sources.landing import stream_landed
from listenlake.storage.warehouse import Warehouse
from listenlake.streaming import (
    activity,
    artist_tags,
    links,
    live,
    open_runs,
    runner,
    sessions,
)
from listenlake.streaming.ingest import follow_landing
from listenlake.streaming.listener_genres import LISTENER_GENRES, follow_listener_genres
from listenlake.streaming.results import ResultTable
from listenlake.tables import Table
from tests.builders import (
    artist_info,
    utc_datetime,
    append_landed_file,
    make_df,
    lookup,
    play_item,
    raw_play,
    raw_scrobble,
    collect_rows,
    write_tables,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def arriving(spark, tmp_path):
    """Provide a helper that lands new records and returns a stream of the table's landed files."""

    def append_and_stream(table: Table, *records: dict):
        return stream_landed(
            spark, append_landed_file(tmp_path, table, list(records)), table
        )

    return append_and_stream


@pytest.fixture
def crash_after_batch(monkeypatch):
    """Provide a helper that fails a stream after it writes a batch but before Spark commits it."""
    original_start = runner.start

    def start_failing_query(stream, batch_handler, checkpoint, every):
        def process_batch_and_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise OSError("made-up failure")

        return original_start(stream, process_batch_and_fail, checkpoint, every)

    def run_until_failure(start_query, *args) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(runner, "start", start_failing_query)
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                start_query(*args).awaitTermination()

    return run_until_failure


def test_landed_files_load_once_and_backfills_are_kept(
    warehouse, tmp_path, crash_after_batch
):
    landing_dir = tmp_path / "play_pages/listener_id=7"
    landing_dir.mkdir(parents=True)
    (landing_dir / "1.json").write_text(
        json.dumps({"items": [play_item("2024-04-01T00:00:00Z")]})
    )
    crash_after_batch(follow_landing, warehouse, str(tmp_path), feeds.PLAY_FEED)
    (landing_dir / "2.json").write_text(
        json.dumps({"items": [play_item("2019-01-01T00:00:00Z")]})
    )
    follow_landing(warehouse, str(tmp_path), feeds.PLAY_FEED).awaitTermination()

    stored_rows = collect_rows(
        warehouse.read(tables.RAW_PLAYS), "listener_id", "played_at"
    )
    assert stored_rows == [
        (7, utc_datetime("2019-01-01")),
        (7, utc_datetime("2024-04-01")),
    ]
    assert collect_rows(warehouse.read(tables.LOAD_CURSORS), "played_at") == [
        (utc_datetime("2024-04-01"),)
    ]
    assert warehouse.read(tables.RESPONSE_ARCHIVE).count() == 2


def test_daily_activity_updates_after_warehouse_append(
    spark, tmp_path, output, crash_after_batch
):
    base_dir = write_tables(
        tmp_path / "base",
        raw_plays=[raw_play("2024-01-01 15:00"), raw_play("2024-03-01")],
        listeners=[{"listener_id": 1, "timezone_name": "Asia/Tokyo"}],
    )
    warehouse = Warehouse.on_top_of(spark, base_dir)
    args = (
        warehouse.read_stream(tables.RAW_PLAYS),
        warehouse.read(tables.LISTENERS),
        output,
    )
    crash_after_batch(activity.follow_daily_activity, *args)
    late_plays = [raw_play("2024-01-02 10:00"), raw_play("2024-01-02 09:00", "t2")]
    warehouse.append(tables.RAW_PLAYS, make_df(spark, tables.RAW_PLAYS, late_plays))
    activity.follow_daily_activity(*args).awaitTermination()
    assert collect_rows(ResultTable(spark, output, activity.DAILY_ACTIVITY).read()) == [
        (1, date(2024, 1, 2), 3, 2, utc_datetime("2024-01-02 10:00")),
        (1, date(2024, 3, 1), 1, 1, utc_datetime("2024-03-01")),
    ]


def test_genre_counts_are_idempotent_on_replay(
    spark, arriving, output, crash_after_batch
):
    tags_df = make_df(
        spark,
        tables.ARTIST_GENRES,
        [{"artist_id": artist_id, "genre": "pop"} for artist_id in "ab"],
    )
    initial_stream = arriving(tables.RAW_PLAYS, raw_play("2024-01-14", artists="ab"))
    crash_after_batch(activity.follow_genre_counts, initial_stream, tags_df, output)
    updated_stream = arriving(
        tables.RAW_PLAYS, raw_play("2024-01-08 23:59", artists="a")
    )
    activity.follow_genre_counts(updated_stream, tags_df, output).awaitTermination()
    counts = collect_rows(ResultTable(spark, output, activity.GENRE_COUNTS).read())
    assert [row[-1] for row in counts] == [1] * 6 + [2] + [1] * 6
    assert counts[6] == (
        utc_datetime("2024-01-08"),
        utc_datetime("2024-01-15"),
        "pop",
        2,
    )


def test_backfill_merges_sessions(spark, arriving, output, crash_after_batch):
    def append_scrobbles(*times: str):
        records = (raw_scrobble(f"2024-01-01 {time}", time) for time in times)
        return arriving(tables.RAW_SCROBBLES, *records)

    start_query = sessions.follow_scrobble_sessions
    start_query(
        append_scrobbles("10:00", "11:00", "11:30:01"), output
    ).awaitTermination()
    result_table = ResultTable(spark, output, sessions.SCROBBLE_SESSIONS)
    assert result_table.read().count() == 3
    crash_after_batch(start_query, append_scrobbles("10:30"), output)
    start_query(append_scrobbles("09:45"), output).awaitTermination()
    assert collect_rows(result_table.read()) == [
        (1, utc_datetime("2024-01-01 09:45"), utc_datetime("2024-01-01 11:00"), 4),
        (
            1,
            utc_datetime("2024-01-01 11:30:01"),
            utc_datetime("2024-01-01 11:30:01"),
            1,
        ),
    ]


def test_artist_tags_use_latest_valid_lookup_regardless_of_arrival_order(
    spark, arriving, output, crash_after_batch
):
    first_batch = [
        lookup(5, "ana", artist_info("Ana", "new")),
        lookup(1, "bo", artist_info("Bo", "old")),
    ]
    second_batch = [
        lookup(4, "ana", artist_info("Ana", "old")),
        lookup(2, "bo", {"error": 6}),
    ]
    start_query = artist_tags.follow_artist_tags
    crash_after_batch(
        start_query,
        arriving(tables.ARTIST_LOOKUPS, *first_batch, lookup(9, "ana", "")),
        output,
    )
    start_query(
        arriving(tables.ARTIST_LOOKUPS, *second_batch), output
    ).awaitTermination()
    tags_df = ResultTable(spark, output, artist_tags.ARTIST_TAGS).read()
    assert collect_rows(tags_df, "artist_id", "lookup_id", "genres") == [
        ("ana", 5, ["new"]),
        ("bo", 2, []),
    ]
    assert collect_rows(
        Warehouse(spark, output).read(tables.REJECTED_DOCUMENTS), "document_id"
    ) == [(9,)]
    assert collect_rows(Warehouse(spark, output).read(tables.ARTIST_GENRES)) == [
        ("ana", "new")
    ]


def test_late_and_cleared_tags_update_listener_genres(
    spark, arriving, output, crash_after_batch
):
    plays_stream = arriving(
        tables.RAW_PLAYS, raw_play("2024-01-01", artists=("ana", "bo"))
    )
    lookups_stream = arriving(
        tables.ARTIST_LOOKUPS, lookup(1, "bo", artist_info("Bo", "pop", "old"))
    )
    crash_after_batch(follow_listener_genres, plays_stream, lookups_stream, output)
    arriving(tables.RAW_PLAYS, raw_play("2023-01-01", listener_id=2))
    late_lookups = lookup(2, "bo", {"error": 6}), lookup(
        3, "ana", artist_info("Ana", "pop")
    )
    arriving(tables.ARTIST_LOOKUPS, *late_lookups)
    follow_listener_genres(plays_stream, lookups_stream, output).awaitTermination()
    assert collect_rows(ResultTable(spark, output, LISTENER_GENRES).read()) == [
        (1, "pop", 1, utc_datetime("2024-01-01")),
        (2, "pop", 1, utc_datetime("2023-01-01")),
    ]


def test_live_genre_counts_include_plays_ingested_before_tags(spark, warehouse):
    warehouse.append(
        tables.RAW_PLAYS, make_df(spark, tables.RAW_PLAYS, [raw_play("2024-01-01")])
    )
    live.follow_warehouse(warehouse, "genre_counts").awaitTermination()
    tags_df = make_df(
        spark, tables.ARTIST_GENRES, [{"artist_id": "ana", "genre": "pop"}]
    )
    warehouse.replace(tables.ARTIST_GENRES, tags_df)
    live.follow_warehouse(warehouse, "genre_counts").awaitTermination()
    counts_df = live.live_tables(warehouse)["genre_counts"]
    assert collect_rows(counts_df, "genre", "play_count") == [("pop", 1)] * 7


def test_open_runs_handle_out_of_order_events_and_flag_overdue(
    spark, arriving, output, crash_after_batch
):
    def append_run_events(*events: tuple):
        records = (
            {
                "run_id": run_id,
                "listener_id": 1,
                "job_name": "scrobbles",
                "status": status,
            }
            | {"logged_at": utc_datetime(f"2024-01-01 {time}")}
            for run_id, status, time in events
        )
        return arriving(tables.RUN_EVENTS, *records)

    def collect_open_runs() -> list[tuple]:
        return collect_rows(
            Warehouse(spark, output).read(open_runs.OPEN_RUNS), "run_id", "overdue"
        )

    initial_stream = append_run_events(
        (1, "failed", "10:00"), (2, "running", "09:00"), (3, "running", "09:30")
    )
    crash_after_batch(open_runs.follow_open_runs, initial_stream, output)
    assert collect_open_runs() == [(2, False), (3, False)]
    updated_stream = append_run_events(
        (1, "running", "09:59"), (3, "succeeded", "09:31"), (2, "paused", "10:01")
    )
    open_runs.follow_open_runs(updated_stream, output).awaitTermination()
    assert collect_open_runs() == [(2, True)]


def test_scrobble_links_match_late_records_from_either_stream(
    spark, arriving, output, crash_after_batch
):
    plays_stream = arriving(tables.RAW_PLAYS, raw_play("2024-01-31 23:59:30"))
    scrobbles_stream = arriving(
        tables.RAW_SCROBBLES, raw_scrobble("2023-06-01", "early")
    )
    links.follow_scrobble_links(
        plays_stream, scrobbles_stream, output
    ).awaitTermination()
    arriving(tables.RAW_PLAYS, raw_play("2023-06-01 00:01"))
    late_scrobbles = [
        raw_scrobble("2024-02-01 00:00:30", "late"),
        raw_scrobble("2024-02-01 00:00:31", "far"),
    ]
    arriving(tables.RAW_SCROBBLES, *late_scrobbles)
    crash_after_batch(
        links.follow_scrobble_links, plays_stream, scrobbles_stream, output
    )
    links.follow_scrobble_links(
        plays_stream, scrobbles_stream, output
    ).awaitTermination()
    links_df = Warehouse(spark, output).read(links.SCROBBLE_LINKS)
    assert collect_rows(links_df, "event_key") == [("early",), ("late",)]


def test_result_table_reads_latest_snapshot_and_subsequent_changes(spark, output):
    table = Table("pairs", {"key": "string", "value": "int"}, key=("key",))
    result_table = ResultTable(spark, output, table, compact_every=2)

    def make_pairs_df(**values: int):
        return spark.createDataFrame(list(values.items()), table.schema)

    result_table.upsert(0, make_pairs_df(a=0, b=0, c=0))
    result_table.upsert(1, make_pairs_df(a=1), removed=make_pairs_df(b=0))
    result_table.upsert(2, make_pairs_df(c=2))
    Path(output, "pairs/changes-3").mkdir()
    assert collect_rows(result_table.read()) == [("a", 1), ("c", 2)]
    assert collect_rows(result_table.read(before_batch=1)) == [
        ("a", 0),
        ("b", 0),
        ("c", 0),
    ]
    input_dirs = {Path(file).parent.name for file in result_table.read().inputFiles()}
    assert input_dirs == {"full-1", "changes-2"}
