"""Tests for play and scrobble ingestion: storage, run logging, quarantine and failure recovery."""

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from listenlake import tables
from listenlake.execution import run_concurrently
from listenlake.plans import archive, audit, feeds, ingest, queries
from listenlake.plans.ingest import LoadReport
from listenlake.plans.listens import stage_listens
from listenlake.plans.mart import refresh_mart
from listenlake.plans.quarantine import RejectedInputError
from listenlake.plans.refresh import refresh
from listenlake.reports.ledger import run_ledger
from listenlake.service import SERVICE_SETTING
from listenlake.storage.warehouse import Warehouse
from tests.builders import (
    artist_info,
    utc_datetime,
    append_landed_file,
    export_file,
    export_record,
    make_df,
    lookup,
    play_item,
    play_page,
    collect_rows,
    scrobble_body,
    scrobble_item,
    scrobble_page,
    write_tables,
    make_zip,
)

FIRST_RUN = utc_datetime("2024-05-01")
SECOND_RUN = utc_datetime("2024-05-02")
PLAY_PAGES = [
    play_page(
        2,
        [
            play_item("2024-01-01T20:00:00+03:00", "late"),
            play_item("2024-02-01T00:00:00Z"),
        ],
    ),
    play_page(
        1, [play_item("2024-01-01T17:00:00Z", "won"), play_item("2024-01-01T17:00:00Z")]
    ),
    play_page(3, [play_item("2024-03-01T00:00:00Z"), play_item("2024-03-01 00:00")]),
]


def load_plays(warehouse, pages, run_time=FIRST_RUN, **options) -> LoadReport:
    documents_df = make_df(warehouse.spark, tables.PLAY_PAGES, pages)
    return ingest.load(warehouse, feeds.PLAY_FEED, documents_df, run_time, **options)


def load_scrobbles(warehouse, pages) -> LoadReport:
    documents_df = make_df(warehouse.spark, tables.SCROBBLE_PAGES, pages)
    return ingest.load(warehouse, feeds.SCROBBLE_FEED, documents_df)


def load_exports(warehouse, uploads) -> LoadReport:
    documents_df = make_df(warehouse.spark, tables.EXPORT_FILES, uploads)
    return ingest.load(warehouse, feeds.EXPORT_FEED, documents_df)


def runs(warehouse) -> list[tuple]:
    ledger_df = run_ledger(warehouse.read(tables.RUN_EVENTS)).where(
        "started_at <= finished_at"
    )
    return collect_rows(
        ledger_df, "status", "extracted_count", "inserted_count", "error_message"
    )


def test_load_stores_archives_and_quarantines_idempotently_and_logs_every_run(
    warehouse,
):
    assert load_plays(warehouse, PLAY_PAGES + PLAY_PAGES) == LoadReport(3, 1, 1, 4, 2)
    assert runs(warehouse) == [
        ("failed", None, None, "bad_time: 2024-03-01 00:00"),
        ("succeeded", 2, 1, None),
        ("succeeded", 2, 1, None),
    ]
    assert load_plays(warehouse, PLAY_PAGES, SECOND_RUN) == LoadReport(3, 1, 1, 4, 0)
    assert len(runs(warehouse)) == 6

    raw_plays_df = warehouse.read(tables.RAW_PLAYS)
    assert collect_rows(
        raw_plays_df, "played_at", "track_id", "page_id", "ingested_at"
    ) == [
        (utc_datetime("2024-01-01 17:00"), "won", 1, FIRST_RUN),
        (utc_datetime("2024-02-01"), "t1", 2, FIRST_RUN),
    ]
    payload = raw_plays_df.where("page_id = 1").first().payload
    assert json.loads(payload) == play_item("2024-01-01T17:00:00Z", "won")
    assert collect_rows(warehouse.read(tables.LOAD_CURSORS)) == [
        (1, "recently_played", utc_datetime("2024-02-01"), FIRST_RUN)
    ]
    assert collect_rows(
        warehouse.read(tables.RESPONSE_ARCHIVE), "page_id", "body"
    ) == sorted((page["page_id"], page["body"]) for page in PLAY_PAGES)
    rejected_df = warehouse.read(tables.REJECTED_DOCUMENTS)
    assert collect_rows(rejected_df, "source", "document_id", "reject_reason") == [
        ("play_pages", 3, "bad_time")
    ]


def test_late_arriving_plays_are_inserted_without_changing_existing_cursors(
    spark, tmp_path
):
    cursors = [
        {
            "listener_id": 1,
            "stream_name": stream,
            "played_at": cursor_time,
            "updated_at": cursor_time,
        }
        for stream, cursor_time in [
            ("recently_played", utc_datetime("2024-04-01")),
            ("scrobbles", utc_datetime("2020-01-01")),
        ]
    ]
    warehouse = Warehouse.on_top_of(spark, write_tables(tmp_path, load_cursors=cursors))
    items = [play_item("2024-01-01T00:00:00Z"), play_item("2024-01-01T00:00:00.500Z")]
    report = load_plays(
        warehouse, [play_page(1, items), play_page(2, items, listener_id=2)]
    )
    assert report.inserted == 4
    assert collect_rows(warehouse.read(tables.LOAD_CURSORS)) == [
        *(tuple(cursor.values()) for cursor in cursors),
        (2, "recently_played", utc_datetime("2024-01-01 00:00:00.500"), FIRST_RUN),
    ]


def test_rerun_recovers_from_failed_cursor_write(warehouse, monkeypatch):
    def raise_storage_error(table, new_rows):
        raise OSError("storage went away")

    monkeypatch.setattr(warehouse, "replace", raise_storage_error)
    with pytest.raises(OSError):
        load_plays(warehouse, PLAY_PAGES[:1])
    assert runs(warehouse) == [("failed", None, None, "OSError: storage went away")]
    assert warehouse.read(tables.LOAD_CURSORS).isEmpty()

    reopened_warehouse = Warehouse(warehouse.spark, warehouse.folder)
    assert load_plays(reopened_warehouse, PLAY_PAGES[:1]).inserted == 0
    assert reopened_warehouse.read(tables.RAW_PLAYS).count() == 2
    assert collect_rows(reopened_warehouse.read(tables.LOAD_CURSORS), "played_at") == [
        (utc_datetime("2024-02-01"),)
    ]


@pytest.mark.parametrize("job", [ingest.ingest_plays, audit.audit_play_loads])
def test_strict_mode_fails_before_any_write(warehouse, tmp_path, job):
    landing_dir = append_landed_file(
        tmp_path / "landing", tables.PLAY_PAGES, PLAY_PAGES
    )
    with pytest.raises(RejectedInputError, match="bad_time.*document_id=3"):
        job(warehouse, landing_dir, strict=True)
    assert not (tmp_path / "warehouse").exists()


def test_audit_reports_first_reject_reason_and_writes_only_rejected_documents(
    warehouse, tmp_path
):
    valid_timestamp = "2024-01-01T00:00:00Z"
    cases = [
        ("<html>", "malformed"),
        ({"error": None, "items": 3}, "api_error"),
        ({"items": None}, "bad_items"),
        ([{"track": None}], "bad_time"),
        ([{"played_at": valid_timestamp, "track": None}], "bad_track"),
        ([{"played_at": valid_timestamp}], None),
        ({}, None),
    ]
    pages = [play_page(page_id, content) for page_id, (content, _) in enumerate(cases)]
    audit_df = audit.audit_play_loads(
        warehouse, append_landed_file(tmp_path, tables.PLAY_PAGES, pages)
    )
    assert collect_rows(audit_df, "page_id", "reject_reason") == [
        (page_id, reason) for page_id, (_, reason) in enumerate(cases)
    ]
    assert [path.name for path in (tmp_path / "warehouse").iterdir()] == [
        "rejected_documents"
    ]
    assert warehouse.read(tables.REJECTED_DOCUMENTS).count() == 5


def test_scrobble_event_key_ignores_case_and_surrounding_whitespace(warehouse):
    items = [
        {"name": "Live", "artist": {"#text": "Ana"}},
        scrobble_item(
            "1704128400", " Dawn\t", {"#text": "Straße"}, album={"#text": ""}
        ),
        scrobble_item(1704128400, "DAWN", "STRASSE"),
        scrobble_item("1704128460", " "),
    ]
    pages = [scrobble_page(1, scrobble_body(items))]
    assert load_scrobbles(warehouse, pages) == LoadReport(1, 0, 0, 4, 1)
    assert load_scrobbles(warehouse, pages).inserted == 0
    raw_scrobbles_df = warehouse.read(tables.RAW_SCROBBLES)
    assert collect_rows(
        raw_scrobbles_df, "event_key", "artist_name", "track_name", "album_name"
    ) == [
        (
            "c459c87c74f6b9f08aee19257952e8bcfc6066eedf57b6b45d964633cabedf4e",
            "Straße",
            "Dawn",
            None,
        )
    ]
    # The item with a blank track name is not stored, but it was read, so it advances the cursor.
    assert collect_rows(warehouse.read(tables.LOAD_CURSORS), "played_at") == [
        (utc_datetime("2024-01-01 17:01"),)
    ]


def test_cursor_advances_only_after_all_batch_pages_are_loaded(warehouse):
    first_page = scrobble_page(1, scrobble_body(scrobble_item(300), total_pages=2))
    assert (
        load_scrobbles(
            warehouse, [first_page, scrobble_page(2, {"error": 8}, page=2)]
        ).inserted
        == 1
    )
    assert warehouse.read(tables.LOAD_CURSORS).isEmpty()

    load_scrobbles(
        warehouse, [scrobble_page(3, scrobble_body([scrobble_item(60)], "2"), page=2)]
    )
    assert collect_rows(warehouse.read(tables.LOAD_CURSORS), "played_at") == [
        (utc_datetime("1970-01-01 00:05"),)
    ]


def test_batch_with_unretried_error_page_fails_but_valid_pages_load(warehouse):
    error_body = {"error": 8, "message": "Try again"}
    pages = [
        scrobble_page(1, scrobble_body([scrobble_item(300)], total_pages=2)),
        scrobble_page(2, error_body, page=2),
        scrobble_page(3, error_body, batch_id=2),
        scrobble_page(4, scrobble_body([scrobble_item(60)]), batch_id=2),
    ]
    assert load_scrobbles(warehouse, pages) == LoadReport(2, 1, 2, 2, 2)
    message = "api_error: 8: Try again"
    assert runs(warehouse) == [
        ("failed", None, None, message),
        ("succeeded", 1, 1, None),
    ]
    assert collect_rows(warehouse.read(tables.LOAD_CURSORS), "played_at") == [
        (utc_datetime("1970-01-01 00:01"),)
    ]


def test_archived_pages_round_trip_unchanged(spark, warehouse, tmp_path):
    pages = [
        scrobble_page(1, ' {"a":\t"\\u00e9 é 😀"}\r\n', page=4),
        scrobble_page(2, None),
    ]
    landing_dir = write_tables(
        tmp_path / "in", play_pages=PLAY_PAGES, scrobble_pages=pages + pages
    )
    assert archive.archive_responses(warehouse, landing_dir) == 5
    assert archive.archive_responses(warehouse, landing_dir) == 0
    assert (
        tmp_path / "warehouse/response_archive/source=scrobbles/fetch_date=2024-04-01"
    ).is_dir()
    archived_df = archive.archived_pages(
        warehouse, "scrobbles", date(2024, 4, 1), date(2024, 4, 1)
    )
    assert collect_rows(archived_df) == collect_rows(
        make_df(spark, tables.SCROBBLE_PAGES, pages)
    )


def test_all_sources_load_concurrently_and_preserve_payloads(spark, warehouse):
    play = {"z": [1.5, None]} | play_item("2024-01-01T00:00:00Z")
    scrobble = scrobble_item("60")
    record = export_record("2024-01-01T00:00:00Z")
    # The second play page and the second scrobble page are intentionally malformed.
    run_concurrently(
        spark,
        lambda: load_plays(warehouse, [play_page(1, [play]), play_page(2, "cut off")]),
        lambda: load_scrobbles(
            warehouse,
            [
                scrobble_page(1, scrobble_body(scrobble)),
                scrobble_page(2, "", batch_id=2),
            ],
        ),
        lambda: load_exports(warehouse, [export_file(1, "any.json", [3, record])]),
    )
    assert collect_rows(
        warehouse.read(tables.LOAD_CURSORS), "stream_name", "played_at"
    ) == [
        ("recently_played", utc_datetime("2024-01-01")),
        ("scrobbles", utc_datetime("1970-01-01 00:01")),
    ]
    assert len(runs(warehouse)) == 5
    assert warehouse.read(tables.RESPONSE_ARCHIVE).count() == 4
    assert warehouse.read(tables.REJECTED_DOCUMENTS).count() == 2
    expected_payloads = [
        (tables.RAW_PLAYS, play),
        (tables.RAW_SCROBBLES, scrobble),
        (tables.RAW_EXPORT, record),
    ]
    for table, payload in expected_payloads:
        assert collect_rows(warehouse.read(table), "payload") == [
            (json.dumps(payload, separators=(",", ":")),)
        ]


def test_min_and_max_timestamps_load_idempotently(warehouse):
    items = [
        play_item("0001-01-01T00:00:00+05:00"),
        play_item("9999-12-31T23:59:59-05:00"),
    ]
    assert load_plays(warehouse, [play_page(1, items)]).inserted == 2
    assert load_plays(warehouse, [play_page(2, items)]).inserted == 0
    assert refresh_mart(warehouse).inserted == 2


def test_refresh_cleans_up_checkpoint_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"{tmp_path}/scratch")
    lookups = [lookup(1, "ana", artist_info("Ana", "pop"))]
    landing_dir = write_tables(
        tmp_path / "in", play_pages=PLAY_PAGES, artist_lookups=lookups
    )
    refresh(Warehouse(session, f"{tmp_path}/warehouse"), landing_dir)
    assert not list(Path(f"{tmp_path}/scratch/listenlake").iterdir())


def test_resolves_service_specific_fields_from_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SERVICE_SETTING, "tunes")
    warehouse = Warehouse(session, str(tmp_path))
    urls = {"web": "https://other.example", "tunes": "https://tunes.example/t1"}
    load_plays(
        warehouse,
        [play_page(1, [play_item("2024-01-01T00:00:00Z", external_urls=urls)])],
    )
    record = export_record("2024-01-01T00:00:00Z", tunes_track_uri="tunes:track:t2")
    load_exports(warehouse, [export_file(1, "any.json", [record])])
    stage_listens(warehouse)
    assert collect_rows(warehouse.read(tables.RAW_PLAYS), "track.url") == [
        (urls["tunes"],)
    ]
    assert collect_rows(warehouse.read(tables.STAGED_LISTENS), "track_id") == [
        ("t1",),
        ("t2",),
    ]
    unconfigured_warehouse = Warehouse(spark, str(tmp_path))
    assert (
        load_exports(
            unconfigured_warehouse, [export_file(2, "any.json", [record])]
        ).inserted
        == 0
    )


def test_lists_invalid_documents_from_all_sources_without_duplicates(spark, tmp_path):
    # The input intentionally includes invalid documents from every source.
    landing_dir = write_tables(
        tmp_path,
        play_pages=PLAY_PAGES * 2,
        scrobble_pages=[
            scrobble_page(4, scrobble_body(None)),
            scrobble_page(5, scrobble_body([])),
        ],
        export_files=[
            export_file(
                6, "a.zip", make_zip({"endsong_0.json": [], "endsong_1.json": {}})
            ),
            export_file(7, "a/endsong_0.json", "[{"),
            export_file(8, "a/notes.json", "[{"),
        ],
        artist_lookups=[lookup(9, "ana", {"error": 29}), lookup(10, "bo", {"error": 6})]
        * 2,
    )
    invalid_df = audit.invalid_documents(spark, landing_dir)
    assert collect_rows(
        invalid_df, "document_id", "source", "member", "reject_reason"
    ) == [
        (3, "play_pages", "", "bad_time"),
        (4, "scrobble_pages", "", "bad_items"),
        (6, "export_files", "endsong_1.json", "not_array"),
        (7, "export_files", "", "malformed"),
        (9, "artist_lookups", "", "api_error"),
    ]


def test_rejects_trailing_content_after_json_value_in_new_session(spark, tmp_path):
    # The first case only has a duplicate key and is valid; the rest are intentionally malformed.
    suffixes = ["", "}]<html>", ',"x":1', "}]}", "}]", ',["x"]]', "]", " []"]
    object_cases = list(enumerate('{"a": 1, "a": 2}' + suffix for suffix in suffixes))
    array_cases = enumerate('[{"a": 1, "a": 2}]' + suffix for suffix in suffixes)
    landing_dir = write_tables(
        tmp_path,
        play_pages=[play_page(*case) for case in object_cases],
        scrobble_pages=[scrobble_page(*case) for case in object_cases],
        export_files=[
            export_file(document_id, "any.json", body)
            for document_id, body in array_cases
        ],
        artist_lookups=[
            lookup(document_id, "ana", body) for document_id, body in object_cases
        ],
    )
    invalid_df = audit.invalid_documents(spark.newSession(), landing_dir)
    expected = [(document_id, "malformed") for document_id in range(1, len(suffixes))]
    assert collect_rows(invalid_df, "document_id", "reject_reason") == sorted(
        expected * 4
    )


def test_incremental_load_parses_only_new_documents(warehouse, tmp_path):
    parsed_page_ids = []

    def spy_inspect(pages_df):
        parsed_page_ids.append(collect_rows(pages_df, "page_id"))
        return feeds.PLAY_FEED.inspect(pages_df)

    feed = replace(feeds.PLAY_FEED, inspect=spy_inspect)
    for pages in (PLAY_PAGES[1:], [], PLAY_PAGES):
        ingest.load_landed(
            warehouse, append_landed_file(tmp_path, tables.PLAY_PAGES, pages), feed
        )
    assert parsed_page_ids == [[(1,), (3,)], [(2,)]]


def test_empty_and_touched_files_are_archived_once(warehouse, tmp_path):
    partition_dir = tmp_path / "in [1]/play_pages/listener_id=7"
    partition_dir.mkdir(parents=True)
    (partition_dir / "no bytes.json").touch()
    (partition_dir / "page.json").write_text("{}")
    assert archive.archive_responses(warehouse, f"{tmp_path}/in [1]") == 2
    os.utime(partition_dir / "page.json", (1_000_000_000, 1_000_000_000))
    assert archive.archive_responses(warehouse, f"{tmp_path}/in [1]") == 0
    archived_df = warehouse.read(tables.RESPONSE_ARCHIVE)
    assert collect_rows(archived_df, "listener_id", "body") == [(7, ""), (7, "{}")]


def test_run_log_records_failure_reasons(spark, tmp_path):
    valid_record = export_record("2024-01-01T00:00:00Z")
    error_body = {"error": 29}
    # The input intentionally includes invalid documents.
    data_dir = write_tables(
        tmp_path,
        play_pages=[
            play_page(1, {"error": {"status": 429, "message": "Slow down"}}),
            play_page(2, {"error": "plain"}),
            play_page(3, [{"played_at": 17}, {"played_at": "x"}]),
            play_page(4, [{"played_at": True}]),
        ],
        scrobble_pages=[
            scrobble_page(
                1, scrobble_body([scrobble_item(60)], total_pages=5), batch_id=5
            ),
            scrobble_page(2, error_body, batch_id=6),
            scrobble_page(
                3, scrobble_body([scrobble_item(1), scrobble_item("x")]), batch_id=7
            ),
            scrobble_page(4, error_body, batch_id=7),
        ],
        export_files=[
            export_file(
                1,
                "a.json",
                [valid_record, export_record("", endTime="noon")],
                upload_id=8,
            ),
            export_file(2, "b.json", [valid_record], upload_id=9),
            export_file(3, "c/cover.png", b"", upload_id=10),
        ],
    )
    run_log_df = queries.log_load_runs(spark, data_dir).drop("listener_id", "job_name")
    assert collect_rows(run_log_df) == [
        (1, "failed", "api_error", "429", "Slow down"),
        (2, "failed", "api_error", None, None),
        (3, "failed", "bad_time", None, "17"),
        (4, "failed", "bad_time", None, None),
        (5, "failed", "incomplete", None, None),
        (6, "failed", "api_error", "29", "Unknown error"),
        (7, "failed", "bad_time", None, "x"),
        (8, "failed", "bad_time", None, "noon"),
        (9, "succeeded", None, None, None),
        (10, "failed", "no_history", None, None),
    ]
