"""Tests for importing account exports from files, directories and ZIP archives."""

import io
import json
import os
import re
import zipfile
from contextlib import suppress

import pyarrow.parquet as pq
import pytest

from listenlake import tables
from listenlake.plans import audit, feeds, ingest, queries
from listenlake.plans.quarantine import RejectedInputError
from listenlake.reports.ledger import run_ledger
from listenlake.sources import exports
from listenlake.sources.landing import read_export_upload
from listenlake.sources.queries import read_export_archives
from listenlake.specification import build_specification_sql
from tests.builders import (
    FETCHED_AT,
    append_landed_file,
    export_file,
    export_record,
    make_df,
    collect_rows,
    write_tables,
    make_zip,
)
from tests.comparison import assert_matches_sql


def make_export_records(*tracks: str) -> list[dict]:
    return [export_record("2024-01-01T17:00:00Z", track) for track in tracks]


def test_current_and_legacy_schemas_produce_stable_event_keys(warehouse, tmp_path):
    legacy_fields = {"track_uri": "uri:t1", "trackName": "DAWN", "artistName": "ana"}
    records = [
        export_record("2024-01-01T17:00:00Z", track_uri="uri:t1", ms_played=0),
        legacy_fields
        | {"ts": "2024-01-01T17:00:00Z", "ms_played": None, "msPlayed": 5},
        legacy_fields | {"endTime": "2024-01-01T20:00:00+03:00"},
        {"ts": "2024-01-01T19:00:00Z", "episode_name": "Talk"},
        3,
    ]
    export_path = tmp_path / "any name.txt"
    export_path.write_text(json.dumps(records))
    report = ingest.import_export(warehouse, str(export_path), listener_id=7)
    assert (report.extracted, report.inserted) == (3, 2)
    raw_export_df = warehouse.read(tables.RAW_EXPORT)
    assert collect_rows(raw_export_df, "event_key", "track_name", "ms_played") == [
        ("c1915c782d4b24fd8afdcf4dd2c6aabb073b8c3cf7a6efab4fa6459693c68304", "Dawn", 0),
        (
            "e6edabf4c1aca23d37ae2772f1f5fccdf51b1ad1b2d9608364a1e6fb2934957f",
            "DAWN",
            None,
        ),
    ]
    assert (
        json.loads(raw_export_df.where("ms_played = 0").first().payload) == records[0]
    )


def test_directory_import_discovers_history_files_and_archives(warehouse, tmp_path):
    export_dir = tmp_path / "export [2024]"
    (export_dir / "old").mkdir(parents=True)
    (export_dir / "old/EndSong_2.json").write_text(
        json.dumps(make_export_records("Both", "Nested"))
    )
    # Backdate this file to check that deduplication orders by path, not modification time.
    os.utime(export_dir / "old/EndSong_2.json", (1_000_000_000, 1_000_000_000))
    (export_dir / "endsong_10.json").write_text(json.dumps(make_export_records("Both")))
    (export_dir / "playlists.json").write_text(
        json.dumps(make_export_records("Ignored"))
    )
    (export_dir / "more.zip").write_bytes(
        make_zip({"data/ENDSONG_0.JSON": make_export_records("Zipped")})
    )
    ingest.import_export(warehouse, str(export_dir), listener_id=7)
    assert ingest.import_export(warehouse, str(export_dir), listener_id=7).inserted == 0
    assert collect_rows(
        warehouse.read(tables.RAW_EXPORT), "listener_id", "track_name", "source_file"
    ) == [
        (7, "Both", "endsong_10.json"),
        (7, "Nested", "EndSong_2.json"),
        (7, "Zipped", "data/ENDSONG_0.JSON"),
    ]


def test_missing_or_empty_export_raises(warehouse, tmp_path):
    for path in (tmp_path / "missing", tmp_path):
        with pytest.raises(FileNotFoundError):
            ingest.import_export(warehouse, str(path), listener_id=7)


def test_uploads_with_invalid_file_or_no_history_fail_but_valid_files_load(
    spark, warehouse
):
    uploads = [
        export_file(1, "a/endsong_0.json", make_export_records("Loose"), upload_id=1),
        export_file(
            2, "a/endsong_1.json", [export_record("2024-01-01 17:00")], upload_id=1
        ),
        export_file(3, "a/about.txt", "Hello", upload_id=2),
        export_file(
            4,
            "cut.zip",
            make_zip({"endsong_0.json": make_export_records("Cut")})[:40],
            upload_id=3,
        ),
        export_file(5, "other.zip", make_zip({"about.txt": "Hello"}), upload_id=3),
    ]
    ingest.load(
        warehouse, feeds.EXPORT_FEED, make_df(spark, tables.EXPORT_FILES, uploads)
    )
    ledger_df = run_ledger(warehouse.read(tables.RUN_EVENTS))
    assert collect_rows(ledger_df, "status", "inserted_count", "error_message") == [
        ("failed", None, "bad_archive"),
        ("failed", None, "bad_time: 2024-01-01 17:00"),
        ("failed", None, "no_history"),
    ]
    assert collect_rows(warehouse.read(tables.RAW_EXPORT), "track_name") == [("Loose",)]
    assert collect_rows(
        warehouse.read(tables.REJECTED_DOCUMENTS), "document_id", "reject_reason"
    ) == [
        (2, "bad_time"),
        (4, "bad_archive"),
        (5, "no_history"),
    ]


def test_invalid_member_does_not_reject_entire_archive(spark, tmp_path):
    members = {
        "endsong_0.json": [*make_export_records("Good"), "not a record"],
        "endsong_1.json": '["é"]'.encode("latin-1"),
        "endsong_2.json": {"records": []},
        "endsong_3.json": make_export_records("Whole"),
    }
    # Intentionally corrupt the last member so that its checksum fails.
    corrupt_zip = make_zip(members).replace(b"Whole", b"Holed")
    landing_dir = append_landed_file(
        tmp_path, tables.EXPORT_FILES, [export_file(1, "a.ZIP", corrupt_zip)]
    )
    members_df = read_export_archives(spark, landing_dir)
    assert collect_rows(
        members_df, "member", "reject_reason", "extracted_count", "skipped_count"
    ) == [
        ("endsong_0.json", None, 1, 1),
        ("endsong_1.json", "bad_encoding", None, None),
        ("endsong_2.json", "not_array", None, None),
        ("endsong_3.json", "unreadable_member", None, None),
    ]


def test_chunked_member_is_validated_as_a_whole(spark):
    track_names = [f'{i} \\", }}, {{ ]' for i in range(40)]
    members = {
        "endsong_0.json": [
            record | {"nested": [{}, {}]}
            for record in make_export_records(*track_names)
        ],
        "endsong_1.json": [*make_export_records(*track_names), export_record("noon")],
        "endsong_2.json": json.dumps(
            [export_record("noon"), *make_export_records(*track_names)]
        )[:-1]
        + ",]",
    }
    uploads_df = make_df(
        spark, tables.EXPORT_FILES, [export_file(1, "a.zip", make_zip(members))]
    )
    inspected_df = exports.inspect_archives(uploads_df, run_bytes=500).cache()
    assert inspected_df.count() > 10
    assert collect_rows(
        exports.summarize_members(inspected_df), "member", "reject_reason"
    ) == [
        ("endsong_0.json", None),
        ("endsong_1.json", "bad_time"),
        ("endsong_2.json", "malformed"),
    ]
    records = collect_rows(
        exports.as_raw_export(inspected_df), "run", "position", "track_name"
    )
    assert [name for *_, name in records] == track_names


def test_reads_plain_and_zipped_exports_exceeding_variant_size_limit(spark, tmp_path):
    podcasts = [{"episode_name": "x" * 100_000}] * 1400
    (tmp_path / "endsong_0.json").write_text(
        json.dumps([*podcasts, *make_export_records("Last")])
    )
    with zipfile.ZipFile(tmp_path / "all.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.write(tmp_path / "endsong_0.json", "endsong_0.json")
    inspected_df = exports.inspect_uploads(
        read_export_upload(spark, str(tmp_path), 1, FETCHED_AT)
    )
    summary_df = exports.summarize_members(inspected_df)
    assert (
        collect_rows(summary_df, "extracted_count", "skipped_count") == [(1, 1400)] * 2
    )


def test_archive_audit_attributes_duplicate_records_to_first_occurrence(
    spark, tmp_path
):
    members = {
        "endsong_2.json": make_export_records("A", "B"),
        "endsong_10.json": [*make_export_records("B", "B"), 3],
    }
    uploads = [
        export_file(1, "a.zip", make_zip(members | {"endsong_3.json": "null"})),
        export_file(2, "b.zip", make_zip({"endsong_0.json": make_export_records("A")})),
        export_file(3, "c.zip", make_zip({})),
        export_file(4, "d.zip", None),
    ]
    audit_df = queries.audit_export_archives(
        spark, write_tables(tmp_path, export_files=uploads * 2)
    )
    assert collect_rows(audit_df.drop("listener_id", "upload_id")) == [
        (1, "endsong_10.json", "loaded", 2, 1, 1),
        (1, "endsong_2.json", "loaded", 2, 0, 1),
        (1, "endsong_3.json", "not_array", None, None, None),
        (2, "endsong_0.json", "loaded", 1, 0, 0),
        (3, None, "no_history", None, None, None),
        (4, None, "bad_archive", None, None, None),
    ]


def test_file_audit_excludes_rows_with_zip_bytes(warehouse, tmp_path):
    uploads = [
        export_file(1, "a.json", []),
        export_file(2, "b.json", []) | {"zip_bytes": b"PK"},
    ]
    landing_dir = append_landed_file(tmp_path, tables.EXPORT_FILES, uploads)
    assert collect_rows(
        audit.audit_export_imports(warehouse, landing_dir), "file_id"
    ) == [(1,)]


def test_strict_audit_fails_before_any_write(warehouse, tmp_path):
    landing_dir = append_landed_file(
        tmp_path, tables.EXPORT_FILES, [export_file(1, "endsong_0.json", "{}")]
    )
    with pytest.raises(RejectedInputError, match="not_array"):
        audit.audit_export_imports(warehouse, landing_dir, strict=True)
    assert not (tmp_path / "warehouse").exists()


def test_archive_import_matches_import_of_extracted_files(spark, sample_dir, tmp_path):
    extracted_files = []
    for upload in pq.read_table(f"{sample_dir}/export_files.parquet").to_pylist():
        with suppress(zipfile.BadZipFile):
            archive = zipfile.ZipFile(io.BytesIO(upload["zip_bytes"] or b""))
            for name in archive.namelist():
                if re.search(
                    r"(?i)(^|/)(endsong_|streaming_history_audio_)[^/]*\.json$", name
                ):
                    with suppress(UnicodeDecodeError):
                        member = {
                            "body": archive.read(name).decode(),
                            "zip_bytes": None,
                        }
                        path = f"{upload['file_id']:020}\x01{name}\x01/endsong_.json"
                        extracted_files.append(
                            upload
                            | member
                            | {"file_id": len(extracted_files), "file_path": path}
                        )
    existing_records = pq.read_table(f"{sample_dir}/raw_export.parquet").to_pylist()
    extracted_dir = write_tables(
        tmp_path, export_files=extracted_files, raw_export=existing_records
    )
    expected_sql = f"""
        SELECT * EXCLUDE (file_id, position, uploaded_at, file_path)
                 REPLACE (split_part(file_path, chr(1), 2) AS source_file)
        FROM ({build_specification_sql("new_export_records")})
    """
    assert extracted_files
    imported_df = queries.import_export_archives(spark, sample_dir)
    assert_matches_sql(imported_df.toArrow(), extracted_dir, expected_sql)
