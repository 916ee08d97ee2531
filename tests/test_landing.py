"""Tests for reading documents stored as raw files in the landing directory."""

import pytest

from listenlake import tables
from listenlake.sources.landing import read_landed
from tests.builders import append_landed_file, lookup, collect_rows


def write_landing_file(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_reads_partitioned_raw_files_and_table_files(spark, tmp_path):
    write_landing_file(
        tmp_path / "artist_lookups/artist_id=007/artist_name=A%2FB + Ç/0.json",
        "{\n é".encode(),
    )
    append_landed_file(tmp_path, tables.ARTIST_LOOKUPS, [lookup(1, "ana", "{}")])
    lookups_df = read_landed(spark, str(tmp_path), tables.ARTIST_LOOKUPS)
    assert lookups_df.dtypes == list(tables.ARTIST_LOOKUPS.fields.items())
    assert collect_rows(lookups_df, "artist_id", "artist_name", "body") == [
        ("007", "A/B + Ç", "{\n é"),
        ("ana", "Ana", "{}"),
    ]


def test_upload_file_paths_are_relative_to_partition_directory(spark, tmp_path):
    upload_dir = tmp_path / "export_files/listener_id=7/upload_id=3"
    write_landing_file(upload_dir / "my data/endsong_0.json", b"[]")
    write_landing_file(upload_dir / "All.ZIP", b"PK")
    uploads_df = read_landed(spark, str(tmp_path), tables.EXPORT_FILES)
    assert collect_rows(
        uploads_df, "listener_id", "upload_id", "file_path", "body", "zip_bytes"
    ) == [
        (7, 3, "All.ZIP", None, b"PK"),
        (7, 3, "my data/endsong_0.json", "[]", None),
    ]


def test_file_outside_partition_directory_raises(spark, tmp_path):
    write_landing_file(tmp_path / "play_pages/stray.json", b"{}")
    with pytest.raises(
        Exception, match="No listener_id= folder above landed file stray.json"
    ):
        read_landed(spark, str(tmp_path), tables.PLAY_PAGES).collect()


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_landed(spark, str(tmp_path / "nowhere"), tables.PLAY_PAGES)
