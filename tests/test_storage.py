"""Tests for warehouse and scratch storage."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from listenlake import tables
from listenlake.storage.scratch import materialize
from listenlake.storage.warehouse import Warehouse, read_table
from tests.builders import (
    utc_datetime,
    make_df,
    raw_play,
    collect_rows,
    write_file,
    write_tables,
)


def tags(spark, genre: str):
    return make_df(spark, tables.ARTIST_GENRES, [{"artist_id": "ana", "genre": genre}])


def test_readers_ignore_uncommitted_versions(spark, warehouse):
    warehouse.replace(tables.ARTIST_GENRES, tags(spark, "first"))
    snapshot_df = warehouse.read(tables.ARTIST_GENRES)
    uncommitted_dir = Path(warehouse.path(tables.ARTIST_GENRES)) / "version-2"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off, made up for this test")
    assert collect_rows(warehouse.read(tables.ARTIST_GENRES), "genre") == [("first",)]

    warehouse.replace(
        tables.ARTIST_GENRES, snapshot_df.withColumn("genre", F.upper("genre"))
    )
    assert collect_rows(warehouse.read(tables.ARTIST_GENRES), "genre") == [("FIRST",)]
    assert collect_rows(snapshot_df, "genre") == [("first",)]


def test_append_does_not_commit_orphaned_task_output(spark, warehouse):
    plays = [raw_play("2024-01-01")]
    # Simulate orphaned output from a task that finished before its application was killed.
    task_dir = (
        Path(warehouse.path(tables.RAW_PLAYS)) / "_temporary/0/task_1_0001_m_000000"
    )
    write_file(
        task_dir / "event_month=2024-01-01/part-0.parquet", tables.RAW_PLAYS, plays
    )
    assert (
        warehouse.append_unseen(
            tables.RAW_PLAYS, make_df(spark, tables.RAW_PLAYS, plays)
        )
        == 1
    )
    assert warehouse.read(tables.RAW_PLAYS).count() == 1


def test_base_tables_are_read_but_not_modified(spark, tmp_path):
    base_dir = write_tables(
        tmp_path / "base", raw_plays=[raw_play("2024-01-01", "old")]
    )
    original_contents = {path: path.read_bytes() for path in Path(base_dir).iterdir()}
    warehouse = Warehouse.on_top_of(spark, base_dir)
    plays = [raw_play("2024-01-01", "clash"), raw_play("2024-02-01", "new")]
    assert (
        warehouse.append_unseen(
            tables.RAW_PLAYS, make_df(spark, tables.RAW_PLAYS, plays)
        )
        == 1
    )
    stored_df = read_table(spark, warehouse.folder, tables.RAW_PLAYS)
    assert collect_rows(stored_df, "track_id") == [("new",), ("old",)]
    assert {
        path: path.read_bytes() for path in Path(base_dir).iterdir()
    } == original_contents


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    written_files = materialize(tags(session, "pop")).inputFiles()
    assert written_files and all(str(tmp_path) in path for path in written_files)


def test_missing_base_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.on_top_of(spark, str(tmp_path / "missing"))


def test_writing_shared_table_requires_source(warehouse):
    with pytest.raises(ValueError, match="shared"):
        warehouse.replace(tables.LOAD_CURSORS, warehouse.read(tables.LOAD_CURSORS))


def test_unseen_excludes_existing_keys_across_many_noncontiguous_dates(
    spark, warehouse
):
    plays = [
        raw_play(utc_datetime("2000-01-01") + timedelta(days=2 * i))
        for i in range(4000)
    ]
    warehouse.append(tables.RAW_PLAYS, make_df(spark, tables.RAW_PLAYS, plays[::1333]))
    assert (
        warehouse.unseen(
            tables.RAW_PLAYS, make_df(spark, tables.RAW_PLAYS, plays)
        ).count()
        == 3996
    )
