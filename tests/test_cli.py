"""End-to-end CLI tests, from landing files to reports."""

import json

import pytest

from listenlake.cli import main
from listenlake.storage.warehouse import Warehouse
from listenlake.streaming.open_runs import LOG_CLOCK
from tests.builders import (
    artist_info,
    play_item,
    collect_rows,
    scrobble_body,
    scrobble_item,
)


def write_landing_file(path, document: dict) -> None:
    path.parent.mkdir(parents=True)
    path.write_text(json.dumps(document, indent=2))


def test_builds_reports_from_landing_files(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_dir = f"{tmp_path}/warehouse"
    output_dir = f"{tmp_path}/top"
    page = {"items": [play_item("2025-06-01T20:00:00Z")]}
    write_landing_file(landing_dir / "play_pages/listener_id=7/1.json", page)
    write_landing_file(
        landing_dir / "artist_lookups/artist_id=ana/artist_name=Ana/1.json",
        artist_info("Ana", "pop"),
    )
    main(["set-timezone", warehouse_dir, "7", "Asia/Tokyo"])
    main(["refresh", warehouse_dir, str(landing_dir), "--strict"])
    assert "inserted=1" in capsys.readouterr().out

    main(
        [
            "sql",
            warehouse_dir,
            "SELECT played_date_local FROM analytics_listening_by_day",
        ]
    )
    assert "2025-06-02" in capsys.readouterr().out
    period_args = ["--zone", "UTC", "--period", "2025-06-01..2025-06-01"]
    main(["query", warehouse_dir, "top_genres", *period_args, "--save", output_dir])
    assert collect_rows(spark.read.parquet(output_dir)) == [(1, "pop", 1)]
    main(["query", warehouse_dir, "period_daily"])
    assert "2025-06-02" in capsys.readouterr().out


def test_maintain_updates_streaming_tables_after_archive_replay(spark, tmp_path):
    original_dir, rebuilt_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("original", "rebuilt", "saved")
    )
    page_path = "scrobble_pages/listener_id=7/username=me/batch_id=1/page=1/1.json"
    write_landing_file(
        tmp_path / page_path, scrobble_body([scrobble_item(60), scrobble_item(120)])
    )
    main(["follow", original_dir, str(tmp_path), "scrobbles"])
    main(["replay", rebuilt_dir, original_dir, "scrobbles", "--first", "2000-01-01"])
    main(["maintain", rebuilt_dir, "scrobble_sessions"])
    main(["maintain", rebuilt_dir, "open_runs"])
    counts_sql = "SELECT scrobble_count, (SELECT count(*) FROM open_runs) open FROM scrobble_sessions"
    main(["sql", rebuilt_dir, counts_sql, "--save", output_dir])
    assert collect_rows(spark.read.parquet(output_dir)) == [(2, 0)]
    assert (
        Warehouse(spark, rebuilt_dir)
        .read(LOG_CLOCK)
        .where("logged_at IS NOT NULL")
        .count()
        == 1
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["top_tracks", "--zone", "UTC+7"], "not an IANA time zone"),
        (["track_stats", "--zone", "UTC"], "takes no zone"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, empty_dir, arguments, message
):
    with pytest.raises(SystemExit, match=message):
        main(["query", empty_dir, *arguments])
