"""Tests for the mart, enrichment and other jobs that build derived warehouse tables."""

from datetime import date
from pathlib import Path

import pytest

from listenlake import tables
from listenlake.operators.listens import link_to_listens
from listenlake.operators.periods import Period
from listenlake.operators.plays import current_plays
from listenlake.plans import dashboards, enrich, listens, mart, queries, rollups
from listenlake.plans.enrich import EnrichmentReport
from listenlake.plans.mart import MartReport
from listenlake.plans.quarantine import RejectedInputError
from listenlake.plans.refresh import refresh
from listenlake.plans.settings import set_timezones
from listenlake.recommend.pages import publish_pages
from listenlake.reports.views import publish_views
from listenlake.storage.increments import Increment
from listenlake.storage.warehouse import Warehouse
from tests.builders import (
    artist_info,
    utc_datetime,
    make_credits,
    append_landed_file,
    export_file,
    export_record,
    make_df,
    lookup,
    play_item,
    play_page,
    raw_play,
    raw_scrobble,
    collect_rows,
    scrobble_body,
    scrobble_item,
    scrobble_page,
    write_tables,
    make_zip,
)
from tests.metering import shuffle_meter

FIRST_RUN = utc_datetime("2024-05-01")
SECOND_RUN = utc_datetime("2024-05-02")


@pytest.fixture
def base(tmp_path) -> str:
    return str(tmp_path / "base")


@pytest.fixture
def start_with(spark, tmp_path, base):
    def create_warehouse(**records) -> Warehouse:
        write_tables(Path(base), **records)
        return Warehouse.on_top_of(spark, base, str(tmp_path / "warehouse"))

    return create_warehouse


def make_listener(listener_id: int, timezone_name: str | None) -> dict:
    return {
        "listener_id": listener_id,
        "timezone_name": timezone_name,
        "updated_at": FIRST_RUN,
    }


def append_plays(warehouse, *plays: dict) -> None:
    warehouse.append(
        tables.RAW_PLAYS, make_df(warehouse.spark, tables.RAW_PLAYS, list(plays))
    )


def test_mart_refresh_inserts_only_new_plays(start_with):
    warehouse = start_with(
        raw_plays=[raw_play("2024-02-01"), raw_play("2024-02-02", name=None)],
        listeners=[
            make_listener(1, "UTC+7"),
            make_listener(2, None),
            make_listener(3, "UTC"),
        ],
    )
    assert mart.refresh_mart(warehouse, FIRST_RUN) == MartReport(1, 1, 2)
    append_plays(warehouse, raw_play("2020-01-01"), raw_play("2024-02-01 10:00"))
    assert Increment(warehouse, tables.RAW_PLAYS, tables.PLAYS).read().count() == 2
    assert mart.refresh_mart(warehouse, SECOND_RUN, strict=True) == MartReport(2, 0, 2)
    assert mart.refresh_mart(warehouse) == MartReport(0, 0, 2)

    assert collect_rows(
        warehouse.read(tables.PLAYS), "played_at", "transformed_at"
    ) == [
        (utc_datetime("2020-01-01"), SECOND_RUN),
        (utc_datetime("2024-02-01"), FIRST_RUN),
        (utc_datetime("2024-02-01 10:00"), SECOND_RUN),
    ]
    assert collect_rows(warehouse.read(tables.REJECTED_PLAYS), "reject_reason") == [
        ("no_name",)
    ]
    invalid_timezones = warehouse.read(tables.INVALID_ZONES)
    assert collect_rows(invalid_timezones) == [
        (1, "UTC+7", "unknown"),
        (2, None, "unset"),
    ]


def test_strict_mart_refresh_writes_nothing_on_invalid_input(start_with):
    warehouse = start_with(
        raw_plays=[raw_play("2024-02-01"), raw_play("2024-02-02", name=None)]
    )
    with pytest.raises(RejectedInputError, match="no_name"):
        mart.refresh_mart(warehouse, strict=True)
    assert not warehouse.holds(tables.PLAYS)


def test_enrichment_caches_lookups_and_tags_after_partial_failure(
    start_with, base, monkeypatch
):
    warehouse = start_with(
        raw_plays=[raw_play("2024-01-01", artists=("ana", "bo", "cy", "di", "ed"))],
        artist_genres=[
            {"artist_id": "cy", "genre": "stale"},
            {"artist_id": "ed", "genre": "kept"},
        ],
        artist_lookups=[
            lookup(1, "ana", artist_info("ANA", " rock ", "Rock", "rock", "")),
            lookup(
                2, "bo", {"artist": {"name": "Bo", "tags": {"tag": {"name": "pop"}}}}
            ),
            lookup(3, "cy", artist_info("Cy Band", "jazz")),
            lookup(4, "di", {"error": 6}),
            lookup(5, "ed", {"error": 29}),
        ],
    )
    original_replace = warehouse.replace

    def fail_on_artists_write(table, new_rows):
        if table == tables.ARTISTS:
            raise OSError("storage went away")
        original_replace(table, new_rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "replace", fail_on_artists_write)
        enrich.enrich_artists(warehouse, base)
    expected_tags = [("ana", "Rock"), ("ana", "rock"), ("bo", "pop"), ("ed", "kept")]
    assert collect_rows(warehouse.read(tables.ARTIST_GENRES)) == expected_tags

    assert enrich.enrich_artists(warehouse, base, FIRST_RUN) == EnrichmentReport(4, 3)
    assert enrich.enrich_artists(warehouse, base, SECOND_RUN) == EnrichmentReport(0, 0)
    assert collect_rows(warehouse.read(tables.ARTIST_GENRES)) == expected_tags
    artists = warehouse.read(tables.ARTISTS)
    assert collect_rows(artists, "tags_fetched_at") == [(FIRST_RUN,)] * 4
    assert collect_rows(
        enrich.pending_artists(warehouse.read(tables.RAW_PLAYS), artists)
    ) == [("ed", "Ed")]
    assert collect_rows(warehouse.read(tables.REJECTED_DOCUMENTS), "document_id") == [
        (5,)
    ]


def test_refresh_updates_views_and_is_idempotent(spark, start_with, base):
    items = [
        play_item("2024-01-02T00:00:00Z", artists=make_credits("ana", "bo")),
        play_item("2024-01-03T00:00:00Z", popularity=70_000),
    ]
    warehouse = start_with(
        raw_plays=[raw_play("2024-01-01")],
        play_pages=[play_page(1, items), play_page(2, "<html>")],
        artist_lookups=[
            lookup(1, "ana", artist_info("Ana", "pop")),
            lookup(2, "bo", None),
        ],
    )
    publish_views(Warehouse(spark, f"file://{warehouse.folder}/"))
    assert spark.table("analytics_top_genres").isEmpty()
    refresh(warehouse, base)
    assert collect_rows(spark.table("analytics_top_genres")) == [("pop", 2)]
    artists = spark.table("analytics_top_artists")
    assert collect_rows(artists, "artist_name", "play_count") == [("Ana", 2), ("Bo", 1)]
    assert collect_rows(warehouse.read(tables.REJECTED_PLAYS), "reject_reason") == [
        ("bad_value",)
    ]

    warehouse_dir = Path(warehouse.folder)
    files_before = set(warehouse_dir.rglob("*.parquet"))
    refresh(warehouse, base)
    assert set(warehouse_dir.rglob("*.parquet")) == files_before


def test_set_timezones_applies_immediately_and_rejects_invalid_timezone(
    spark, start_with
):
    warehouse = start_with(
        raw_plays=[raw_play("2024-01-01 20:00")], listeners=[make_listener(1, "UTC")]
    )
    publish_views(warehouse)
    set_timezones(
        warehouse, make_df(spark, tables.LISTENERS, [make_listener(1, "Asia/Tokyo")])
    )
    with pytest.raises(RejectedInputError):
        set_timezones(
            warehouse, make_df(spark, tables.LISTENERS, [make_listener(1, "UTC+7")])
        )
    assert collect_rows(spark.table("analytics_listening_by_hour")) == [
        ("Asia/Tokyo", 5, 1, 1)
    ]


def test_staging_adds_only_new_events(start_with):
    warehouse = start_with(
        raw_plays=[raw_play("2024-01-01"), raw_play("2024-01-02", name=None)],
        raw_scrobbles=[raw_scrobble("2024-01-01", "k")],
    )
    assert listens.stage_listens(warehouse) == 2
    assert listens.stage_listens(warehouse) == 0
    append_plays(warehouse, raw_play("2024-01-01 05:00"))
    assert listens.stage_listens(warehouse) == 1


def test_every_event_is_linked_to_its_canonical_listen(start_with):
    scrobbles = [
        raw_scrobble("1970-01-01 00:01:00", "near", " DAWN"),
        raw_scrobble("1970-01-01 00:02:00", "chained"),
        raw_scrobble("1970-01-01 00:03:01", "apart"),
    ]
    warehouse = start_with(raw_plays=[raw_play("1970-01-01")], raw_scrobbles=scrobbles)
    listens.build_canonical_listens(warehouse)
    assert collect_rows(
        warehouse.read(tables.LISTEN_LINKS), "listened_at", "source_key"
    ) == [
        (utc_datetime("1970-01-01"), "0"),
        (utc_datetime("1970-01-01"), "chained"),
        (utc_datetime("1970-01-01"), "near"),
        (utc_datetime("1970-01-01 00:03:01"), "apart"),
    ]


def test_daily_summaries_recompute_only_days_with_new_plays(start_with):
    warehouse = start_with(raw_plays=[raw_play("2024-01-01"), raw_play("2024-01-02")])
    assert rollups.update_daily_summaries(warehouse) == 2
    append_plays(warehouse, raw_play("2024-01-01 05:00"))
    assert rollups.update_daily_summaries(warehouse) == 1
    assert rollups.update_daily_summaries(warehouse) == 0
    summaries = collect_rows(
        warehouse.read(tables.DAILY_SUMMARIES), "played_date", "play_count"
    )
    assert summaries == [(date(2024, 1, 1), 2), (date(2024, 1, 2), 1)]


def test_period_filter_applies_to_all_panels_except_date_bounds(start_with, tmp_path):
    warehouse = start_with(
        raw_plays=[
            raw_play("2024-01-01 14:59"),
            raw_play("2024-01-01 15:00", name="Dusk"),
        ],
        listeners=[make_listener(1, "Asia/Tokyo")],
        artist_genres=[{"artist_id": "ana", "genre": "pop"}],
    )
    day = date(2024, 1, 2)
    panels = dashboards.write_dashboards(
        current_plays(warehouse),
        warehouse.read(tables.LISTENERS),
        warehouse.read(tables.ARTIST_GENRES),
        Period(day, day),
        str(tmp_path / "panels"),
    )
    assert {path.name for path in (tmp_path / "panels").iterdir()} == set(panels)
    assert collect_rows(panels["date_bounds"]) == [(1, date(2024, 1, 1), day)]
    assert collect_rows(panels["daily"]) == [(1, day, 1)]
    assert collect_rows(panels["hourly"]) == [(1, 0, 1)]
    assert collect_rows(panels["top_genres"]) == [(1, 1, "pop", 1)]
    assert collect_rows(
        panels["recent_plays"], "played_label", "track_name", "genres"
    ) == [("вторник, 2 января 2024 г., 00:00", "Dusk", "pop")]


def test_refresh_succeeds_without_artist_lookups(warehouse, tmp_path):
    pages = [play_page(1, [play_item("2024-01-01T00:00:00Z")])]
    report = refresh(
        warehouse, append_landed_file(tmp_path / "landing", tables.PLAY_PAGES, pages)
    )
    assert (report.mart.inserted, report.enrichment.artists) == (1, 0)


def test_refresh_all_sources_merges_listens_linked_by_late_event(spark, tmp_path):
    records = [export_record("1970-01-01T05:00:00Z")]
    items = [
        play_item("1970-01-01T00:02:30Z"),
        play_item("1970-01-02T00:00:00Z", popularity="x"),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_plays=[
            raw_play(f"1970-01-01 {time}") for time in ("00:00", "00:02", "09:00")
        ],
        play_pages=[play_page(1, items)],
        scrobble_pages=[scrobble_page(1, scrobble_body(scrobble_item(60)))],
        export_files=[
            export_file(1, "a.json", records),
            export_file(2, "a.zip", make_zip({"endsong_0.json": records})),
        ],
    )
    actual = queries.refresh_all_sources(spark, data_dir)
    assert [row[3:] for row in collect_rows(actual)] == [
        (utc_datetime("1970-01-01"), 3, 1, 0, "t1", None, 2, 2),
        (utc_datetime("1970-01-01 05:00"), 0, 0, 1, None, 1000, 1, 0),
        (utc_datetime("1970-01-01 09:00"), 1, 0, 0, "t1", None, 0, 1),
    ]


def test_links_events_across_day_boundaries_in_about_one_shuffle(spark):
    day_seconds = 86_400
    times_by_track = {
        "for days": range(-100, 2 * day_seconds + 100, 60),
        "just joined": [
            day_seconds - 60,
            day_seconds,
            day_seconds + 60,
            day_seconds + 120,
        ],
        "just apart": [day_seconds - 31, day_seconds + 30],
    }
    rows = [
        (track, second)
        for track, seconds in times_by_track.items()
        for second in seconds
    ]
    unrelated_events = spark.range(20_000).selectExpr("md5(string(id))", "id * 997")
    events = spark.createDataFrame(rows, "track_name string, second long").union(
        unrelated_events
    )
    events = events.selectExpr(
        *("1L AS listener_id", "track_name", "'Ana' AS artist_name"),
        "timestamp_seconds(second) AS listened_at",
    )
    with shuffle_meter(spark) as get_shuffle_size:
        events.repartition("track_name").write.format("noop").mode("overwrite").save()
        single_shuffle_size = get_shuffle_size()
    with shuffle_meter(spark) as get_shuffle_size:
        actual = collect_rows(
            link_to_listens(events).selectExpr("track_key", "unix_seconds(listened_at)")
        )
        assert get_shuffle_size() < 1.7 * single_shuffle_size
    assert len(actual) == len(rows) + 20_000
    assert {link for link in actual if link[0] in times_by_track} == {
        ("for days", -100),
        ("just joined", day_seconds - 60),
        ("just apart", day_seconds - 31),
        ("just apart", day_seconds + 30),
    }


def test_dashboard_period_defaults_to_full_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_plays=[
            raw_play("2001-01-01 20:00"),
            raw_play("2030-05-05 20:00", "t2"),
            raw_play("2010-01-01", artists=(), listener_id=2),
            raw_play("2010-01-01", listener_id=3),
        ],
        listeners=[
            make_listener(1, "Asia/Tokyo"),
            make_listener(2, "UTC"),
            make_listener(3, "UTC+7"),
        ],
        artist_genres=[{"artist_id": "ana", "genre": "pop"}],
    )
    actual = collect_rows(queries.default_period_dashboards(spark, data_dir))
    assert {row[:3] for row in actual} == {
        (1, date(2001, 1, 2), date(2030, 5, 6)),
        (2, date(2010, 1, 1), date(2010, 1, 1)),
    }
    assert [row[3:] for row in actual if row[0] == 1] == [
        ("artist", 1, "Ana", 2),
        ("day", 1, "2001-01-02", 1),
        ("day", 2, "2030-05-06", 1),
        ("genre", 1, "pop", 2),
        ("hour", 1, "05", 2),
        ("summary", 1, "total_plays", 2),
        ("summary", 2, "unique_tracks", 2),
        ("summary", 3, "unique_artists", 1),
        ("track", 1, "Dawn", 2),
    ]
    assert [row[-1] for row in actual if row[0] == 2 and row[3] == "summary"] == [
        0,
        0,
        0,
    ]


def test_recommendation_page_has_item_names_and_explanations_in_every_section(
    spark, tmp_path
):
    def make_other_listener_play(day: int, artist: str, album_name: str | None) -> dict:
        album = {"id": "a1", "name": album_name}
        return raw_play(f"2024-02-0{day}", "t3", [artist], listener_id=2, album=album)

    plays = [raw_play(f"2024-01-0{day}") for day in (1, 2, 3)] + [
        raw_play("2024-03-03", "t2", ())
    ]
    plays += [
        make_other_listener_play(1, "ana", "Old"),
        make_other_listener_play(2, "bo", "New"),
        make_other_listener_play(3, "bo", None),
    ]
    tags = [{"artist_id": artist, "genre": "pop"} for artist in ("ana", "bo", "cy")]
    cached_artists = [
        {"artist_id": artist, "artist_name": "Cached"} for artist in ("bo", "cy")
    ]
    data_dir = write_tables(
        tmp_path, raw_plays=plays, artist_genres=tags, artists=cached_artists
    )
    page = collect_rows(
        publish_pages(spark, data_dir, f"{tmp_path}/pages").where("listener_id = 1")
    )
    assert [row[1:-1] for row in page] == [
        ("listen_again", "artist", 1, "ana", "Ana", "60"),
        ("listen_again", "track", 1, "t1", "Dawn", "60"),
        ("recommend_albums_by_tags", "album", 1, "a1", "New", "pop"),
        ("recommend_artists_by_tags", "artist", 1, "bo", "Bo", "Ana"),
        ("recommend_artists_by_tags", "artist", 2, "cy", "Cached", "Ana"),
        ("unheard_albums", "album", 1, "a1", "New", "Ana"),
    ]
    assert all(reason in explanation for *_, reason, explanation in page)
