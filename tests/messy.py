"""Generate small random tables with frequent ties, boundary values, nulls and malformed JSON.

All data is synthetic, and many documents are intentionally invalid.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.builders import utc_datetime

MISSING = object()

LISTENER_IDS = [-3, 0, 1, 1, 1, 2, 2, 3, 4, 5, 6, 2**62]
TIMEZONES = [
    "Pacific/Kiritimati",
    "America/New_York",
    "Asia/Kathmandu",
    "Pacific/Pago_Pago",
    "UTC",
]
INVALID_TIMEZONES = [None, "UTC+7", "europe/berlin"]
TITLES = [
    "Dawn",
    "DAWN\t",
    "\xa0dawn",
    "Straße",
    "STRASSE",
    "ﬁn",
    "Fin",
    "",
    " ",
    "a, b",
    "😀",
    "Ｚ",
]
NAMES = ["Ana", "ana", "Ana ", "Οδος", "ΟΔΟΣ", "Vorlum Tevquin", "", "İz", "ız"]
GENRES = [
    "driftrock",
    "Driftrock",
    "pop",
    "folk",
    "Ｚ",
    "😀",
    "ß",
    "ss",
    "",
    "x, y",
    "jazz",
    *"ab",
]
ARTIST_IDS = ["", "😀", "Ｚ", *(f"a{i}" for i in range(27))]
BASE_TIMESTAMPS = [
    "1969-12-31 23:30",
    "2023-10-05",
    "2023-12-31 23:00",
    "2024-01-07 10:00",
    "2024-01-07 17:00",
    "2024-01-12",
    "2024-01-13",
    "2024-01-21 17:00",
    "2024-01-22 11:00",
    "2024-03-01",
    "2024-03-10 07:00",
]
TIME_STEPS_SECONDS = [0, 0, 30, 60, 61, 120, 180, 720, 1800, 3600, -60, -1800, 86400]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    generator = _RecordGenerator(seed)
    return {
        "listeners": generator.listeners(),
        "raw_plays": generator.unique(
            generator.raw_play, 1500, "listener_id", "played_at"
        ),
        "raw_scrobbles": generator.unique(generator.raw_scrobble, 600, "event_key"),
        "raw_export": generator.unique(generator.raw_export, 300, "event_key"),
        "artists": generator.unique(generator.artist, 20, "artist_id"),
        "artist_genres": generator.artist_genres(),
        "load_cursors": generator.unique(
            generator.cursor, 20, "listener_id", "stream_name"
        ),
        "run_events": generator.with_repeats(generator.run_event, 600),
        "play_pages": generator.with_repeats(generator.play_page, 150),
        "scrobble_pages": generator.with_repeats(generator.scrobble_page, 200),
        "export_files": generator.with_repeats(generator.export_file, 120),
        "artist_lookups": generator.with_repeats(generator.lookup, 200),
    }


def _drop_missing_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not MISSING}


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, *edge_cases, rate=0.1):
        return self.pick(edge_cases) if self.random.random() < rate else default

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def unique(self, factory, count: int, *key_columns: str) -> list[dict]:
        records = map(factory, range(count))
        return list(
            {
                tuple(record[name] for name in key_columns): record
                for record in records
            }.values()
        )

    def with_repeats(self, factory, count: int) -> list[dict]:
        records = list(map(factory, range(count)))
        return records + self.random.choices(records, k=count // 5)

    def instant(self) -> datetime:
        jitter = self.mostly(0, 1, -1, 500_000, rate=0.3)
        return utc_datetime(self.pick(BASE_TIMESTAMPS)) + timedelta(
            seconds=self.pick(TIME_STEPS_SECONDS), microseconds=jitter
        )

    def time_text(self):
        zone = timezone(timedelta(minutes=self.pick([0, 0, 180, -570])))
        text = self.instant().astimezone(zone).isoformat()
        text = text.replace("+00:00", self.pick(["Z", "Z", "+00:00", "-00:00"]))
        invalid_timestamps = [
            "2024-02-30T10:00:00Z",
            "2024-01-01T10:00:00",
            "2024-01-01 10:00",
            f"{text}\n",
        ]
        return self.mostly(
            text,
            *invalid_timestamps,
            "20240101T100000Z",
            "",
            5,
            None,
            MISSING,
            rate=0.04,
        )

    def body(self, payload) -> str | None:
        text = json.dumps(payload, ensure_ascii=self.pick([True, False]))
        error_bodies = [
            '{"error": null}',
            '{"error": 29}',
            '{"error": "6"}',
            '{"error": 6}',
        ]
        return self.mostly(
            text, None, "", text[:-1], f"{text} x", "null", "[]", "{}", *error_bodies
        )

    def integer(self):
        edge_cases = [0, -5, "12", "3:05", "", 40_000, 2**31, 1.5, True, None, MISSING]
        return self.mostly(self.pick([77, 29_999, 30_000]), *edge_cases, rate=0.15)

    def credit(self) -> dict | None:
        artist_id = self.pick(ARTIST_IDS[: self.pick([5, 30])])
        credit = {
            "id": self.mostly(artist_id, None),
            "name": self.mostly(self.pick(NAMES), None),
        }
        return self.mostly(credit, None, rate=0.05)

    def album(self) -> dict | None:
        album = {
            "id": self.mostly(f"al{self.random.randrange(90)}", None),
            "name": self.mostly(self.pick(TITLES), None),
            "release_date": self.pick(
                ["2001-02-03", "1999", "0000", "0042", "99", "٢٠٠١", None]
            ),
        }
        return self.mostly(album, None)

    def listeners(self) -> list[dict]:
        return [
            {
                "listener_id": listener_id,
                "timezone_name": zone,
                "updated_at": self.instant(),
            }
            for listener_id, zone in zip(
                [0, 1, 2, 3, 99, 4, 5, 6], TIMEZONES + INVALID_TIMEZONES, strict=True
            )
        ]

    def raw_play(self, _: int) -> dict:
        track = {
            "name": self.mostly(self.pick(TITLES), None),
            "artists": self.mostly(
                [self.credit()], None, self.some(self.credit, 3), rate=0.08
            ),
            "album": self.album(),
            "duration_ms": self.pick([None, -1, 2**31 - 1, 200_000]),
            "explicit": self.pick([True, False, None]),
            "popularity": self.pick([None, 0, 32_767]),
        }
        return {
            "listener_id": self.pick(LISTENER_IDS),
            "played_at": self.instant(),
            "track_id": self.mostly(
                f"t{self.random.randrange(self.pick([8, 400]))}", None, ""
            ),
            "track": self.mostly(track, None, rate=0.03),
            "ingested_at": self.mostly(
                utc_datetime("2024-03-01"), self.instant(), rate=0.7
            ),
        }

    def named_event(self, index: int) -> dict:
        return {
            "listener_id": self.pick([*LISTENER_IDS, 77]),
            "event_key": f"key {index}",
            "artist_name": self.pick(NAMES),
            "track_name": self.pick(TITLES),
            "album_name": self.pick([None, *TITLES]),
            "payload": self.pick(
                ["{}", "broken", '{"platform": "car", "shuffle": true}']
            ),
            "ingested_at": self.instant(),
        }

    def raw_scrobble(self, index: int) -> dict:
        return self.named_event(index) | {"scrobbled_at": self.instant()}

    def raw_export(self, index: int) -> dict:
        return self.named_event(index) | {
            "ended_at": self.instant(),
            "track_uri": self.pick(
                [None, "music:track:", "music:track:A1", "Music:track:t1"]
            ),
            "ms_played": self.pick([None, -1, 0, 29_999, 30_000, 2**31 - 1]),
            "source_file": "endsong_0.json",
        }

    def artist(self, _: int) -> dict:
        return {
            "artist_id": self.pick(ARTIST_IDS),
            "artist_name": self.pick(NAMES),
            "popularity": self.pick([None, 3]),
            "genres_fetched_at": self.instant(),
            "tags_fetched_at": self.pick([None, self.instant()]),
        }

    def artist_genres(self) -> list[dict]:
        return [
            {"artist_id": artist_id, "genre": genre}
            for artist_id in [*ARTIST_IDS, *(f"unplayed {i}" for i in range(80))]
            for genre in self.random.choices(
                GENRES, k=self.pick([0, 0, 0, 1, 2, 3, 6, 12, 40])
            )
        ]

    def cursor(self, _: int) -> dict:
        return {
            "listener_id": self.pick([*LISTENER_IDS, 99]),
            "stream_name": self.pick(["recently_played", "scrobbles", "Scrobbles"]),
            "played_at": self.instant(),
            "updated_at": self.instant(),
        }

    def run_event(self, _: int) -> dict:
        return {
            "run_id": self.random.randrange(25),
            "listener_id": self.pick([1, 2]),
            "job_name": self.pick(
                ["recently_played", "scrobbles", "export_import", "other"]
            ),
            "logged_at": self.mostly(
                utc_datetime("2024-03-11"), self.instant(), rate=0.6
            ),
            "status": self.pick(
                ["running", "running", "succeeded", "failed", "FAILED"]
            ),
            "extracted_count": self.pick([None, 1, 2]),
            "inserted_count": self.pick([None, 0, 2**31 - 1]),
            "error_message": self.pick([None, "", "boom"]),
        }

    def play_item(self):
        track = _drop_missing_fields(
            id=self.pick(["t1", "t2", 7, None, MISSING]),
            name=self.mostly(self.pick(TITLES), None, MISSING),
            artists=self.mostly(
                self.some(self.credit, 3), None, MISSING, "Ana", {}, ["Ana", 3]
            ),
            album=self.mostly(self.album(), "Dawn", MISSING),
            duration_ms=self.integer(),
            popularity=self.integer(),
            explicit=self.mostly(True, "false", "yes", 1, None, MISSING),
            external_urls=self.pick(
                [{"web": "https://music.example/t"}, None, MISSING]
            ),
        )
        track = self.mostly(track, MISSING, MISSING, None, [], rate=0.05)
        return self.mostly(
            _drop_missing_fields(played_at=self.time_text(), track=track),
            None,
            3,
            rate=0.02,
        )

    def page(self, page_id: int, payload) -> dict:
        return {
            "page_id": page_id,
            "listener_id": self.pick([1, 1, 2, 4, 88]),
            "fetched_at": self.pick(
                [
                    utc_datetime("2024-04-19 23:59:59"),
                    utc_datetime("2024-04-20"),
                    self.instant(),
                ]
            ),
            "body": self.body(payload),
        }

    def play_page(self, page_id: int) -> dict:
        items = self.mostly(self.some(self.play_item, 8), None, MISSING, {}, "[]")
        return self.page(page_id, _drop_missing_fields(items=items))

    def scrobble_item(self):
        def generate_text_field(text: str):
            valid_value = self.pick([text, {"#text": text}])
            return self.mostly(valid_value, None, {}, {"#text": None}, MISSING)

        epoch_seconds = abs(int(self.instant().timestamp()))
        uts = self.pick([epoch_seconds, str(epoch_seconds), "0017", 17, 0])
        uts = self.mostly(uts, "", None, "soon", "12345678901", -1, rate=0.05)
        item = _drop_missing_fields(
            name=self.mostly(self.pick(TITLES), None, MISSING),
            mbid=self.mostly("", " M ", "m", None, MISSING),
            artist=generate_text_field(self.pick(NAMES)),
            album=generate_text_field(self.pick(["", "ß", "SS "])),
            date=self.mostly({"uts": uts}, MISSING, None, "today", {}),
        )
        return self.mostly(item, None, "x", rate=0.01)

    def scrobble_page(self, page_id: int) -> dict:
        total_pages = self.mostly(
            self.pick([1, 2, "2", 3]), 0, -1, "many", None, MISSING, rate=0.3
        )
        items = self.mostly(
            self.some(self.scrobble_item, 8), self.scrobble_item(), MISSING
        )
        recent_tracks = _drop_missing_fields(track=items) | {
            "@attr": _drop_missing_fields(totalPages=total_pages)
        }
        return self.page(page_id, {"recenttracks": recent_tracks}) | {
            "username": self.pick(["Weiß", "WEISS"]),
            "batch_id": self.random.randrange(15),
            "page": self.pick([1, 1, 2, 2, 3, 0]),
        }

    def export_record(self):
        def generate_name(choices: list[str]):
            return self.mostly(self.pick(choices), "", None, MISSING, rate=0.4)

        record = _drop_missing_fields(
            ts=self.pick([self.time_text(), "2024-01-01T10:00:00.000Z", "", MISSING]),
            endTime=self.pick([self.time_text(), "2024-01-01T10:00:00+00:00", MISSING]),
            master_metadata_track_name=generate_name(TITLES),
            trackName=generate_name(TITLES),
            master_metadata_album_artist_name=generate_name(NAMES),
            artistName=generate_name(NAMES),
            master_metadata_album_album_name=generate_name(TITLES),
            track_uri=self.pick(["music:track:t1", "", None, MISSING]),
            ms_played=self.pick([self.integer(), None, MISSING]),
            msPlayed=self.integer(),
        )
        return self.mostly(record, None, 3, "x", [record])

    def export_file(self, file_id: int) -> dict:
        paths = [
            "any.txt",
            "a/endsong_2.json",
            "a/endsong_10.json",
            "a/b/ENDSONG_.json",
        ]
        paths += [
            "a/Streaming_History_Audio_1.json",
            "a/endsong_1.JSON",
            "endsong_/notes.json",
        ]
        return {
            "file_id": file_id,
            "listener_id": self.pick([1, 2]),
            "upload_id": self.random.randrange(30),
            "uploaded_at": utc_datetime(self.pick(BASE_TIMESTAMPS[:2])),
            "file_path": self.pick(paths),
            "body": self.body(self.some(self.export_record, 10)),
        }

    def lookup(self, lookup_id: int) -> dict:
        def generate_tag():
            name = self.pick(["", " ", "\x1c"]) + self.pick(GENRES)
            return self.mostly(
                {"name": name}, {}, {"name": 80}, {"name": None}, "pop", None
            )

        requested_name = self.pick(NAMES)
        tags = self.mostly(
            {"tag": self.some(generate_tag, 6)},
            {"tag": generate_tag()},
            "",
            MISSING,
            rate=0.3,
        )
        returned_name = self.mostly(
            requested_name,
            requested_name.upper(),
            self.pick(NAMES),
            None,
            MISSING,
            rate=0.4,
        )
        return {
            "lookup_id": lookup_id,
            "artist_id": self.pick(ARTIST_IDS),
            "artist_name": requested_name,
            "fetched_at": utc_datetime(self.pick(BASE_TIMESTAMPS[:2])),
            "body": self.body(
                {"artist": _drop_missing_fields(name=returned_name, tags=tags)}
            ),
        }
