"""Test data builders. All names, IDs and documents in the tests are synthetic."""

import io
import json
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listenlake import tables
from listenlake.tables import Table

INPUT_TABLES = (
    tables.LISTENERS,
    tables.RAW_PLAYS,
    tables.RAW_SCROBBLES,
    tables.RAW_EXPORT,
    tables.ARTISTS,
    tables.ARTIST_GENRES,
    tables.LOAD_CURSORS,
    tables.RUN_EVENTS,
    tables.PLAY_PAGES,
    tables.SCROBBLE_PAGES,
    tables.EXPORT_FILES,
    tables.ARTIST_LOOKUPS,
)


def utc_datetime(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


FETCHED_AT = utc_datetime("2024-04-01")


def make_df(spark: SparkSession, table: Table, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(records, table.schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted ascending, nulls first. Timestamps keep their time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_file(path: Path, table: Table, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **records: list[dict]) -> str:
    """Write all input tables to ``folder``. Tables with no records given are written empty."""
    for table in INPUT_TABLES:
        write_file(folder / f"{table.name}.parquet", table, records.get(table.name, []))
    return str(folder)


def append_landed_file(landing_dir: Path, table: Table, records: list[dict]) -> str:
    """Append a Parquet file to a landing table."""
    folder = landing_dir / f"{table.name}.parquet"
    write_file(folder / f"{len(list(folder.glob('*')))}.parquet", table, records)
    return str(landing_dir)


def make_credits(*artist_ids: str) -> list[dict]:
    return [{"id": artist_id, "name": artist_id.title()} for artist_id in artist_ids]


def raw_play(
    played_at, track_id="t1", artists=("ana",), listener_id=1, **track
) -> dict:
    return {
        "listener_id": listener_id,
        "played_at": (
            utc_datetime(played_at) if isinstance(played_at, str) else played_at
        ),
        "track_id": track_id,
        "track": {"name": "Dawn", "artists": make_credits(*artists)} | track,
        "ingested_at": FETCHED_AT,
    }


def raw_scrobble(
    scrobbled_at: str, event_key: str, track_name="Dawn", listener_id=1
) -> dict:
    return {
        "listener_id": listener_id,
        "event_key": event_key,
        "scrobbled_at": utc_datetime(scrobbled_at),
        "artist_name": "Ana",
        "track_name": track_name,
        "payload": "{}",
        "ingested_at": FETCHED_AT,
    }


def as_body(content) -> str | None:
    """Serialize ``content`` to JSON, returning strings and ``None`` unchanged."""
    return (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )


def play_item(played_at: str, track_id="t1", **track) -> dict:
    defaults = {"id": track_id, "name": "Dawn", "artists": make_credits("ana")}
    return {"played_at": played_at, "track": defaults | track}


def play_page(page_id: int, content, listener_id=1, fetched_at=FETCHED_AT) -> dict:
    body = as_body({"items": content} if isinstance(content, list) else content)
    return {
        "page_id": page_id,
        "listener_id": listener_id,
        "fetched_at": fetched_at,
        "body": body,
    }


def scrobble_item(uts, name="Dawn", artist="Ana", **overrides) -> dict:
    return {"name": name, "artist": artist, "date": {"uts": uts}} | overrides


def scrobble_body(items, total_pages=1) -> dict:
    return {"recenttracks": {"@attr": {"totalPages": total_pages}, "track": items}}


def scrobble_page(
    page_id: int, content, page=1, batch_id=1, listener_id=1, **overrides
) -> dict:
    return {
        "page_id": page_id,
        "listener_id": listener_id,
        "username": "Listener",
        "batch_id": batch_id,
        "page": page,
        "fetched_at": FETCHED_AT,
        "body": as_body(content),
    } | overrides


def export_record(ts: str, track="Dawn", **overrides) -> dict:
    names = {
        "master_metadata_track_name": track,
        "master_metadata_album_artist_name": "Ana",
    }
    return {"ts": ts, "ms_played": 1000} | names | overrides


def export_file(
    file_id: int, file_path: str, content, upload_id=1, listener_id=1
) -> dict:
    payload = (
        {"zip_bytes": content}
        if isinstance(content, bytes)
        else {"body": as_body(content)}
    )
    return payload | {
        "file_id": file_id,
        "listener_id": listener_id,
        "upload_id": upload_id,
        "uploaded_at": FETCHED_AT,
        "file_path": file_path,
    }


def make_zip(members: dict) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(
                name, content if isinstance(content, bytes) else as_body(content)
            )
    return buffer.getvalue()


def artist_info(name: str, *tags: str) -> dict:
    return {"artist": {"name": name, "tags": {"tag": [{"name": tag} for tag in tags]}}}


def lookup(lookup_id: int, artist_id: str, content, **overrides) -> dict:
    return {
        "lookup_id": lookup_id,
        "artist_id": artist_id,
        "artist_name": artist_id.title(),
        "fetched_at": FETCHED_AT,
        "body": as_body(content),
    } | overrides
