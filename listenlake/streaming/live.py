"""Live tables: streaming results updated as loads append to the warehouse's event tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listenlake.storage import files, snapshots
from listenlake.storage.warehouse import Warehouse
from listenlake.streaming import activity, artist_tags, links, open_runs, sessions
from listenlake.streaming.listener_genres import LISTENER_GENRES
from listenlake.streaming.results import ResultTable
from listenlake.tables import (
    ARTIST_GENRES,
    LISTENERS,
    RAW_PLAYS,
    RAW_SCROBBLES,
    RUN_EVENTS,
    Table,
)

# Maps each live table name to its streaming job and input tables.
LIVE_JOBS = {
    activity.DAILY_ACTIVITY.name: (
        activity.follow_daily_activity,
        [RAW_PLAYS, LISTENERS],
    ),
    activity.GENRE_COUNTS.name: (
        activity.follow_genre_counts,
        [RAW_PLAYS, ARTIST_GENRES],
    ),
    sessions.SCROBBLE_SESSIONS.name: (
        sessions.follow_scrobble_sessions,
        [RAW_SCROBBLES],
    ),
    links.SCROBBLE_LINKS.name: (
        links.follow_scrobble_links,
        [RAW_PLAYS, RAW_SCROBBLES],
    ),
    open_runs.OPEN_RUNS.name: (open_runs.follow_open_runs, [RUN_EVENTS]),
}


def follow_warehouse(
    warehouse: Warehouse, table_name: str, every: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains the named live table.

    The time zone and tag dimensions are read once at startup. Results that depend on them are
    stored per dimension version, so the first start after a change reprocesses all earlier plays.
    """
    job, input_tables = LIVE_JOBS[table_name]
    input_dfs = (
        warehouse.read(table) if table.versioned else warehouse.read_stream(table)
        for table in input_tables
    )
    return job(*input_dfs, _list_result_folders(warehouse, input_tables)[0], every)


def live_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the current rows of each live table in the warehouse, keyed by table name."""
    spark = warehouse.spark
    results = {
        table.name: ResultTable(spark, warehouse.folder, table).read()
        for table in (artist_tags.ARTIST_TAGS, LISTENER_GENRES)
    }
    for table in (
        activity.DAILY_ACTIVITY,
        activity.GENRE_COUNTS,
        sessions.SCROBBLE_SESSIONS,
    ):
        folders = _list_result_folders(warehouse, LIVE_JOBS[table.name][1])
        existing = (
            folder
            for folder in folders
            if files.exists(spark, f"{folder}/{table.name}")
        )
        results[table.name] = ResultTable(
            spark, next(existing, warehouse.folder), table
        ).read()
    for table in (links.SCROBBLE_LINKS, open_runs.OPEN_RUNS):
        results[table.name] = warehouse.read(table).select(*table.columns)
    return results


def _list_result_folders(warehouse: Warehouse, input_tables: list[Table]) -> list[str]:
    """List a job's output folders by dimension version, newest first, then the warehouse root."""
    version_folders = [
        f"{warehouse.folder}/live/{table.name}-{version}"
        for table in input_tables
        if table.versioned
        for version in snapshots.committed_versions(
            warehouse.spark, warehouse.path(table)
        )
    ]
    return [*version_folders, warehouse.folder]
