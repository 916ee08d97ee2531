"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from listenlake import tables
from listenlake.catalog import discover_queries
from listenlake.operators.periods import Period
from listenlake.operators.plays import current_plays
from listenlake.plans import (
    archive,
    audit,
    enrich,
    feeds,
    ingest,
    listens,
    mart,
    rollups,
)
from listenlake.plans.dashboards import write_dashboards
from listenlake.plans.refresh import refresh, refresh_all_sources
from listenlake.plans.settings import set_timezones
from listenlake.recommend.pages import publish_pages
from listenlake.reports.views import publish_views
from listenlake.session import build_session
from listenlake.sources.landing import stream_landed
from listenlake.storage.warehouse import Warehouse, read_table
from listenlake.streaming import live
from listenlake.streaming.artist_tags import follow_artist_tags
from listenlake.streaming.ingest import follow_landing
from listenlake.streaming.listener_genres import follow_listener_genres

FEEDS = {
    "plays": feeds.PLAY_FEED,
    "scrobbles": feeds.SCROBBLE_FEED,
    "exports": feeds.EXPORT_FEED,
}


def adopt(warehouse: Warehouse, base: str) -> None:
    """Create a warehouse on top of a directory of existing tables without modifying them."""
    Warehouse.on_top_of(warehouse.spark, base, warehouse.folder)


def follow(
    warehouse: Warehouse, landing: str, feed: feeds.Feed, every: str | None = None
) -> None:
    """Incrementally ingest new files from the landing directory, once or at an interval."""
    follow_landing(warehouse, landing, feed, every=every).awaitTermination()


def follow_tags(warehouse: Warehouse, landing: str, every: str | None = None) -> None:
    """Update the tag table from new artist lookups, once or at an interval."""
    lookups = stream_landed(warehouse.spark, landing, tables.ARTIST_LOOKUPS)
    follow_artist_tags(lookups, warehouse.folder, every).awaitTermination()


def follow_genres(warehouse: Warehouse, landing: str, every: str | None = None) -> None:
    """Update tags as in follow-tags, and update listener genre counts as plays are ingested."""
    lookups = stream_landed(warehouse.spark, landing, tables.ARTIST_LOOKUPS)
    plays = warehouse.read_stream(tables.RAW_PLAYS)
    follow_listener_genres(plays, lookups, warehouse.folder, every).awaitTermination()


def maintain(warehouse: Warehouse, live_table: str, every: str | None = None) -> None:
    """Update a live table from newly ingested data, once or at an interval."""
    live.follow_warehouse(warehouse, live_table, every).awaitTermination()


def set_timezone(warehouse: Warehouse, listener_id: int, zone: str) -> None:
    """Set the IANA time zone used for a listener's local-time reports."""
    schema = "listener_id bigint, timezone_name string"
    set_timezones(
        warehouse, warehouse.spark.createDataFrame([(listener_id, zone)], schema)
    )


def dashboards(
    warehouse: Warehouse,
    output: str,
    period: Period | None = None,
    zone: str | None = None,
) -> None:
    """Write each listener's dashboard panels, defaulting to all plays and their own time zone."""
    zones = zone or warehouse.read(tables.LISTENERS)
    tags = warehouse.read(tables.ARTIST_GENRES)
    write_dashboards(current_plays(warehouse), zones, tags, period, output)


def recommend(warehouse: Warehouse, pages: str) -> None:
    """Publish a recommendation page for each listener, replacing the previous pages."""
    publish_pages(warehouse.spark, warehouse.folder, pages)


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL over the warehouse's tables and the five analytics views."""
    for table in tables.STORED_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
    for name, df in live.live_tables(warehouse).items():
        df.createOrReplaceTempView(name)
    publish_views(warehouse)
    return warehouse.spark.sql(statement)


def query(
    warehouse: Warehouse,
    name: str,
    *,
    zone: str | None = None,
    period: Period | None = None,
    artist: str | None = None,
    genre: str | None = None,
    cut: datetime | None = None,
    output: str | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Run a built-in query on a warehouse or a plain directory of tables.

    ``period`` defaults to all plays, and ``zone`` defaults to each listener's time zone.
    """
    query_fn = discover_queries()[name]
    options = dict(zone=zone, period=period, artist=artist, genre=genre)
    options |= dict(cut=cut, output=output, blocks=blocks)
    kwargs = {key: value for key, value in options.items() if value is not None}
    accepted_params = inspect.signature(query_fn).parameters.keys()
    if unsupported_params := kwargs.keys() - accepted_params:
        raise ValueError(f"{name} takes no {' or '.join(sorted(unsupported_params))}")
    if "period" in accepted_params:
        kwargs["period"] = period
    if "zone" in accepted_params and zone is None:
        kwargs["zone"] = read_table(warehouse.spark, warehouse.folder, tables.LISTENERS)
    return query_fn(warehouse.spark, warehouse.folder, **kwargs)


# CLI arguments are derived from each function's signature. Those without a default are positional.
COMMANDS = {
    "adopt": adopt,
    "ingest-plays": ingest.ingest_plays,
    "ingest-scrobbles": ingest.ingest_scrobbles,
    "import-exports": ingest.import_exports,
    "import-export": ingest.import_export,
    "follow": follow,
    "follow-tags": follow_tags,
    "follow-genres": follow_genres,
    "maintain": maintain,
    "archive": archive.archive_responses,
    "replay": ingest.replay_archive,
    "audit-plays": audit.audit_play_loads,
    "audit-exports": audit.audit_export_imports,
    "audit-archives": audit.audit_export_archives,
    "transform": mart.refresh_mart,
    "enrich": enrich.enrich_artists,
    "refresh-tags": enrich.refresh_artist_genres,
    "refresh": refresh,
    "refresh-all": refresh_all_sources,
    "stage": listens.stage_listens,
    "reconcile": listens.build_canonical_listens,
    "ledger": rollups.write_run_ledger,
    "summarize": rollups.update_daily_summaries,
    "set-timezone": set_timezone,
    "dashboards": dashboards,
    "recommend": recommend,
    "sql": sql,
    "query": query,
}


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, requiring a UTC offset."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(f"{text} needs a Z or an offset")
    return timestamp


def date_range(text: str) -> Period:
    """Parse a date range in ``FIRST..LAST`` format."""
    start_date, end_date = map(date.fromisoformat, text.split(".."))
    return Period(start_date, end_date)


def feed_name(text: str) -> feeds.Feed:
    """Look up a feed by name."""
    if text not in FEEDS:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(FEEDS)}")
    return FEEDS[text]


ARGUMENTS = {
    "warehouse": {"help": "the warehouse folder"},
    "landing": {"help": "the folder of landed documents"},
    "base": {"help": "a folder of <table>.parquet tables"},
    "path": {"help": "a JSON file, a ZIP archive, or a folder of either"},
    "output": {"help": "a new folder to write to"},
    "pages": {"help": "the folder that holds the published pages"},
    "feed": {"type": feed_name, "help": ", ".join(FEEDS)},
    "live_table": {"choices": live.LIVE_JOBS},
    "archived_in": {
        "help": "the warehouse whose archive is read; it may be the same one"
    },
    "first": {"type": date.fromisoformat, "help": "the first UTC fetch date"},
    "last": {"type": date.fromisoformat, "help": "the last UTC fetch date"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "listener_id": {"type": int},
    "zone": {"help": "an IANA name, such as Europe/Berlin"},
    "period": {
        "type": date_range,
        "help": "local dates, such as 2024-01-08..2024-01-21",
    },
    "artist": {"help": "an artist's exact name"},
    "genre": {"help": "an exact tag"},
    "cut": {
        "type": instant,
        "help": "a model learns before this time and is tested after it",
    },
    "blocks": {
        "type": int,
        "help": "the tasks of a factor model: one per ten million cells",
    },
    "run_time": {
        "type": instant,
        "help": "the time stamped on what is written; now by default",
    },
    "ingested_before": {
        "type": instant,
        "help": "leave rows stored from this time on for later",
    },
    "strict": {
        "action": "store_true",
        "help": "fail before any write if some input is invalid",
    },
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="listenlake", description="Listening history on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            command,
            help=summary,
            description=summary,
            argument_default=argparse.SUPPRESS,
        )
        signature = inspect.signature(job)
        for name, parameter in signature.parameters.items():
            is_required = parameter.default is inspect.Parameter.empty
            flag = name if is_required else f"--{name.replace('_', '-')}"
            subparser.add_argument(flag, **ARGUMENTS[name])
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="write all rows to this new Parquet folder"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("listenlake").setLevel(logging.INFO)
    command = args.pop("command")
    save_path = args.pop("save", None)
    args["warehouse"] = Warehouse(build_session(), args["warehouse"])
    try:
        result = COMMANDS[command](**args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"{command} failed: {error}") from error
    if save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show(100, truncate=60)
    elif result is not None:
        print(result)
