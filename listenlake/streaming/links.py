"""Streaming linkage of plays and scrobbles that record the same listen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.operators.listens import keyed_plays, keyed_scrobbles, link_scrobbles
from listenlake.operators.plays import flatten_plays
from listenlake.storage import layout
from listenlake.storage.scratch import cached
from listenlake.storage.warehouse import Warehouse
from listenlake.streaming import runner
from listenlake.tables import Table

SCROBBLE_LINKS = Table(
    "scrobble_links",
    {
        "listener_id": "bigint",
        "played_at": "timestamp",
        "event_key": "string",
        "scrobbled_at": "timestamp",
        "track_id": "string",
    },
    key=("listener_id", "played_at", "event_key"),
    time_column="played_at",
)
# All events processed so far. event_key is null for plays; played_at is null for scrobbles.
LINKABLE_EVENTS = Table(
    "linkable_events",
    {
        **SCROBBLE_LINKS.fields,
        "track_key": "string",
        "artist_key": "string",
        "event_at": "timestamp",
    },
    time_column="event_at",
)


def follow_scrobble_links(
    raw_plays: DataFrame, scrobbles: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each play-scrobble link to ``SCROBBLE_LINKS`` exactly once.

    A matching event may arrive months late. A stream-stream join would either drop it at the
    watermark or keep all history in state. Instead, history is stored in a table, and each batch
    reads only the partitions within one day of its event dates.
    """
    warehouse = Warehouse(raw_plays.sparkSession, folder)
    play_events = keyed_plays(flatten_plays(raw_plays))
    scrobble_events = keyed_scrobbles(scrobbles)

    def find_links(play_source: DataFrame, scrobble_source: DataFrame) -> DataFrame:
        return link_scrobbles(
            play_source.where("event_key IS NULL").select(*play_events.columns),
            scrobble_source.where("event_key IS NOT NULL").select(
                *scrobble_events.columns
            ),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            dates = layout.expand_dates(
                layout.distinct_event_dates(batch, "event_at"), days=1
            )
            history = layout.filter_by_dates(
                warehouse.read(LINKABLE_EVENTS), dates
            ).select(*batch.columns)
            links = find_links(batch, batch.union(history)).union(
                find_links(history, batch)
            )
            new_links = warehouse.unseen(SCROBBLE_LINKS, links.distinct(), dates=dates)
            warehouse.append(SCROBBLE_LINKS, new_links)
            warehouse.append(LINKABLE_EVENTS, batch)

    events = play_events.unionByName(scrobble_events, allowMissingColumns=True)
    events = events.withColumn("event_at", F.coalesce("played_at", "scrobbled_at"))
    return runner.start(
        events, process_batch, f"{folder}/checkpoints/{SCROBBLE_LINKS.name}", every
    )
