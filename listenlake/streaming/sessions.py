"""Streaming sessionization of scrobbles that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.times import to_micros
from listenlake.operators.timeline import chain_spans, time_slot
from listenlake.reports.trends import SESSION_GAP
from listenlake.storage.scratch import cached
from listenlake.streaming import runner
from listenlake.streaming.results import ResultTable
from listenlake.tables import Table

_FIRST = "first_scrobbled_at"
_LAST = "last_scrobbled_at"

SCROBBLE_SESSIONS = Table(
    "scrobble_sessions",
    {
        "listener_id": "bigint",
        _FIRST: "timestamp",
        _LAST: "timestamp",
        "scrobble_count": "bigint",
    },
    key=("listener_id", _FIRST),
    time_column=_FIRST,
)


def follow_scrobble_sessions(
    scrobbles: DataFrame,
    folder: str,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Start a stream that maintains ``SCROBBLE_SESSIONS``, merging sessions bridged by late data.

    No session is ever final, so the table itself holds the state. Each batch is pre-aggregated
    into short spans and merged with its listeners' existing sessions in the same time range,
    using Parquet statistics to skip other data. Only changed sessions are written.
    """
    result_table = ResultTable(scrobbles.sparkSession, folder, SCROBBLE_SESSIONS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_spans = batch.groupBy("listener_id", time_slot("scrobbled_at", gap)).agg(
            F.min("scrobbled_at").alias(_FIRST),
            F.max("scrobbled_at").alias(_LAST),
            F.count("*").alias("scrobble_count"),
        )
        event_micros = F.unix_micros("scrobbled_at")
        bounds = batch.agg(
            F.min(event_micros) - to_micros(gap), F.max(event_micros) + to_micros(gap)
        ).first()
        earliest, latest = (
            F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
        )
        in_range = (F.col(_LAST) >= earliest) & (F.col(_FIRST) <= latest)
        existing = result_table.read(
            batch_id, among=batch.select("listener_id").distinct(), where=in_range
        )
        spans = new_spans.select(*existing.columns, F.lit(True).alias("is_new")).union(
            existing.withColumn("is_new", F.lit(False))
        )
        with cached(
            chain_spans(spans, ["listener_id"], _FIRST, _LAST, gap)
        ) as sessionized:
            sessions = sessionized.groupBy(
                "listener_id", F.col("session_start").alias(_FIRST)
            ).agg(
                F.max(_LAST).alias(_LAST),
                F.sum("scrobble_count").alias("scrobble_count"),
                F.bool_or("is_new").alias("is_new"),
            )
            superseded = sessionized.where(
                ~F.col("is_new") & (F.col(_FIRST) > F.col("session_start"))
            )
            result_table.upsert(batch_id, sessions.where("is_new"), removed=superseded)

    events = scrobbles.select("listener_id", "scrobbled_at")
    return runner.start(
        events, process_batch, f"{folder}/checkpoints/{SCROBBLE_SESSIONS.name}", every
    )
