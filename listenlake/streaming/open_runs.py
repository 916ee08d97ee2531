"""Streaming view of load runs that have started but not finished, derived from the run log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.times import to_micros
from listenlake.reports.ledger import TERMINAL_STATUSES, RUN_KEY
from listenlake.storage.scratch import cached
from listenlake.storage.warehouse import Warehouse
from listenlake.streaming import runner
from listenlake.tables import Table

OPEN_RUNS = Table(
    "open_runs",
    {
        "run_id": "bigint",
        "listener_id": "bigint",
        "job_name": "string",
        "started_at": "timestamp",
        "overdue": "boolean",
    },
    key=tuple(RUN_KEY),
    versioned=True,
)
FINISHED_RUNS = Table(
    "finished_runs", {name: OPEN_RUNS.fields[name] for name in RUN_KEY}
)
# Single-row table holding the latest log timestamp, used as the current event time.
LOG_CLOCK = Table("run_log_clock", {"logged_at": "timestamp"}, versioned=True)


def follow_open_runs(
    run_events: DataFrame,
    folder: str,
    every: str | None = None,
    patience: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Start a stream that maintains ``OPEN_RUNS``.

    A run is ``overdue`` once the latest log timestamp is more than ``patience`` past its start.
    A finish event may arrive before its start event, so the keys of finished runs are retained.
    They are stored in a table to avoid unbounded streaming state.
    """
    warehouse = Warehouse(run_events.sparkSession, folder)
    status = F.col("status")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.groupBy(*RUN_KEY).agg(
            F.min(F.when(status == "running", F.col("logged_at"))).alias("started_at"),
            F.bool_or(status.isin(*TERMINAL_STATUSES)).alias("finished"),
            F.max("logged_at").alias("logged_at"),
        )
        with cached(updates):
            warehouse.append(FINISHED_RUNS, updates.where("finished"))
            log_times = warehouse.read(LOG_CLOCK).union(updates.select("logged_at"))
            warehouse.replace(
                LOG_CLOCK, log_times.agg(F.max("logged_at").alias("logged_at"))
            )
            (latest_micros,) = (
                warehouse.read(LOG_CLOCK).select(F.unix_micros("logged_at")).first()
            )

            started_runs = (
                warehouse.read(OPEN_RUNS)
                .unionByName(
                    updates.where("started_at IS NOT NULL"), allowMissingColumns=True
                )
                .groupBy(*RUN_KEY)
                .agg(F.min("started_at").alias("started_at"))
            )
            finished_runs = warehouse.read(FINISHED_RUNS).join(
                started_runs, RUN_KEY, "left_semi"
            )
            open_runs = started_runs.join(finished_runs, RUN_KEY, "left_anti")
            is_overdue = F.lit(latest_micros) - F.unix_micros("started_at") > to_micros(
                patience
            )
            warehouse.replace(OPEN_RUNS, open_runs.withColumn("overdue", is_overdue))

    return runner.start(
        run_events, process_batch, f"{folder}/checkpoints/{OPEN_RUNS.name}", every
    )
