"""The run ledger, aggregated from start and finish events, and monitoring reports built on it."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.times import elapsed, utc_date
from listenlake.operators.ranking import top_k

RUN_KEY = ["run_id", "listener_id", "job_name"]
TERMINAL_STATUSES = ("succeeded", "failed")


def run_ledger(run_events: DataFrame) -> DataFrame:
    """Return one row per run with its timestamps, status, row counts and error message.

    Events may be missing, duplicated or conflicting. The earliest start and the latest finish are
    used; if finish events have the same timestamp, a failure takes precedence.
    """
    status, finish = F.col("status"), F.col("finish")
    sortable_finish = F.struct(
        "logged_at",
        (status == "failed").alias("failed"),
        "inserted_count",
        "extracted_count",
        "error_message",
    )
    runs = (
        run_events.where(status.isin("running", *TERMINAL_STATUSES))
        .groupBy(*RUN_KEY)
        .agg(
            F.min(F.when(status == "running", F.col("logged_at"))).alias("started_at"),
            F.max(F.when(status.isin(*TERMINAL_STATUSES), sortable_finish)).alias(
                "finish"
            ),
        )
    )
    run_status = (
        F.when(finish.failed, "failed")
        .when(~finish.failed, "succeeded")
        .otherwise("running")
    )
    return runs.select(
        *RUN_KEY,
        "started_at",
        finish.logged_at.alias("finished_at"),
        run_status.alias("status"),
        F.when(~finish.failed, finish.extracted_count).alias("extracted_count"),
        F.when(~finish.failed, finish.inserted_count).alias("inserted_count"),
        F.when(finish.failed, finish.error_message).alias("error_message"),
    )


def latest_runs(ledger: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Return the most recently started runs. Run ids are not chronological and only break ties."""
    runs = ledger.drop("error_message")
    order = [
        F.desc_nulls_last("started_at"),
        F.desc("run_id"),
        "job_name",
        "listener_id",
    ]
    return top_k(runs, order, k, by).select("position", *runs.columns)


def load_health(ledger: DataFrame) -> DataFrame:
    """Return total, failed and open run counts, inserted rows and p95 duration per job and UTC day.

    The percentile is exact. It is computed from a histogram of durations, whose size depends on the
    number of distinct durations rather than the number of runs.
    """
    group_keys = ["job_name", "run_date"]
    status = F.col("status")
    duration = F.when(
        F.col("finished_at") >= F.col("started_at"),
        elapsed("started_at", "finished_at", timedelta(milliseconds=1)),
    )
    histogram = (
        ledger.withColumn("run_date", utc_date(F.coalesce("started_at", "finished_at")))
        .groupBy(*group_keys, duration.alias("duration_ms"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(status == "failed").alias("failed_count"),
            F.count_if(status == "running").alias("open_count"),
            F.zeroifnull(F.sum("inserted_count")).alias("inserted_rows"),
        )
    )
    timed_runs = F.sum(F.when(F.col("duration_ms").isNotNull(), F.col("run_count")))
    day_window = Window.partitionBy(*group_keys)
    reaches_p95 = (
        timed_runs.over(day_window.orderBy("duration_ms")) * 100
        >= timed_runs.over(day_window) * 95
    )
    sum_columns = ("run_count", "failed_count", "open_count", "inserted_rows")
    return (
        histogram.withColumn("slow_ms", F.when(reaches_p95, F.col("duration_ms")))
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.min("slow_ms").alias("p95_ms"),
        )
    )


def ledger_reconciliation(
    ledger: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile logged insert counts with stored row counts per listener and job.

    ``raw_tables`` maps each job name to its target table.
    """
    logged_runs = ledger.where(F.col("job_name").isin(*raw_tables)).select(
        "listener_id", "job_name", "status", "inserted_count"
    )
    stored_counts = [
        df.groupBy("listener_id").count().withColumn("job_name", F.lit(job_name))
        for job_name, df in raw_tables.items()
    ]
    logged_rows = F.zeroifnull(F.sum("inserted_count"))
    stored_rows = F.zeroifnull(F.sum("count"))
    return (
        logged_runs.unionByName(
            reduce(DataFrame.unionByName, stored_counts), allowMissingColumns=True
        )
        .groupBy("listener_id", "job_name")
        .agg(
            logged_rows.alias("logged_rows"),
            stored_rows.alias("stored_rows"),
            (stored_rows - logged_rows).alias("unlogged_rows"),
            F.count_if(F.col("status") == "running").alias("open_runs"),
        )
    )
