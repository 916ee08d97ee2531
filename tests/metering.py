"""Test helper for measuring the shuffle write bytes of a block of code."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def shuffle_meter(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the shuffle bytes written so far.

    Automatic broadcast joins are disabled so that joins shuffle as they would on large tables.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)

    def get_shuffle_bytes() -> int:
        jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        attempts = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
        total_bytes = sum(attempt.shuffleWriteBytes() for attempt in attempts)
        assert total_bytes, "No shuffle was recorded"
        return total_bytes

    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield get_shuffle_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)
