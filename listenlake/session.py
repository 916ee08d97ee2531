"""SparkSession setup with the recommended configuration for the library's jobs."""

from pyspark.sql import SparkSession

# These take effect only at application startup.
STARTUP_SETTINGS = {
    # Jobs run unattended, so disable the Spark UI and per-column call site capture.
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load overflows the default codegen cache, and streaming repeats it every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RECOMMENDED_SETTINGS = {
    # Use adaptive query execution to split skewed join partitions and coalesce small ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Even a small shuffle of compressed JSON has enough parsing work for several cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The default INT96 encoding has no statistics, so timestamp filters cannot prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Only affects how timestamps are displayed; no result depends on it.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit.

    ``settings``, spark-submit options and cluster defaults all override the recommended settings.
    """
    builder = SparkSession.builder.appName("listenlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark
