"""Versioned table snapshots, replaced atomically so that readers never see a partial write."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from listenlake.storage import files

_PREFIX = "version-"


def committed_versions(spark: SparkSession, folder: str) -> Iterator[int]:
    """Yield the committed version numbers in a directory, newest first."""
    for version in files.list_folder_numbers(spark, folder, _PREFIX):
        if files.is_committed(spark, f"{folder}/{_PREFIX}{version}"):
            yield version


def current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, if any."""
    version = next(committed_versions(spark, folder), None)
    return None if version is None else f"{folder}/{_PREFIX}{version}"


def write_version(df: DataFrame, folder: str) -> None:
    """Write ``df`` as the next version. It may be derived from the current version."""
    versions = files.list_folder_numbers(df.sparkSession, folder, _PREFIX)
    files.table_writer(df).parquet(f"{folder}/{_PREFIX}{max(versions, default=0) + 1}")
