"""File system operations missing from the DataFrame API, for any Hadoop-compatible store."""

import re
import secrets

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def list_name_suffixes(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """List the directory entries whose names start with ``prefix``, with the prefix removed."""
    fs, hadoop_path = get_fs_and_path(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def list_folder_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """List the numbers of subdirectories named ``<prefix><number>``, in descending order."""
    numbers = filter(str.isdecimal, list_name_suffixes(spark, parent, prefix))
    return sorted(map(int, numbers), reverse=True)


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that commits only its own files and creates a ``_SUCCESS`` marker.

    By default, all writes to a directory stage their files under the same attempt ID. The next
    write would then also commit a killed application's completed tasks, duplicating their output.
    """
    return (
        df.write.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        .option("mapreduce.fileoutputcommitter.algorithm.version", 1)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def modified_millis(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_exact_glob(path: str) -> str:
    """Return a glob matching only this path. Unlike a plain path, it can stream a single file."""
    parent, _, name = escape_glob(path).rpartition("/")
    return f"{parent}/{{{name}}}"


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader that accepts old files, since copied backfills keep their mtimes."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
