"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from listenlake.storage import files


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="listenlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    return f"{scratch_root(spark).rstrip('/')}/listenlake/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory and delete it when the context exits.

    Intended for jobs that a stream runs repeatedly, where temporary files would accumulate.
    """
    work_dir = scratch_folder(spark, "work")
    fs, hadoop_path = files.get_fs_and_path(spark, work_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield work_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to a new directory, in scratch space by default, and read it back.

    This truncates lineage, gives multiple consumers the same rows, and provides Spark with
    accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    folder = folder or scratch_folder(spark, "step")
    rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
