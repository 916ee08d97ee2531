"""Batch and streaming readers for the landing directory.

Each landing table, such as ``play_pages``, supports two layouts:

* Parquet at or below ``<landing>/play_pages.parquet``, one row per document, for large volumes;
* raw files under ``<landing>/play_pages/``, with request metadata in partition directories,
  such as ``listener_id=7/poll-0001.json``. Partition values are percent-encoded.

Both produce the same schema. A raw file's ID is a hash of its path and content, and its timestamp
is its modification time. Streaming reads skip zero-byte raw files; batch reads include them.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from listenlake.sources.exports import is_archive
from listenlake.storage import files
from listenlake.storage.warehouse import empty_table
from listenlake.tables import EXPORT_FILES, LANDED_TABLES, Table

type _Reader = DataFrameReader | DataStreamReader

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landed(spark: SparkSession, landing_dir: str, table: Table) -> DataFrame:
    """Read all landed documents for a table. Raise if the directory has no landing tables."""
    existing_tables = {
        name.removesuffix(".parquet")
        for name in files.list_name_suffixes(spark, landing_dir, "")
    }
    if table.name not in existing_tables and any(
        other.name in existing_tables for other in LANDED_TABLES
    ):
        return empty_table(spark, table.schema)
    return _read_all_layouts(spark, landing_dir, table, lambda: spark.read)


def stream_landed(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing table as a stream that picks up new files."""
    return _read_all_layouts(
        spark, landing_dir, table, lambda: files.stream_reader(spark, files_per_batch)
    )


def read_export_upload(
    spark: SparkSession, path: str, listener_id: int, uploaded_at: datetime
) -> DataFrame:
    """Read one listener's export as ``export_files`` rows.

    ``path`` is a JSON file, a ZIP archive, or a directory that is searched recursively for both.
    All files get the same ``uploaded_at``, so they are ordered by path rather than by when they
    were extracted or copied.
    """
    qualified_path = files.qualify_path(spark, path)
    if not files.exists(spark, qualified_path):
        raise FileNotFoundError(f"No export at {path}")
    parent_dir = qualified_path.rpartition("/")[0]
    overrides = {
        "listener_id": F.lit(listener_id),
        "upload_id": F.xxhash64(F.lit(listener_id), F.lit(qualified_path)),
        "file_id": F.xxhash64(F.lit(listener_id), "path", "content"),
        "uploaded_at": F.lit(uploaded_at),
        "file_path": F.col("path"),
    }
    return _as_documents(
        _read_files(spark, spark.read, qualified_path, parent_dir),
        EXPORT_FILES,
        overrides,
    )


def _read_all_layouts(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    reader_factory: Callable[[], _Reader],
) -> DataFrame:
    table_dir = files.qualify_path(spark, f"{landing_dir}/{table.name}")
    layout_dfs = []
    if files.exists(spark, f"{table_dir}.parquet"):
        reader = (
            reader_factory().schema(table.schema).option("recursiveFileLookup", True)
        )
        layout_dfs.append(reader.parquet(files.to_exact_glob(f"{table_dir}.parquet")))
    if files.exists(spark, table_dir):
        layout_dfs.append(
            _as_documents(
                _read_files(spark, reader_factory(), table_dir, table_dir), table, {}
            )
        )
    if not layout_dfs:
        raise FileNotFoundError(f"Neither {table_dir}.parquet nor {table_dir}/ exists")
    return reduce(DataFrame.unionByName, layout_dfs)


def _read_files(
    spark: SparkSession, reader: _Reader, path: str, base_dir: str
) -> DataFrame:
    reader = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    files_df = reader.load(files.escape_glob(path))
    if not files_df.isStreaming and (empty_file_rows := _empty_files(spark, files_df)):
        files_df = files_df.union(spark.createDataFrame(empty_file_rows, _FILE_SCHEMA))
    return files_df.withColumn("path", F.substr("path", F.lit(len(base_dir) + 2)))


def _empty_files(spark: SparkSession, files_df: DataFrame) -> list[tuple]:
    """Build rows for zero-byte files, which Spark lists but does not scan."""
    input_files = files_df.inputFiles()
    if files_df.count() == len(input_files):
        return []
    scanned_paths = {
        urlsplit(url).path
        for (url,) in files_df.select("_metadata.file_path").collect()
    }
    empty_paths = [
        unquote(url) for url in input_files if urlsplit(url).path not in scanned_paths
    ]
    mtimes = (
        datetime.fromtimestamp(files.modified_millis(spark, file_path) / 1000, UTC)
        for file_path in empty_paths
    )
    return [
        (files.qualify_path(spark, path), mtime, 0, b"")
        for path, mtime in zip(empty_paths, mtimes)
    ]


def _as_documents(
    files_df: DataFrame, table: Table, overrides: dict[str, Column]
) -> DataFrame:
    (id_column,) = table.key
    is_zip = is_archive(F.col("path"))
    column_exprs = {
        id_column: F.xxhash64("path", "content"),
        "fetched_at": F.col("modificationTime"),
        "uploaded_at": F.col("modificationTime"),
        "file_path": F.regexp_replace("path", r"^(\w+=[^/]*/)+", ""),
        "body": F.when(~is_zip, F.col("content")),
        "zip_bytes": F.when(is_zip, F.col("content")),
    } | overrides
    return files_df.select(
        *(
            (column_exprs[name] if name in column_exprs else _partition_value(name))
            .cast(sql_type)
            .alias(name)
            for name, sql_type in table.fields.items()
        )
    )


def _partition_value(name: str) -> Column:
    """Extract a ``name=value`` partition value from the file path. The query fails if missing."""
    pattern = rf"(?:^|/){name}=([^/]*)/"
    encoded = F.replace(F.regexp_extract("path", pattern, 1), F.lit("+"), F.lit("%2B"))
    missing_error = F.raise_error(
        F.concat(F.lit(f"No {name}= folder above landed file "), "path")
    )
    return F.when(F.col("path").rlike(pattern), F.url_decode(encoded)).otherwise(
        missing_error
    )
