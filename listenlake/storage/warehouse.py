"""Warehouse storage: a directory of Parquet tables that jobs append to or replace.

Each table, or each source partition of a shared table, has a single writer at a time. Files are
never overwritten or deleted, so at worst an interrupted job repeats some work on its next run.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.joins import join_dimension
from listenlake.operators.ranking import first_per_key
from listenlake.storage import files, layout, snapshots
from listenlake.storage.scratch import scratch_folder
from listenlake.tables import RUN_EVENTS, Table

_BASE_POINTER_FILE = "base.txt"

# Maps (session, watcher name) to (warehouse path, post-write callback).
_WATCHERS: dict[tuple[SparkSession, str], tuple[str, Callable[[Table], None]]] = {}


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a warehouse, or from a plain directory of ``<name>.parquet`` tables."""
    if is_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir).read(table).select(*table.columns)
    return _read_plain(spark, data_dir, table)


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory was initialized as a warehouse or has been a load target."""
    return any(
        files.exists(spark, f"{folder}/{name}")
        for name in (_BASE_POINTER_FILE, RUN_EVENTS.name)
    )


def _read_plain(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(f"{folder}/{table.name}.parquet")


def _stored_schema(table: Table) -> str:
    if not table.time_column:
        return table.schema
    return f"{table.schema}, {layout.EVENT_DATE} date, {layout.EVENT_MONTH} date"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer eliminates from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


class Warehouse:
    """A directory of tables, optionally layered over a read-only base of existing tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        pointer_path = f"{self.folder}/{_BASE_POINTER_FILE}"
        self._base = (
            files.read_text(spark, pointer_path)
            if files.exists(spark, pointer_path)
            else None
        )
        self._location = files.qualify_path(spark, self.folder)

    @classmethod
    def on_top_of(
        cls, spark: SparkSession, base: str, folder: str | None = None
    ) -> "Warehouse":
        """Create a warehouse layered over the ``<name>.parquet`` tables in ``base``.

        The base is neither copied nor modified. If ``folder`` is omitted, the warehouse is created
        in scratch space, which is useful for dry runs.
        """
        if not files.exists(spark, base):
            raise FileNotFoundError(f"No tables at {base}")
        folder = folder or scratch_folder(spark, "warehouse")
        files.create_text_file(
            spark, f"{folder}/{_BASE_POINTER_FILE}", files.qualify_path(spark, base)
        )
        return cls(spark, folder)

    def path(self, table: Table) -> str:
        """Return the directory of a table or of one of its source partitions."""
        table_dir = f"{self.folder}/{table.name}"
        return (
            f"{table_dir}/{table.source_column}={table.source}"
            if table.source
            else table_dir
        )

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this warehouse or its base."""
        return files.exists(self.spark, self.path(table)) or self._in_base(table)

    def read(self, table: Table) -> DataFrame:
        """Read a table's current state. Event tables include the event date and month columns."""
        if not table.versioned:
            return self._read_base(table).unionByName(self.read_appended(table))
        if table.has_parts:
            return self._read_parts(table)
        version_path = snapshots.current_version_path(self.spark, self.path(table))
        if version_path is None:
            return self._read_base(table)
        return self.spark.read.schema(table.schema).parquet(version_path)

    def read_appended(self, table: Table) -> DataFrame:
        """Read the rows appended to this warehouse, excluding those in its base."""
        if not files.exists(self.spark, self.path(table)):
            return empty_table(self.spark, _stored_schema(table))
        return self.spark.read.schema(_stored_schema(table)).parquet(self.path(table))

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read an event table as a stream of its existing rows and subsequent appends."""

        def read_parquet_stream(pattern: str) -> DataFrame:
            reader = files.stream_reader(self.spark, files_per_batch)
            return reader.schema(table.schema).parquet(pattern)

        table_glob = self.path(table.of("*") if table.has_parts else table)
        appended_df = read_parquet_stream(f"{table_glob}/{layout.EVENT_MONTH}=*")
        if not self._in_base(table):
            return appended_df
        return read_parquet_stream(
            files.to_exact_glob(f"{self._base}/{table.name}.parquet")
        ).union(appended_df)

    def unseen(
        self,
        table: Table,
        df: DataFrame,
        first_by: Sequence[Column | str] = (),
        dates: Collection[layout.Day] | None = None,
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows whose key is not in the table, scanning only data that could match.

        Keys must be unique in ``df`` unless ``first_by`` gives a sort order for deduplication.
        To avoid an extra pass over ``df``, provide its UTC ``dates`` or an ``origin`` DataFrame
        that contains all its listeners.
        """
        existing_keys = self._stored_near(table, df, dates, origin).select(*table.key)
        if first_by:
            df = first_per_key(df, table.key, first_by)
        return df.join(existing_keys, list(table.key), "left_anti")

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows in evenly sized files and return the number of rows written."""
        df = df.select(*table.columns)
        partition_cols = cluster_cols = table.folders
        if table.time_column:
            df = layout.with_event_date(df, table.time_column)
            partition_cols = (layout.EVENT_MONTH,)
            cluster_cols = (layout.EVENT_MONTH, layout.EVENT_DATE)
        # Unlike repartition, rebalance splits a skewed date across multiple tasks.
        observation = Observation()
        df = df.hint("rebalance", *cluster_cols).observe(
            observation, F.count("*").alias("rows")
        )
        if cluster_cols:
            df = df.sortWithinPartitions(*cluster_cols)
        writer = files.table_writer(df).mode("append").partitionBy(*partition_cols)
        writer.parquet(self._write_path(table))
        self._announce(table)
        return observation.get["rows"]

    def append_unseen(self, table: Table, df: DataFrame) -> int:
        """Append the rows whose key is not in the table and return the number of rows written."""
        return self.append(table, self.unseen(table, df))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically replace the contents of a versioned table."""
        snapshots.write_version(df.select(*table.columns), self._write_path(table))
        self._announce(table)

    def watch(self, name: str, on_write: Callable[[Table], None]) -> None:
        """Register a callback to run after this session writes to the directory, via any instance.

        Replaces the session's existing watcher with the same name.
        """
        _WATCHERS[self.spark, name] = self._location, on_write

    def _announce(self, table: Table) -> None:
        for (session, _), (location, on_write) in list(_WATCHERS.items()):
            if session is self.spark and location == self._location:
                on_write(table)

    def _write_path(self, table: Table) -> str:
        if table.has_parts:
            raise ValueError(f"{table.name} is shared: write to the part of one source")
        return self.path(table)

    def _in_base(self, table: Table) -> bool:
        return bool(self._base) and files.exists(
            self.spark, f"{self._base}/{table.name}.parquet"
        )

    def _read_base(self, table: Table) -> DataFrame:
        if self._in_base(table):
            df = _read_plain(self.spark, self._base, table)
        else:
            df = empty_table(self.spark, table.schema)
        if table.source:
            df = df.where(F.col(table.source_column) == table.source)
        return (
            layout.with_event_date(df, table.time_column) if table.time_column else df
        )

    def _read_parts(self, table: Table) -> DataFrame:
        """Union a versioned table's source partitions, using the base for unwritten sources."""
        written_sources = files.list_name_suffixes(
            self.spark, self.path(table), f"{table.source_column}="
        )
        df = self._read_base(table).where(
            ~F.col(table.source_column).isin(written_sources)
        )
        for source in written_sources:
            df = df.unionByName(self.read(table.of(source)))
        return df

    def _stored_near(
        self,
        table: Table,
        df: DataFrame,
        dates: Collection[layout.Day] | None,
        origin: DataFrame | None,
    ) -> DataFrame:
        """Read the subset of a table that could contain the keys in ``df``.

        An event's key determines its timestamp, so the scan is pruned to the dates in ``df``. This
        is not assumed for hashed keys in the base, which other software wrote; those are filtered
        by listener instead. Other tables need a full scan, as a key may be in another partition.
        """
        base_df = self._read_base(table)
        appended_df = self.read_appended(table)
        key_includes_time = table.time_column in table.key
        if table.time_column and (
            key_includes_time or files.exists(self.spark, self.path(table))
        ):
            dates = (
                layout.distinct_event_dates(df, table.time_column)
                if dates is None
                else dates
            )
            appended_df = layout.filter_by_dates(appended_df, dates)
        if key_includes_time:
            base_df = layout.filter_by_dates(base_df, dates)
        elif table.time_column and "listener_id" in table.key:
            listeners = (
                (df if origin is None else origin).select("listener_id").distinct()
            )
            base_df = join_dimension(base_df, listeners, "listener_id", "left_semi")
        return base_df.unionByName(appended_df)
