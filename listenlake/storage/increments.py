"""Incremental reads of append-only tables."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from listenlake.storage import files, layout
from listenlake.storage.warehouse import Warehouse, empty_table
from listenlake.tables import CONSUMED_FILES, Table


class Increment:
    """The files of an event table that have not yet been processed into ``target``.

    Files are immutable, so new data is detected from the file listing without a table scan.
    """

    def __init__(self, warehouse: Warehouse, table: Table, target: Table):
        self._warehouse, self._table = warehouse, table
        self._notes = CONSUMED_FILES.of(f"{table.name}-to-{target.name}")
        consumed_paths = {
            path for (path,) in warehouse.read(self._notes).select("path").collect()
        }
        source_df = warehouse.read(table)
        self._paths = sorted(set(source_df.inputFiles()) - consumed_paths)
        self._all_new = None if consumed_paths else source_df

    def __bool__(self) -> bool:
        return bool(self._paths)

    def read(self) -> DataFrame:
        """Read the unprocessed files, including the event date and month columns."""
        if self._all_new is not None:
            return self._all_new
        spark, table = self._warehouse.spark, self._table
        df = empty_table(spark, table.schema)
        if self._paths:
            paths = (files.escape_glob(unquote(path)) for path in self._paths)
            df = spark.read.schema(table.schema).parquet(*paths)
        return layout.with_event_date(df, table.time_column)

    def commit(self) -> None:
        """Mark the files as consumed. If the job stops before this, the next run rereads them."""
        if self._paths:
            records = {
                "consumer": [self._notes.source] * len(self._paths),
                "path": self._paths,
            }
            df = self._warehouse.spark.createDataFrame(pa.table(records))
            self._warehouse.append(self._notes, df)
