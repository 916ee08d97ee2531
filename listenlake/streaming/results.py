"""A keyed Parquet table that supports micro-batch upserts and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.joins import join_dimension
from listenlake.operators.ranking import last_per_key
from listenlake.storage import files
from listenlake.storage.warehouse import empty_table
from listenlake.tables import Table

_CHANGES, _FULL = "changes-", "full-"


class ResultTable:
    """A merge-on-read table: batches write only changes, and reads return the latest row per key.

    Replaying a batch writes the same rows, so upserts are idempotent. Every ``compact_every``
    batches the table is compacted into a full snapshot, which bounds the merge cost of a read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: Table, compact_every: int = 20
    ):
        self._spark = spark
        self._folder = f"{folder}/{table.name}"
        self._table = table
        self._compact_every = compact_every

    def read(
        self,
        before_batch: int | None = None,
        among: DataFrame | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before_batch``.

        ``among`` holds distinct values of a subset of the key columns and restricts the read to
        matching rows. ``where`` is pushed down to the scan before the merge, so once it is true
        for a key it must remain true for all later versions of that key.
        """
        schema = f"{self._table.schema}, _batch bigint, _removed boolean"
        paths = self._parts(before_batch)
        if not paths:
            return empty_table(self._spark, self._table.schema)
        df = self._spark.read.schema(schema).parquet(*paths).where(where)
        if among is not None:
            df = join_dimension(df, among, among.columns, "left_semi")
        latest = last_per_key(df, self._table.key, ["_batch", ~F.col("_removed")])
        return latest.where(~F.col("_removed")).select(*self._table.columns)

    def upsert(
        self, batch_id: int, updates: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Write a batch's new or updated rows, plus tombstones for the ``removed`` rows."""
        changes = self._stamped(updates, batch_id, removed=False)
        if removed is not None:
            changes = changes.union(self._stamped(removed, batch_id, removed=True))
        files.table_writer(changes).mode("append").parquet(
            self._path(_CHANGES, batch_id)
        )
        if (batch_id + 1) % self._compact_every == 0:
            snapshot = self._stamped(self.read(), batch_id, removed=False)
            if time_column := self._table.time_column:
                snapshot = snapshot.repartitionByRange(
                    time_column
                ).sortWithinPartitions(time_column)
            files.table_writer(snapshot).mode("append").parquet(
                self._path(_FULL, batch_id)
            )

    def _stamped(self, df: DataFrame, batch_id: int, removed: bool) -> DataFrame:
        return df.select(
            *self._table.columns,
            F.lit(batch_id).cast("bigint").alias("_batch"),
            F.lit(removed).alias("_removed"),
        )

    def _path(self, prefix: str, batch_id: int) -> str:
        return f"{self._folder}/{prefix}{batch_id}"

    def _parts(self, before_batch: int | None) -> list[str]:
        """List committed change folders, newest first, ending at the latest committed snapshot."""
        paths = []
        for batch_id in files.list_folder_numbers(self._spark, self._folder, _CHANGES):
            if before_batch is not None and batch_id >= before_batch:
                continue
            if files.is_committed(self._spark, self._path(_FULL, batch_id)):
                return [*paths, self._path(_FULL, batch_id)]
            if files.is_committed(self._spark, self._path(_CHANGES, batch_id)):
                paths.append(self._path(_CHANGES, batch_id))
        return paths
