"""Deduplication, top-k and ranking operators that avoid shuffling a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.operators.joins import join_dimension
from listenlake.storage.scratch import materialize


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values per key, using map-side aggregation."""
    return _deduplicate_by_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values per key, using map-side aggregation."""
    return _deduplicate_by_key(df, key_cols, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen")
    return df.groupBy(*key_cols).agg(selected_row).select(*key_cols, "_chosen.*")


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position``.

    Each task keeps only its local top ``k`` per group before the shuffle. The output columns are
    ``group_cols``, ``position`` and then the remaining columns.
    """
    value_cols = [name for name in df.columns if name not in group_cols]
    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.select(*group_cols, position.alias("position"), *value_cols).where(
        F.col("position") <= k
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    staging_dir: str | None = None,
) -> DataFrame:
    """Add ``rank``, a 1-based row number within each group, for groups of any size.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    counts of the preceding partitions. Range boundaries are sampled, so the partitioned rows are
    written once, to ``staging_dir`` or to scratch space, and read twice.
    """
    range_keys = [*group_cols, "_range"]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_serial", F.monotonically_increasing_id()),
        staging_dir,
    )
    range_stats = partitioned.groupBy(*range_keys).agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    last_rank = F.sum("_size").over(Window.partitionBy(*group_cols).orderBy("_range"))
    offsets = range_stats.select(
        *range_keys, (last_rank - F.col("_last")).alias("_shift")
    )
    rank = F.col("_serial") + F.col("_shift")
    return join_dimension(partitioned, offsets, range_keys).select(
        *df.columns, rank.alias("rank")
    )
