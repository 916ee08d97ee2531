"""Column expressions and DataFrame transformations shared by several operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.operators.joins import join_dimension
from listenlake.storage.scratch import materialize

FOLDS = 5


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def row_key() -> Column:
    """Return an id and text hash key that distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def fold_id() -> Column:
    """Return the zero-based fold from the CRC-32 of the decimal id, or null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training split: rows with a non-null id outside fold 0."""
    return df.where(fold_id() != 0)


def held_out() -> Column:
    """Return whether a document is in fold 0, which is held out for model evaluation."""
    return fold_id().eqNullSafe(0).alias("held_out")


def mark_group_representatives(
    df: DataFrame, group_key: str, priority: Column
) -> DataFrame:
    """Add ``group_size``, the group's highest priority as ``merit``, and an ``elected`` flag.

    Exactly one row per group is flagged: the one with the highest ``priority``. Nulls rank lowest,
    and ties are broken by a row hash. Groups are pre-aggregated before the shuffle, so no group
    has to fit in a single task.
    """
    sort_key = F.struct(
        priority.alias("merit"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("content"),
        F.monotonically_increasing_id().alias("copy"),
    )
    keyed_df = materialize(df.withColumn("ballot", sort_key))
    group_stats = keyed_df.groupBy(group_key).agg(
        F.max("ballot").alias("best"), F.count("*").alias("group_size")
    )
    return join_dimension(keyed_df, group_stats, group_key).select(
        *df.columns, "group_size", "best.merit", F.expr("ballot = best AS elected")
    )


def with_offsets(
    df: DataFrame,
    order_by: Sequence[str],
    sizes: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``sizes``, grouped by ``by``.

    Rows are summed within range partitions, so the window across partitions only has to sort one
    total per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    frame = (Window.unboundedPreceding, -1)
    prior_ranges = Window.partitionBy(*by).orderBy("range").rowsBetween(*frame)
    prior_rows = Window.partitionBy(*by, "range").orderBy(*order_by).rowsBetween(*frame)
    totals = partitioned.groupBy(*by, "range").agg(
        *(F.sum(sizes[name]).alias(name) for name in sizes)
    )
    base = F.struct(
        *(F.zeroifnull(F.sum(name).over(prior_ranges)).alias(name) for name in sizes)
    )
    local_offsets = {
        name: F.zeroifnull(F.sum(size).over(prior_rows)) for name, size in sizes.items()
    }
    return (
        partitioned.withColumns(local_offsets)
        .join(totals.select(*by, "range", base.alias("base")), [*by, "range"])
        .select(
            *df.columns,
            *((F.col("base")[name] + F.col(name)).alias(name) for name in sizes)
        )
    )
