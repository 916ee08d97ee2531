"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EXTRA_KEY = "_extra_key"


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed fact table to a dimension table with few rows per key.

    Spark broadcasts the dimension if it is small enough. Otherwise, adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle and
    no later step relies on the join's partitioning. An aggregation on the join key before or after
    the join would silently disable this optimization. Adding the key's hash as an extra join key
    gives the join its own partitioning, so skew handling always applies.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    fact_types = dict(facts.dtypes)
    dimension_types = dict(dimension.dtypes)
    for key in join_keys:
        if fact_types[key] != dimension_types[key]:
            raise TypeError(
                f"Key {key} is both {fact_types[key]} and {dimension_types[key]}"
            )
    key_hash = F.xxhash64(*join_keys)
    return (
        facts.withColumn(_EXTRA_KEY, key_hash)
        .join(dimension.withColumn(_EXTRA_KEY, key_hash), [_EXTRA_KEY, *join_keys], how)
        .drop(_EXTRA_KEY)
    )


def upsert(
    current: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``current``, replacing rows that match on ``key_cols``."""
    unchanged = current.join(changes.select(*key_cols), list(key_cols), "left_anti")
    return unchanged.unionByName(changes).select(*current.columns)
