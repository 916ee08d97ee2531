"""Hash-based set comparison without collecting the elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_digest(col_name: str) -> Column:
    """Aggregate a group of distinct values into an order-independent 128-bit hash."""
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(salt), col_name)) for salt in (0, 1)))
