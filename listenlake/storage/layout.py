"""Time-based partitioning of event tables, and filters for partition pruning.

Tables are partitioned by UTC month, and files are clustered by UTC date. A date filter prunes
month partitions and uses Parquet statistics to skip other days' row groups. Monthly partitions
avoid writing one small file per day when a load has scattered late events, and UTC means that
changing a listener's time zone requires no rewrite.
"""

from collections.abc import Collection
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.times import utc_date, utc_month

EVENT_DATE = "event_date"
EVENT_MONTH = "event_month"

# A UTC date as days since the Unix epoch. Unlike a Python date, it covers any source timestamp.
type Day = int


def with_event_date(df: DataFrame, time_column: str) -> DataFrame:
    """Add the UTC date and month columns used for clustering and partitioning."""
    return df.withColumns(
        {EVENT_DATE: utc_date(time_column), EVENT_MONTH: utc_month(time_column)}
    )


def distinct_event_dates(df: DataFrame, time_column: str) -> list[Day]:
    """Return the distinct UTC dates in ``time_column``."""
    return collect_dates(df.select(utc_date(time_column).alias(EVENT_DATE)).distinct())


def collect_dates(dates_df: DataFrame) -> list[Day]:
    """Collect dates to the driver. Expects one row per ``EVENT_DATE``, which bounds the size."""
    return [day for (day,) in dates_df.select(F.unix_date(EVENT_DATE)).collect()]


def expand_dates(dates: Collection[Day], days: int) -> set[Day]:
    """Expand each date by ``days`` in both directions."""
    return {day + offset for day in dates for offset in range(-days, days + 1)}


def filter_by_dates(df: DataFrame, dates: Collection[Day]) -> DataFrame:
    """Filter rows to the given UTC dates."""
    days = np.array(list(dates), dtype="datetime64[D]")
    months = days.astype("datetime64[M]").astype(days.dtype)
    return df.where(
        f"{_date_in_predicate(EVENT_MONTH, months)} AND {_date_in_predicate(EVENT_DATE, days)}"
    )


def filter_by_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter rows to an inclusive UTC date range."""
    return df.where(
        F.col(EVENT_MONTH).between(start_date.replace(day=1), end_date)
        & F.col(EVENT_DATE).between(start_date, end_date)
    )


def _date_in_predicate(column: str, dates: np.ndarray) -> str:
    literals = ", ".join(f"DATE '{day}'" for day in np.unique(dates))
    return f"{column} IN ({literals})" if literals else "false"
