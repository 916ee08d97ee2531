"""Convert play timestamps to local time, using a fixed or per-listener time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions import times
from listenlake.operators.joins import join_dimension
from listenlake.storage import layout


@dataclass(frozen=True)
class Period:
    """A range of local dates, both ends inclusive."""

    first: date
    last: date

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"The period begins on {self.first}, after its end on {self.last}"
            )


# Defaults for the built-in queries.
DEFAULT_ZONE = "Asia/Novosibirsk"
DEFAULT_PERIOD = Period(date(2024, 1, 8), date(2024, 1, 21))


def valid_zones(listeners: DataFrame) -> DataFrame:
    """Return listeners whose ``timezone_name`` exactly matches an IANA time zone name."""
    valid_listeners = listeners.where(times.is_zone_name("timezone_name"))
    return valid_listeners.select("listener_id", "timezone_name")


def invalid_zones(listeners: DataFrame) -> DataFrame:
    """Return listeners excluded from local-time reports, with the reason in ``problem``."""
    reason = F.when(F.trim("timezone_name") != "", "unknown").otherwise("unset")
    return listeners.where(~times.is_zone_name("timezone_name")).select(
        "listener_id", "timezone_name", reason.alias("problem")
    )


def with_local_time(
    plays: DataFrame, zones: str | DataFrame, period: Period | None = None
) -> DataFrame:
    """Add ``timezone_name``, ``played_at_local``, ``played_date_local`` and ``hour_local``.

    ``zones`` is a single IANA name or the listeners table; listeners without a valid time zone are
    excluded. If ``period`` is given, plays are filtered to its local dates.
    """
    if period:
        plays = _prefilter_utc_range(plays, period)
    if isinstance(zones, DataFrame):
        plays = join_dimension(plays, valid_zones(zones), "listener_id")
    elif zones in times.zone_names():
        plays = plays.withColumn("timezone_name", F.lit(zones))
    else:
        raise ValueError(f"{zones!r} is not an IANA time zone name")
    zone = F.col("timezone_name")
    localized = plays.withColumns(
        {
            "played_at_local": times.local_time("played_at", zone),
            "played_date_local": times.local_date("played_at", zone),
            "hour_local": times.local_hour("played_at", zone),
        }
    )
    if period:
        localized = localized.where(
            F.col("played_date_local").between(period.first, period.last)
        )
    return localized


def _prefilter_utc_range(plays: DataFrame, period: Period) -> DataFrame:
    """Filter plays to the UTC dates that can overlap the period in any time zone.

    Unlike a local date filter, these bounds allow Parquet predicate pushdown and partition pruning.
    """
    one_day = timedelta(days=1)
    start_date = period.first - one_day
    end_date = period.last + one_day
    if layout.EVENT_DATE in plays.columns:
        plays = layout.filter_by_date_range(plays, start_date, end_date)
    start_ts, end_ts = (
        datetime.combine(bound, time.min, UTC)
        for bound in (start_date, end_date + one_day)
    )
    return plays.where((F.col("played_at") >= start_ts) & (F.col("played_at") < end_ts))
