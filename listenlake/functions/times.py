"""Timestamp, date and time zone helpers, all independent of the session time zone."""

from datetime import timedelta
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended ISO-8601 timestamp. Capture groups: date through minutes, seconds, fraction, offset.
_ISO_TIME = (
    r"\A(?!0000)(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})"
    r"(?::(\d{2})(?:[.,](\d+))?)?"
    r"(Z|[+-]\d{2}(?::\d{2})?)\z"
)

# Placeholder entries in the tz database.
_EXCLUDED_ZONES = {"Factory", "localtime", "posixrules"}

# Russian weekday names (starting with Monday) and month names (genitive case).
RUSSIAN_WEEKDAYS = (
    "понедельник вторник среда четверг пятница суббота воскресенье".split()
)
RUSSIAN_MONTHS = "января февраля марта апреля мая июня июля августа сентября октября ноября декабря".split()


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_to_units(microseconds: Column, unit: timedelta) -> Column:
    """Floor-divide microseconds by ``unit``. The result is exact, including for negative values."""
    unit_micros = F.lit(to_micros(unit))
    return F.call_function(
        "div", microseconds - F.pmod(microseconds, unit_micros), unit_micros
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units elapsed from ``start`` to ``end``."""
    return floor_to_units(F.unix_micros(end) - F.unix_micros(start), unit)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor_to_units(F.unix_micros(instant), timedelta(days=1))
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def local_time(instant: Column | str, zone: Column) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    local_micros = F.unix_micros(_to_local_time(instant, zone))
    return F.timestamp_add(
        "MICROSECOND", local_micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def local_date(instant: Column | str, zone: Column) -> Column:
    """Return the local date of a timestamp in ``zone``."""
    return utc_date(_to_local_time(instant, zone))


def local_hour(instant: Column | str, zone: Column) -> Column:
    """Return the local hour (0-23) of a timestamp in ``zone``."""
    hours = floor_to_units(
        F.unix_micros(_to_local_time(instant, zone)), timedelta(hours=1)
    )
    return F.pmod(hours, F.lit(24)).cast("smallint")


def _to_local_time(instant: Column | str, zone: Column) -> Column:
    # ROC is the only tz database alias that the JVM does not support.
    return F.from_utc_timestamp(
        instant, F.when(zone == "ROC", "Asia/Taipei").otherwise(zone)
    )


@cache
def zone_names() -> frozenset[str]:
    """Return IANA time zone names. Offsets like ``UTC+7`` are excluded as sign conventions vary."""
    return frozenset(available_timezones() - _EXCLUDED_ZONES)


def is_zone_name(col_name: str) -> Column:
    """Return whether the column value exactly matches an IANA time zone name (false for null)."""
    quoted_names = ", ".join(f"'{name}'" for name in sorted(zone_names()))
    return F.expr(f"coalesce(`{col_name}` IN ({quoted_names}), false)")


def parse_instant(text: Column) -> Column:
    """Parse an extended ISO-8601 timestamp with ``Z`` or an offset, returning null if invalid."""
    # Spark's cast requires seconds before an offset and a dot as the decimal separator.
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    normalized = F.replace(with_seconds, F.lit(","), F.lit("."))
    timestamp = F.coalesce(text.try_cast("timestamp"), normalized.try_cast("timestamp"))
    return F.when(text.rlike(_ISO_TIME), timestamp)


def canonical_time_text(text: Column) -> Column:
    """Normalize valid ISO-8601 to ``YYYY-MM-DDTHH:MM:SS[.ffffff]±HH:MM``, keeping the offset."""
    date_hour_minute, seconds, fraction, offset = (
        F.regexp_extract(text, _ISO_TIME, group) for group in (1, 2, 3, 4)
    )
    padded_fraction = F.concat(F.lit("."), F.rpad(fraction, 6, "0"))
    padded_offset = F.rpad(F.replace(offset, F.lit("Z"), F.lit("+00")), 6, ":00")
    return F.concat(
        date_hour_minute,
        F.lit(":"),
        F.lpad(seconds, 2, "0"),
        F.replace(padded_fraction, F.lit(".000000"), F.lit("")),
        F.replace(padded_offset, F.lit("-00:00"), F.lit("+00:00")),
    )


def format_russian_datetime(local_timestamp: Column) -> Column:
    """Render a wall-clock time like ``вторник, 2 января 2024 г., 09:05``."""
    return F.format_string(
        "%s, %d %s %d г., %02d:%02d",
        F.get(F.lit(RUSSIAN_WEEKDAYS), F.weekday(local_timestamp)),
        F.day(local_timestamp),
        F.element_at(F.lit(RUSSIAN_MONTHS), F.month(local_timestamp)),
        F.year(local_timestamp),
        F.hour(local_timestamp),
        F.minute(local_timestamp),
    )
