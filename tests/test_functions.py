"""Tests that column expressions match Python's built-in string and datetime functions."""

import sys
import unicodedata
from datetime import UTC, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listenlake.functions import text, times, variants
from tests.builders import utc_datetime

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, column_fn, values: list) -> list:
    input_df = spark.createDataFrame(pa.table({"value": values}))
    return input_df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def test_casefold_matches_python_for_all_assigned_characters(spark):
    all_chars = map(chr, range(sys.maxunicode + 1))
    assigned_chars = [
        char
        for char in all_chars
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    assert evaluate_expression(spark, text.casefold, assigned_chars) == [
        char.casefold() for char in assigned_chars
    ]


@few_examples
@given(st.lists(st.text("aIiıİΣσςßẞﬁKKǰᏸᎠ́ \t\x1c\x85\xa0　​"), min_size=100))
def test_name_key_matches_python_strip_and_casefold(spark, names):
    assert evaluate_expression(spark, text.name_key, names) == [
        name.strip().casefold() for name in names
    ]


def test_whitespace_constant_matches_python_isspace():
    all_chars = map(chr, range(sys.maxunicode + 1))
    assert text.WHITE_SPACE == "".join(filter(str.isspace, all_chars))


@few_examples
@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 1),
            datetime(2200, 1, 1),
            timezones=st.integers(-720, 840).map(
                lambda offset: timezone(timedelta(minutes=offset))
            ),
        ),
        min_size=50,
    )
)
def test_iso_timestamps_round_trip(spark, instants):
    iso_strings = [instant.isoformat() for instant in instants]
    assert evaluate_expression(spark, times.parse_instant, iso_strings) == instants
    assert (
        evaluate_expression(spark, times.canonical_time_text, iso_strings)
        == iso_strings
    )


def test_normalizes_alternative_iso_timestamp_formats(spark):
    suffixes = ["Z", ":05.000Z", ":05,12+03", ":05.1234567-00:00", "-09:30"]
    iso_strings = [f"2024-01-01T10:00{suffix}" for suffix in suffixes]
    instants = list(map(datetime.fromisoformat, iso_strings))
    assert evaluate_expression(spark, times.parse_instant, iso_strings) == instants
    assert evaluate_expression(spark, times.canonical_time_text, iso_strings) == [
        instant.isoformat() for instant in instants
    ]


def test_parse_instant_returns_null_for_invalid_or_naive_timestamps(spark):
    invalid_timestamps = [
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00Z",
        "20240101T100000Z",
        "2023-02-29T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:00:00+25:00",
        "2024-01-01T10:00:00Z\n",
        "0000-01-01T10:00:00Z",
        "now",
        None,
    ]
    assert set(evaluate_expression(spark, times.parse_instant, invalid_timestamps)) == {
        None
    }


def test_local_time_handles_dst_transitions(spark):
    instants = [
        utc_datetime(start) + timedelta(minutes=20 * step, microseconds=-1)
        for start in ("2024-03-10 05:00", "2023-11-05 04:00", "1969-12-31 23:00")
        for step in range(12)
    ]
    zone = F.lit("America/New_York")
    local_times = [
        instant.astimezone(ZoneInfo("America/New_York")).replace(tzinfo=None)
        for instant in instants
    ]

    def evaluate_in_zone(column_fn) -> list:
        return evaluate_expression(
            spark, lambda instant: column_fn(instant, zone), instants
        )

    assert evaluate_in_zone(times.local_time) == local_times
    assert evaluate_in_zone(times.local_date) == [
        local_time.date() for local_time in local_times
    ]
    assert evaluate_in_zone(times.local_hour) == [
        local_time.hour for local_time in local_times
    ]


def test_local_hour_supports_all_accepted_time_zones(spark):
    instant = F.lit(datetime(2024, 6, 1, tzinfo=UTC))
    hours = evaluate_expression(
        spark, lambda zone: times.local_hour(instant, zone), sorted(times.zone_names())
    )
    assert None not in hours


def test_supports_time_zone_alias_missing_from_jvm(spark):
    instant = F.lit(datetime(2024, 6, 1, tzinfo=UTC))
    assert "ROC" in times.zone_names()
    assert evaluate_expression(
        spark, lambda zone: times.local_hour(instant, zone), ["ROC"]
    ) == [8]


def test_formats_datetime_in_russian(spark):
    local_times = ["2024-01-02 09:05:59", "2023-12-31 23:59:00"]
    assert evaluate_expression(
        spark,
        lambda col: times.format_russian_datetime(col.cast("timestamp_ntz")),
        local_times,
    ) == [
        "вторник, 2 января 2024 г., 09:05",
        "воскресенье, 31 декабря 2023 г., 23:59",
    ]


def test_variant_parse_requires_exactly_one_json_value(spark):
    bodies = [
        ' {"a": 1}\n',
        '{"a": 0, "a": 1}',
        '{"a": 1} {"a": 2}',
        '{"a": 1}<html>',
        "1, 2",
        "",
    ]
    parsed = evaluate_expression(
        spark, lambda body: F.to_json(variants.parse(spark, body)), bodies
    )
    assert parsed == ['{"a":1}', '{"a":1}', None, None, None, None]


def test_variant_integer_accepts_only_json_integers_and_integer_strings(spark):
    bodies = [
        "12",
        '"012"',
        "-32768",
        "32768",
        "12.0",
        '"1.5"',
        '" 12"',
        "true",
        "null",
        "[12]",
    ]
    parsed = evaluate_expression(
        spark,
        lambda body: variants.integer(variants.parse(spark, body), "smallint"),
        bodies,
    )
    assert parsed == [12, 12, -32768] + [None] * 7
