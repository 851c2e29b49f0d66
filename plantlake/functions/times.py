"""Conversions between source system time formats and UTC epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    transform,
    unix_millis,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
_MAX_TIMESTAMP_MS = 253_402_300_799_999
_OFFSET_DATETIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def truncate_to_bigint(number: Column) -> Column:
    """Cast a numeric string to bigint, truncating toward zero and clamping on overflow."""
    integer_part = regexp_extract(number, r"\A(-?\d+)(\.\d+)?\z", 1).try_cast("bigint")
    double_value = number.try_cast("double")
    limit = when(double_value > 0, 2**63 - 1).when(double_value < 0, -(2**63))
    return coalesce(integer_part, double_value.try_cast("bigint"), limit)


def extract_epoch_digits(text: Column) -> Column:
    """Extract the first run of ten or more digits as a bigint, or null if absent or too large."""
    return regexp_extract(text, r"\d{10,}", 0).try_cast("bigint")


def parse_odata_date(text: Column, digit_range: str = "12,13") -> Column:
    """Parse ``/Date(<digits>)/`` to epoch milliseconds; return null unless it matches exactly."""
    return regexp_extract(text, rf"\A/Date\((\d{{{digit_range}}})\)/\z", 1).try_cast(
        "bigint"
    )


def parse_offset_datetime(text: Column) -> Column:
    """Parse an ISO-8601 datetime with an offset or ``Z`` to epoch milliseconds, otherwise null."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return when(
        text.rlike(_OFFSET_DATETIME_PATTERN),
        unix_millis(with_seconds.try_cast("timestamp")),
    )


def period_index(epoch_ms: Column, period_ms: int) -> Column:
    """Return the index of the fixed-length, epoch-aligned period containing the timestamp."""
    truncated_quotient = call_function("div", epoch_ms, lit(period_ms))
    return truncated_quotient - (epoch_ms % period_ms < 0).cast("bigint")


def format_iso_instant(epoch_ms: Column) -> Column:
    """Format a timestamp like ``2024-03-05T09:30:10Z``, including milliseconds only if non-zero."""
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    datetime_text = timestamp_add("SECOND", period_index(epoch_ms, 1000), epoch).cast(
        "string"
    )
    millis = pmod(epoch_ms, lit(1000))
    fraction = when(millis > 0, format_string(".%03d", millis)).otherwise("")
    return concat(replace(datetime_text, lit(" "), lit("T")), fraction, lit("Z"))


def odata_date_to_iso(text: Column) -> Column:
    """Convert ``/Date(<twelve or more digits>)/`` to an ISO instant. Other input is unchanged."""
    epoch_ms_array = array(parse_odata_date(text, "12,"))
    instant = transform(
        epoch_ms_array, lambda ms: when(ms <= _MAX_TIMESTAMP_MS, format_iso_instant(ms))
    )[0]
    return coalesce(when(text.startswith("/Date("), instant), text)


def utc_day(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd`` in UTC."""
    return date_from_unix_date(period_index(epoch_ms, DAY_MS).try_cast("int")).cast(
        "string"
    )


def utc_month(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM`` in UTC."""
    return substring_index(utc_day(epoch_ms), "-", 2)
