"""Event time and date helpers. Date parts are always in UTC, and invalid input returns null instead of raising."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

_MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_DATETIME_PATTERN = rf"\A{_ISO_DATE_PATTERN}[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"


def utc(
    year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    """Create a timezone-aware UTC datetime, so job parameters do not depend on the host time zone."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def epoch_seconds(text: Column) -> Column:
    """Parse optionally signed epoch seconds, limited to ten digits to reject epoch milliseconds."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]{1,10} *\z"), text.try_cast("bigint"))


def floor_to(seconds: Column, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``, including times before 1970."""
    return seconds - F.pmod(seconds, F.lit(step))


def hour_start(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(floor_to(seconds, SECONDS_PER_HOUR))


def utc_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour(seconds: Column) -> Column:
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast(
        "int"
    )


def week_start(seconds: Column) -> Column:
    """Return the Monday of the UTC week. The three-day offset is needed because the Unix epoch is a Thursday."""
    return utc_date(
        floor_to(seconds + 3 * SECONDS_PER_DAY, SECONDS_PER_WEEK) - 3 * SECONDS_PER_DAY
    )


def utc_text(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")


def day_hour_partitions(seconds: Column) -> dict[str, Column]:
    """Return the trade partition columns, day of month and hour, as unpadded strings."""
    return {
        "day": F.dayofmonth(utc_date(seconds)).cast("string"),
        "hour": utc_hour(seconds).cast("string"),
    }


def year_month_partitions(date: Column) -> dict[str, Column]:
    """Return the order line partition columns, year and month, as unpadded strings."""
    return {"year": F.year(date).cast("string"), "month": F.month(date).cast("string")}


def leading_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` prefix as a date, ignoring any suffix such as a time."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}"), F.substring(text, 1, 10).try_cast("date")
    )


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with microsecond precision. The time zone defaults to UTC."""
    with_seconds = F.regexp_replace(
        F.translate(text, ",", "."), r"\A(.{16})(?!:)", "$1:00"
    )
    with_zone = F.regexp_replace(with_seconds, r"\A(.{19}[.0-9]*)\z", "$1Z")
    is_canonical = text.rlike(rf"\A{_ISO_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?Z\z")
    return (
        F.when(is_canonical, text)
        .when(text.rlike(_ISO_DATETIME_PATTERN), with_zone)
        .try_cast("timestamp")
    )


def canonical_day(text: Column) -> Column:
    """Normalize a valid ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``dd-MMM-yyyy`` date to ``yyyy-MM-dd``.

    Any other value is returned unchanged.
    """
    date_str = F.trim(text)
    month = F.find_in_set(
        F.lower(F.substring(date_str, 4, 3)), F.lit(",".join(_MONTH_NAMES))
    ).cast("string")
    from_named_month = F.concat_ws(
        "-",
        F.substring(date_str, 8, 4),
        F.lpad(month, 2, "0"),
        F.substring(date_str, 1, 2),
    )
    normalized = F.when(
        date_str.rlike(r"\A\d{4}([-/])\d\d\1\d\d\z"), F.translate(date_str, "/", "-")
    ).when(date_str.rlike(r"\A\d\d-[A-Za-z]{3}-\d{4}\z"), from_named_month)
    return F.coalesce(leading_date(normalized).cast("string"), text)


def canonical_hour(text: Column) -> Column:
    """Zero-pad an hour from 0 to 23 to two digits. Any other value is returned unchanged."""
    return F.when(
        text.rlike(r"\A *(?:[01]?[0-9]|2[0-3]) *\z"), F.lpad(F.trim(text), 2, "0")
    ).otherwise(text)
