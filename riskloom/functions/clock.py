"""Time arithmetic on `timestamp_ntz` columns interpreted as UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnLike, as_column, evaluate_once

# Durations in microseconds, the unit returned by `to_epoch_micros`.
MICROSECOND = 1
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# ISO-8601 date and time, with or without separators.
_ISO_TIME_PATTERN = (
    r"\A(?<year>\d{4})-?(?<month>\d\d)-?(?<day>\d\d)[Tt ]"
    r"(?<hour>\d\d):?(?<minute>\d\d)(?::?(?<second>[0-5]\d)(?:[.,](?<fraction>\d{1,6})\d*)?)?"
    r"(?:[Zz]|(?<sign>[+-])(?<zoneHour>[01]\d|2[0-3])(?::?(?<zoneMinute>[0-5]\d))?)?\z"
)
# Rewrites a match as eight space-separated numbers. Zero padding makes omitted groups default to 0.
_ISO_TIME_REPLACEMENT = (
    "${year} ${month} ${day} ${hour} ${minute} 0${second}.${fraction}0 "
    "${sign}0${zoneHour} ${sign}0${zoneMinute}"
)


def timestamp_literal(value: datetime) -> Column:
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_micros(time: ColumnLike) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    since_epoch = as_column(time) - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.call_function("div", since_epoch, F.expr("INTERVAL '0.000001' SECOND"))


def to_date(time: ColumnLike) -> Column:
    return as_column(time).cast("date")


def day_start(time: ColumnLike) -> Column:
    return to_date(time).cast("timestamp_ntz")


def hour_start(time: ColumnLike) -> Column:
    return day_start(time) + F.make_dt_interval(hours=F.hour(time))


def month_start(time: ColumnLike) -> Column:
    return F.trunc(to_date(time), "month").cast("timestamp_ntz")


def week_start(time: ColumnLike) -> Column:
    return F.trunc(to_date(time), "week")


def full_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the complete 24-hour periods from `start` to `end`."""
    return F.floor((to_epoch_micros(end) - to_epoch_micros(start)) / DAY).cast("int")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to UTC, assuming UTC if it has no offset. Return null for invalid input."""

    def build_utc_timestamp(fields: Column) -> Column:
        local_time = F.try_make_timestamp_ntz(*[fields[index] for index in range(6)])
        return local_time - F.make_dt_interval(hours=fields[6], mins=fields[7])

    parts = F.split(
        F.regexp_replace(text, _ISO_TIME_PATTERN, _ISO_TIME_REPLACEMENT), " "
    )
    return F.when(
        text.rlike(_ISO_TIME_PATTERN), evaluate_once(parts, build_utc_timestamp)
    )
