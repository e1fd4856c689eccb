"""Date and time helpers that are independent of the session time zone.

Clinical times are local timestamps (`timestamp_ntz`): a visit at 23:00-04:00 keeps its recorded local date.
Load and file times are instants (`timestamp`), and their dates are computed in UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    overlay,
    rpad,
    to_date,
    trunc,
    unix_micros,
    year,
)

from clinlake.functions.documents import ColumnOrName, first_match

# Matches an ISO 8601 date or datetime, excluding its time zone offset.
_LOCAL_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(\z|T\d\d:\d\d:\d\d(\.\d+)?(?=(Z|[+-]\d\d:\d\d)?\z))"
)


def utc_now() -> datetime:
    """Return the current UTC time, the default for every job that takes a `now` argument."""
    return datetime.now(timezone.utc)


def parse_time(source: ColumnOrName) -> Column:
    """Parse ISO 8601 as `timestamp_ntz`, dropping the offset. Dates become midnight; invalid input becomes null."""
    return first_match(source, _LOCAL_DATETIME_PATTERN).try_cast("timestamp_ntz")


def parse_date(source: ColumnOrName) -> Column:
    """Parse an ISO 8601 string with `parse_time` and return its date."""
    return to_date(parse_time(source))


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + unix_micros(timestamp) * expr(
        "INTERVAL 1 MICROSECOND"
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return to_date(to_utc_timestamp_ntz(timestamp))


def format_timestamp_millis(timestamp_ntz: Column) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss.SSS`. Avoids `date_format`, which shifts times in the session zone's DST gap."""
    return overlay(rpad(timestamp_ntz.cast("string"), 23, "0"), lit("."), 20)


def date_key(date: ColumnOrName) -> Column:
    """Return the date dimension key as a yyyymmdd integer."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(date), "month")


def years_between(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Count the year boundaries crossed: 31 December to 1 January is 1."""
    return year(stop) - year(start)


def days_between(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Count the day boundaries crossed."""
    return datediff(stop, start).cast("bigint")


def hours_between(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Count the hour boundaries crossed: 10:59 to 11:01 is 1."""
    return days_between(start, stop) * 24 + hour(stop) - hour(start)


def minutes_between(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:00 is 1."""
    return hours_between(start, stop) * 60 + minute(stop) - minute(start)


def elapsed_seconds(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Return the seconds elapsed between two timestamps, rounded down."""
    return floor((unix_micros(stop) - unix_micros(start)) / 1_000_000)
