"""Column functions for timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these timestamps through the session time zone and
shift values that fall in a daylight-saving gap. The functions here are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    date_format,
    dayofmonth,
    hour,
    isnotnull,
    length,
    lit,
    month,
    raise_error,
    substring_index,
    timestamp_add,
    to_date,
    when,
    year,
)

from nimbostar.functions import ColumnOrName, as_column
from nimbostar.functions.cells import text_matching

TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(?::[0-9]{2})?"

# Placeholder for a timestamp that is present but invalid; it is outside every calendar's date range.
SENTINEL_TIME = datetime(1900, 1, 1)
MIN_TIMESTAMP_LENGTH = 10

_UNIX_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def parse_time(value: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` with optional seconds, returning null for invalid input."""
    return text_matching(value, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def time_or_sentinel(value: ColumnOrName) -> Column:
    """Parse a timestamp, using the sentinel for strings too short to be a date. Other invalid strings fail the job."""
    parse_error = raise_error(concat(lit("not a time: "), value))
    return when(
        length(value) < MIN_TIMESTAMP_LENGTH, timestamp_ntz_lit(SENTINEL_TIME)
    ).when(isnotnull(value), coalesce(parse_time(value), parse_error))


def epoch_to_timestamp(
    seconds: ColumnOrName, zone: str, default: datetime | None = None
) -> Column:
    """Convert Unix epoch seconds to local time in ``zone``, using ``default`` for nulls."""
    utc_time = timestamp_add("SECOND", seconds, timestamp_ntz_lit(_UNIX_EPOCH))
    local_time = convert_timezone(lit("UTC"), lit(zone), utc_time)
    return (
        local_time
        if default is None
        else coalesce(local_time, timestamp_ntz_lit(default))
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def timestamp_ntz_to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01, without any time zone conversion."""
    return micros_between(timestamp_ntz_lit(_UNIX_EPOCH), timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).cast("bigint")


def format_date_key(day: ColumnOrName | date) -> Column:
    """Format a date as a ``yyyyMMdd`` string."""
    return (
        lit(f"{day:%Y%m%d}") if isinstance(day, date) else date_format(day, "yyyyMMdd")
    )
