"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Nothing here depends on the session time zone, so every day has 24 hours. That rules out
``date_trunc``, ``timestampdiff`` and ``unix_timestamp``, which convert through the session time
zone and shift timestamps that fall into a daylight-saving gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    hour,
    lit,
    month,
    trim,
    unix_date,
    weekday,
    weekofyear,
    when,
    window,
)

TimeLike = str | date | datetime

EPOCH = datetime(1970, 1, 1)
# Morning and evening rush hours.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
# Saturday and Sunday, with Monday as 0.
WEEKEND_DAYS = (5, 6)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)


def to_datetime(moment: TimeLike) -> datetime:
    """Convert a date, datetime or ISO string to a datetime. Dates map to midnight."""
    return datetime.fromisoformat(str(moment))


def format_date(moment: TimeLike) -> str:
    """Format the date part of ``moment`` as ``YYYY-MM-DD``."""
    return to_datetime(moment).date().isoformat()


def timestamp_ntz_literal(moment: TimeLike) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal."""
    return lit(to_datetime(moment).isoformat()).cast("timestamp_ntz")


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]``, returning null for invalid input.

    A ``T`` separator and surrounding spaces are allowed. The regex rejects values that a plain cast
    would accept, such as date-only strings and time zone offsets.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def start_of_day(day: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return day.cast("timestamp_ntz")


def floor_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour using integer arithmetic. Spark drops rows with a null timestamp."""
    return window(timestamp, "1 hour")["start"]


def epoch_hours(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch."""
    return unix_date(timestamp.cast("date")).cast("bigint") * 24 + hour(timestamp)


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add a whole number of hours to a timestamp."""
    return timestamp + hours * expr("INTERVAL '1' HOUR")


def from_epoch_hours(hours: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp. Inverse of :func:`epoch_hours`."""
    return add_hours(timestamp_ntz_literal(EPOCH), hours)


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, including the fractional part."""
    elapsed = timestamp - timestamp_ntz_literal(EPOCH)
    seconds = elapsed.cast("bigint")
    microseconds = ((elapsed - seconds * expr("INTERVAL '1' SECOND")) * 1_000_000).cast(
        "bigint"
    )
    return seconds + microseconds / 1e6


def is_weekend(timestamp: Column) -> Column:
    """Return 1 on Saturday and Sunday, otherwise 0."""
    return weekday(timestamp).isin(*WEEKEND_DAYS).cast("int")


def is_peak(timestamp: Column) -> Column:
    """Return 1 during peak hours on any day of the week, otherwise 0."""
    return hour(timestamp).isin(*PEAK_HOURS).cast("int")


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Return calendar feature columns keyed by name. Weeks follow ISO 8601 and Monday is day 0."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "day_of_week": weekday(timestamp),
        "month": month(timestamp),
        "weekofyear": weekofyear(timestamp),
        "is_weekend": is_weekend(timestamp),
    }
