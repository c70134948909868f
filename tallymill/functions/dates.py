"""Date and time expressions that are independent of the session time zone and locale.

Event times are ``timestamp_ntz`` values in UTC. Spark's ``timestamp_diff`` and ``date_format``
convert these values using the session time zone, so they are avoided here.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, column, value_at
from tallymill.functions.text import strip

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|{_OFFSET_PATTERN})?)?\z"


def parse_time(text: ColumnOrName) -> Column:
    """Trim and parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``; return null for other input."""
    stripped = strip(text)
    return F.when(stripped.rlike(_DATETIME_PATTERN), stripped.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a string with `parse_time` and cast it to a date."""
    return parse_time(text).cast("date")


def parse_iso_local_time(text: ColumnOrName) -> Column:
    """Parse a trimmed ISO 8601 string as local time, ignoring its offset; null if invalid.

    The time, seconds, fractional seconds and offset are optional, and ``T`` may be a space.
    """
    text = column(text)
    local_time = F.regexp_replace(text, rf"(?:Z|{_OFFSET_PATTERN})\z", "")
    return F.when(text.rlike(_ISO_PATTERN), local_time.try_cast("timestamp_ntz"))


def parse_iso_offset(text: ColumnOrName) -> Column:
    """Return the UTC offset of a trimmed ISO 8601 string as an interval, or zero if absent."""
    offset = F.regexp_extract(column(text), rf"{_OFFSET_PATTERN}\z", 0)
    sign = F.when(offset.startswith("-"), -1).otherwise(1)
    minutes = F.substring(offset, 2, 2).cast("int") * 60 + F.substring(
        offset, 5, 2
    ).cast("int")
    return F.make_dt_interval(mins=F.when(offset != "", sign * minutes).otherwise(0))


def date_parts(value: ColumnOrName) -> dict[str, Column]:
    """Extract the calendar year, month, quarter, ISO week and English weekday name.

    The year is not the ISO week-based year: 2024-12-30 returns week 1 and year 2024.
    """
    day = column(value).cast("date")
    return {
        "year": F.year(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "week": F.weekofyear(day),
        "weekday": value_at(F.weekday(day) + 1, WEEKDAYS),
    }


def in_range(
    day: ColumnOrName, start: date | None = None, end: date | None = None
) -> Column:
    """Check whether a date is between ``start`` and ``end``, inclusive; None means unbounded."""
    day = column(day)
    on_or_after_start = F.lit(True) if start is None else day >= start
    return on_or_after_start if end is None else on_or_after_start & (day <= end)


def calendar_days_since(day: ColumnOrName, as_of: date | Column) -> Column:
    """Count calendar days from ``day`` to ``as_of``; negative if ``day`` is later."""
    return F.datediff(F.lit(as_of), column(day))


def elapsed_days_since(timestamp: ColumnOrName, as_of: date) -> Column:
    """Count 24-hour periods from a date or timestamp to ``as_of``, rounded down."""
    if isinstance(as_of, datetime) and as_of.tzinfo:
        as_of = as_of.astimezone(UTC).replace(tzinfo=None)
    as_of_timestamp = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    elapsed = as_of_timestamp - column(timestamp).cast("timestamp_ntz")
    days = F.extract(F.lit("DAY"), elapsed)
    return days - (elapsed < F.make_dt_interval(days)).cast("int")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since the Unix epoch."""
    return (column(timestamp) - _epoch()).cast("long")


def utc_instant(day: ColumnOrName, hours: int = 0) -> Column:
    """Return the timezone-aware timestamp ``hours`` after 00:00 UTC on ``day``."""
    midnight_seconds = F.unix_date(column(day)).cast("long") * DAY_SECONDS
    return F.timestamp_seconds(midnight_seconds + hours * HOUR_SECONDS)


def utc_time(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(column(instant)), _epoch())


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timezone-aware timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column(instant)) / DAY_SECONDS))


def utc_text(instant: ColumnOrName) -> Column:
    """A zoned timestamp as ``2025-01-31 08:05:00+00:00``, with six more digits if it has any."""
    text = utc_time(instant).cast("string")
    padded = F.when(
        text.contains("."), F.rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    )
    return F.concat(padded.otherwise(text), F.lit("+00:00"))


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
