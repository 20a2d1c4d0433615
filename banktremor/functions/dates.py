"""Publication timestamp handling in UTC, independent of the session time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from banktremor.functions.strings import trimmed

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMEZONE_PATTERN = r"Z|[+-][0-9]{2}:[0-5][0-9]"
_FULL_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}{_TIME_PATTERN}(?:{_TIMEZONE_PATTERN})\z"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:{_TIMEZONE_PATTERN})?)?\z"

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[Z|+HH:MM]]`` as a timestamp, returning null for other formats or invalid dates.

    The separator may be a space or ``T``. The time defaults to midnight and the offset to UTC.
    """
    stripped = trimmed(text)
    length = F.length(stripped)
    suffix = (
        F.when(length == len("YYYY-MM-DD"), " 00:00:00Z")
        .when(length == len("YYYY-MM-DD HH:MM:SS"), "Z")
        .otherwise("")
    )
    normalized = F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        stripped.rlike(_TIMESTAMP_PATTERN), F.concat(stripped, suffix)
    )
    return normalized.try_cast("timestamp_ltz")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_period(
    date: Column | str, grain: Literal["year", "quarter", "month", "day"]
) -> Column:
    """Convert a date to a sequential period index, so that ranges, lags and differences work at any grain."""
    if grain == "day":
        return F.unix_date(date)
    months_per_period = {"year": 12, "quarter": 3, "month": 1}[grain]
    return F.floor((F.year(date) * 12 + F.month(date) - 1) / months_per_period).cast(
        "int"
    )


def delay_exceeds(
    sent_at: Column | str, received_at: Column | str, hours: int
) -> Column:
    """Return whether ``received_at`` is strictly more than ``hours`` after ``sent_at``."""
    return (
        F.unix_micros(received_at) - F.unix_micros(sent_at) > hours * _MICROS_PER_HOUR
    )
