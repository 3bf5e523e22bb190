"""Date and timestamp arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    least,
    lit,
    make_date,
    month,
    quarter,
    unix_date,
    weekday,
    when,
    year,
)

# A bare cast would also accept '2024-3-7', '2024-10' and trailing times.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

# Days from 0001-01-01 (a Monday) to the Unix epoch.
_DAYS_BEFORE_EPOCH = 719_162
_EPOCH = datetime(1970, 1, 1)


def is_valid_date(text: Column) -> Column:
    """Check whether the text is a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return text.rlike(_ISO_DATE_PATTERN) & text.try_cast("date").isNotNull()


def real_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null for invalid input."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_number(date: Column | str) -> Column:
    """Return a sequential calendar month index."""
    return year(date) * 12 + month(date) - 1


def first_day_of_month(month_index: Column) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))


def quarter_number(date: Column) -> Column:
    """Return a sequential calendar quarter index."""
    return year(date) * 4 + quarter(date) - 1


def week_number(date: Column) -> Column:
    """Return a sequential week index, with weeks starting on Monday."""
    return floor((unix_date(date) + _DAYS_BEFORE_EPOCH) / 7)


def weekday_number(date: Column) -> Column:
    """Return a sequential weekday index. Weekends share the preceding Friday's index."""
    return week_number(date) * 5 + least(weekday(date), lit(4))


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal to compare with table timestamps. Naive datetimes are treated as UTC."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(utc_timestamp_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return utc_timestamp_literal(_EPOCH) + lit(timedelta(microseconds=1)) * micros
