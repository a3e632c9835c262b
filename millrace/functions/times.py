"""Date and timestamp conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    timestamp_millis,
    unix_seconds,
    when,
    year,
)

from millrace.functions.columns import ColumnOrName, as_column

MAX_EPOCH_MILLIS = 253_402_300_799_999


def utc_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp formatted exactly like `2023-05-01 13:45:00`; return null if malformed or invalid."""
    text = as_column(text)
    is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp_ltz"))


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert Unix epoch milliseconds to a timestamp; return null outside the years 1970 to 9999."""
    millis = as_column(millis)
    return timestamp_millis(when(millis.between(0, MAX_EPOCH_MILLIS), millis))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def year_month(date: ColumnOrName) -> Column:
    """Return a sortable month key: `year * 1000 + month`."""
    return year(date) * 1000 + month(date)
