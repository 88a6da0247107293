"""Date arithmetic and formatting for timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    datediff,
    explode,
    expr,
    hour,
    month,
    sequence,
    to_date,
    trunc,
    year,
)

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count the day boundaries crossed from ``start`` to ``end``: 23:59 to 00:01 is one day."""
    return datediff(to_date(end), to_date(start))


def hours_between(start: str, end: str) -> Column:
    """Count the hour boundaries crossed from ``start`` to ``end``: 00:59 to 01:01 is one hour."""
    return (
        days_between(start, end).cast("long") * HOURS_PER_DAY + hour(end) - hour(start)
    )


def months_between(start: str, end: str) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``: 31 January to 1 February is one month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, truncated to an integer."""
    return (col(end) - col(start)).cast("long")


def elapsed_hours(start: str, end: str) -> Column:
    """Return the fractional hours elapsed from ``start`` to ``end``."""
    return (col(end) - col(start)).cast("decimal(18,6)").cast(
        "double"
    ) / SECONDS_PER_HOUR


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key whose ascending order is the descending order of ``timestamp``."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - timestamp


def month_start(timestamp: str) -> Column:
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as year and month, such as ``2018-03``."""
    return date_format(to_date(timestamp), "yyyy-MM")


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English weekday name, such as ``Monday``."""
    return date_format(to_date(timestamp), "EEEE")


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or no rows if either is null."""
    return explode(sequence(start, end))
