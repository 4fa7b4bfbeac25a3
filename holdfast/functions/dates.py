"""Calendar periods in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(utc_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(utc_date(timestamp), "month")
