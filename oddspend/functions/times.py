"""UTC date and time expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as 'YYYY-MM'."""
    return F.substring_index(utc_day(timestamp).cast("string"), "-", 2)


def utc_quarter(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC quarter."""
    return F.trunc(utc_day(timestamp), "quarter")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND)
