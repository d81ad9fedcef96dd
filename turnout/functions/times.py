"""Time bucketing expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MS = 86_400_000
_LAST_MS_OF_9999 = 253_402_300_799_999


def window_start_ms(timestamp: Column, window_size_ms: int) -> Column:
    """Return the timestamp in epoch milliseconds, floored to a multiple of the window size."""
    epoch_ms = F.unix_millis(timestamp)
    return epoch_ms - F.pmod(epoch_ms, window_size_ms)


def epoch_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to whole days since the Unix epoch."""
    return F.floor(epoch_ms / _DAY_MS)


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1970 to 9999."""
    valid_epoch_ms = F.when(epoch_ms.between(0, _LAST_MS_OF_9999), epoch_ms)
    return F.date_from_unix_date(epoch_day(valid_epoch_ms).cast("int"))


def utc_week(epoch_ms: Column) -> Column:
    """Return the start date (Monday) of the UTC week, or null outside the years 1970 to 9999."""
    return F.trunc(utc_day(epoch_ms), "week")
