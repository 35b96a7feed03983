"""Wall-clock time handling.

All bar and quote times are ``TIMESTAMP_NTZ`` wall clocks.  These helpers
never go through the session time zone, so results do not depend on it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import EXCHANGE_UTC_OFFSET_HOURS

# A wall clock, optionally followed by a UTC offset that is dropped.
_WALL_CLOCK = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"
_OFFSET = r"(?:Z|[+-]\d{2}:?\d{2})?"
WALL_CLOCK_WITH_OFFSET_RE = "^" + _WALL_CLOCK + _OFFSET + "$"


def parse_wall_clock(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` with an optional ``Z``, ``+HH:MM`` or ``+HHMM``
    offset, to the wall clock with the offset dropped (never applied).
    Any other text, or an impossible date, gives null."""
    clock = F.regexp_extract(text, WALL_CLOCK_WITH_OFFSET_RE, 1)
    return F.when(text.rlike(WALL_CLOCK_WITH_OFFSET_RE), clock.try_cast("timestamp_ntz"))


def normalize_bar_time(bars, column: str = "time"):
    """Replace a text time column written with an optional UTC offset by its
    wall clock (offset dropped, never applied); unparsable text gives null."""
    return bars.withColumn(column, parse_wall_clock(F.col(column)))


def utc_to_exchange(ts: Column, tz: str | None = None) -> Column:
    """Shift a UTC wall clock to exchange-local time: UTC+7 (no daylight
    saving), or the wall clock of time zone ``tz`` when given."""
    if tz is not None:
        return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    return ts + F.make_dt_interval(F.lit(0), F.lit(EXCHANGE_UTC_OFFSET_HOURS))


def exchange_to_utc(ts: Column) -> Column:
    """Shift an exchange-local wall clock back to UTC (UTC+7, no daylight saving)."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(EXCHANGE_UTC_OFFSET_HOURS))


def floor_to_second(ts: Column) -> Column:
    """Drop the fraction of a second from a wall clock."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def floor_to_hour(ts: Column) -> Column:
    """The start of a wall clock's hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def floor_to_minutes(ts: Column, minutes: int) -> Column:
    """The start of a wall clock's ``minutes``-long slot of the hour."""
    m = F.minute(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), m - m % F.lit(minutes), F.lit(0)
    )


def start_of_day(day: Column) -> Column:
    """00:00 of a date, as a wall clock."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole and fractional seconds from ``earlier`` to ``later`` (both wall clocks)."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)


_EPOCH_WALL_CLOCK = "1970-01-01 00:00:00"


def wall_clock_instant(ts: Column) -> Column:
    """A ``TIMESTAMP`` instant carrying the wall clock's epoch microseconds,
    for event-time operators (watermarks) that need ``TIMESTAMP``.  Windows
    on it align to wall-clock hours whatever the session time zone."""
    epoch = F.lit(_EPOCH_WALL_CLOCK).cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))


def instant_wall_clock(ts: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    epoch = F.lit(_EPOCH_WALL_CLOCK).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
