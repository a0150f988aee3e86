"""Timestamp parsing and epoch conversion as built-in column expressions.

Two readings of an export's time column are offered:

* ``iso`` (the default): exactly ``yyyy-MM-ddTHH:mm:ssZ`` with a real
  calendar date, read as UTC.  Anything else is null.
* ``compat``: the lenient reading of a 12-hour ``hh`` pattern without an
  AM/PM marker, as older exporters used.  Each group may have one or more
  digits, text after ``Z`` is ignored, hour 12 counts as 0, and
  out-of-range fields roll over (Feb 30 becomes Mar 2).

Both results are independent of the session time zone: they are built from
epoch arithmetic rather than zone-dependent parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
COMPAT_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+)T([0-9]+):([0-9]+):([0-9]+)Z"

# Spark's timestamps end within year 294247.
LAST_YEAR = 294246


def _epoch_day() -> Column:
    return F.lit("1970-01-01").cast("date")


def _group(col: Column, pattern: str, i: int) -> Column:
    """A group's number; null beyond 10^12, which no time within Spark's range needs."""
    number = F.regexp_extract(col, pattern, i).try_cast("bigint")
    return F.when(number <= 10**12, number)


def _utc_from_parts(days: Column, seconds: Column) -> Column:
    """Instant at ``days`` since the epoch plus ``seconds``, without any zone; null beyond LAST_YEAR."""
    total = days * F.lit(86400) + seconds
    return F.when(F.abs(total) < LAST_YEAR * 31_556_952 - 62_167_219_200, F.timestamp_seconds(total))


def _first_of_month(year: Column, month: Column) -> Column:
    """First day of a month, null when the year or month is out of range."""
    ok = (year >= 1) & (year <= LAST_YEAR) & (month >= 1) & (month <= 12)
    return F.when(ok, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def parse_iso_utc(col: Column) -> Column:
    """Strict ``yyyy-MM-ddTHH:mm:ssZ`` in UTC; null unless the date and time exist."""
    ok = col.rlike(ISO_PATTERN)
    # The pattern fixes every number's place.
    places = (1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)
    y, mo, d, h, mi, s = (F.substring(col, start, length).try_cast("bigint") for start, length in places)
    first = _first_of_month(y, mo)
    day_ok = (d >= 1) & (d <= F.dayofmonth(F.last_day(first)))
    valid = ok & first.isNotNull() & day_ok & (h <= 23) & (mi <= 59) & (s <= 59)
    days = F.datediff(first, _epoch_day()).cast("bigint") + (d - 1)
    return F.when(valid, _utc_from_parts(days, h * 3600 + mi * 60 + s))


def parse_compat_utc(col: Column) -> Column:
    """Lenient 12-hour reading: hour 12 is 0, fields roll over, text after Z ignored."""
    ok = col.rlike(COMPAT_PATTERN)
    y, mo, d, h, mi, s = (_group(col, COMPAT_PATTERN, i) for i in range(1, 7))
    # Month roll-over first (month 13 is January of the next year, month 0
    # December of the previous one), then the day offset from the first of
    # that month, then the time of day in seconds.
    months = y * 12 + (mo - 1)
    first = _first_of_month(F.floor(months / 12), F.pmod(months, F.lit(12)) + 1)
    days = F.datediff(first, _epoch_day()).cast("bigint") + (d - 1)
    hours = F.when(h == 12, F.lit(0)).otherwise(h)
    seconds = hours * 3600 + mi * 60 + s
    return F.when(ok & first.isNotNull(), _utc_from_parts(days, seconds))


def parse_export_timestamp(col: Column, mode: str = "iso") -> Column:
    """Read an export time field in ``iso`` or ``compat`` mode."""
    if mode == "iso":
        return parse_iso_utc(col)
    if mode == "compat":
        return parse_compat_utc(col)
    raise ValueError(f"unknown timestamp mode {mode!r}; use 'iso' or 'compat'")


def epoch_millis(col: Column, ntz: bool = False) -> Column:
    """Whole milliseconds since 1970-01-01T00:00:00Z, rounded toward negative infinity.

    ``ntz`` marks a ``timestamp_ntz`` column, whose wall-clock value is read
    as UTC.  Neither form depends on the session time zone.
    """
    if ntz:
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        micros = F.timestamp_diff("MICROSECOND", epoch, col)
    else:
        micros = F.unix_micros(col)
    return F.floor(micros / F.lit(1000)).cast("bigint")


def utc_day(col: Column) -> Column:
    """The UTC date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def utc_hour(col: Column) -> Column:
    """The start of the UTC hour that holds an instant, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / F.lit(3600)) * F.lit(3600))
