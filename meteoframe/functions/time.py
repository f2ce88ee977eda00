"""Date and time-zone expressions that give the same answer in every session zone.

Instants are stored as ``TIMESTAMP`` (UTC). Wall clocks are ``TIMESTAMP_NTZ``.
Casting an instant to a wall clock (or ``convert_timezone``) goes through the
*session* zone, so wall clocks are built from epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoframe.functions.columns import as_column

#: Text forms accepted for a requested date: dashed, slashed and compact.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd")

#: Layout of a sub-daily raw timestamp: local clock plus its UTC offset.
RAW_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_ymd(text) -> Column:
    """Year-month-day text with or without separators; anything else is null."""
    text = as_column(text)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])


def utc_wall_clock(instant) -> Column:
    """The UTC clock reading of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_column(instant)), _epoch_ntz())


def local_wall_clock(instant, zone) -> Column:
    """The clock reading of an instant in ``zone`` (a column or a zone name).

    ``from_utc_timestamp`` shifts the instant's epoch microseconds by the
    zone's offset at that instant without reading the session zone; the shifted
    value is then read as a UTC clock.
    """
    return utc_wall_clock(F.from_utc_timestamp(as_column(instant), as_column(zone, literal=True)))


def local_date(instant, zone) -> Column:
    """Calendar date of an instant on the clock of ``zone``."""
    return F.to_date(local_wall_clock(instant, zone))


def utc_date(instant) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(instant))


def local_midnight(date, zone) -> Column:
    """Instant at which ``date`` begins on the clock of ``zone``."""
    date = as_column(date)
    return F.make_timestamp(F.year(date), F.month(date), F.dayofmonth(date),
                            F.lit(0), F.lit(0), F.lit(0),
                            as_column(zone, literal=True)).cast("timestamp")


def next_local_midnight(date, zone) -> Column:
    """Instant at which the day after ``date`` begins (23 or 25 hours later at DST)."""
    return local_midnight(F.date_add(as_column(date), 1), zone)


def local_day_seconds(date, zone) -> Column:
    """Length in seconds of the local day ``date`` in ``zone``."""
    return (F.unix_seconds(next_local_midnight(date, zone))
            - F.unix_seconds(local_midnight(date, zone)))


def hours_between(later, earlier) -> Column:
    """``later - earlier`` in hours, as a double with microsecond precision."""
    return (F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))) / 3.6e9


def floor_utc_hour(instant) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(as_column(instant))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def parse_raw_timestamp(text) -> Column:
    """A raw reading time such as ``2022-08-20T19:25:00-1000``; bad text is null."""
    return F.try_to_timestamp(F.trim(as_column(text)), F.lit(RAW_TIMESTAMP_FORMAT)).cast("timestamp")
