"""Time expressions that give the same answer in every session time zone.

Flight times are instants (Spark ``TIMESTAMP``).  The reports group them by
UTC calendar day, UTC hour and UTC month.  Spark's ``to_date``/``hour`` use
the session time zone, so these helpers work on the instant's microseconds
since the epoch instead: integer arithmetic, fully inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

UTC = dt.timezone.utc


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC of an instant."""
    return F.unix_micros(_c(col))


def _utc_day_number(col: Column | str) -> Column:
    m = epoch_micros(col)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of an instant; NULL stays NULL."""
    return F.date_from_unix_date(_utc_day_number(col))


def utc_hour(col: Column | str) -> Column:
    """Hour of day 0..23 of an instant in UTC."""
    m = epoch_micros(col)
    return (F.pmod(m, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_day_start(col: Column | str) -> Column:
    """The UTC midnight (as an instant) that starts the day holding the instant."""
    m = epoch_micros(col)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_DAY)))


def utc_hour_start(col: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    m = epoch_micros(col)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def next_utc_midnight_micros(col: Column | str) -> Column:
    """Epoch microseconds of the first UTC midnight after the instant's day starts."""
    m = epoch_micros(col)
    return m - F.pmod(m, F.lit(MICROS_PER_DAY)) + F.lit(MICROS_PER_DAY)


def date_start_micros(col: Column | str) -> Column:
    """Epoch microseconds of 00:00 UTC of a DATE column."""
    return F.unix_date(_c(col)).cast("long") * F.lit(MICROS_PER_DAY)


def month_key(date_col: Column | str) -> Column:
    """``yyyyMM`` text of a DATE (month partition key of the mart)."""
    d = _c(date_col)
    return F.concat(F.year(d).cast("string"), F.lpad(F.month(d).cast("string"), 2, "0"))


def day_key(date_col: Column | str) -> Column:
    """``yyyyMMdd`` text of a DATE (day partition key of the mart)."""
    d = _c(date_col)
    return F.concat(month_key(d), F.lpad(F.dayofmonth(d).cast("string"), 2, "0"))


def ntz_as_utc_instant(col: Column | str) -> Column:
    """Read a zone-less timestamp as a UTC wall-clock time and return the instant."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _c(col))
    return F.timestamp_micros(micros)


# ---------------------------------------------------------------- parameters


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        raise TypeError("a day must be a date, not a datetime")
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_instant(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Accept an aware datetime, a date (its 00:00 UTC), or ISO text; naive means UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    raise TypeError(f"not an instant: {value!r}")


def as_wallclock(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A UTC wall-clock time without zone: aware values are converted to UTC first."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    raise TypeError(f"not a timestamp: {value!r}")


def day_interval(day: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """The half-open UTC interval ``[day 00:00, day+1 00:00)``."""
    d = as_date(day)
    start = as_instant(d)
    return start, start + dt.timedelta(days=1)


def check_interval(start: dt.datetime, end: dt.datetime) -> None:
    if not start < end:
        raise ValueError(f"interval start {start.isoformat()} must be before end {end.isoformat()}")


def instant_literal(value: dt.datetime | dt.date | str) -> Column:
    """A typed ``TIMESTAMP`` literal, so comparisons on raw columns reach the scan."""
    return F.lit(as_instant(value))


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A typed ``TIMESTAMP_NTZ`` literal holding a UTC wall-clock time."""
    return F.lit(as_wallclock(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(as_date(value))
