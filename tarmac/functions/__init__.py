"""Column expressions shared by the jobs."""

from tarmac.functions.time import (
    as_date,
    as_instant,
    as_wallclock,
    check_interval,
    date_literal,
    day_interval,
    day_key,
    instant_literal,
    month_key,
    ntz_literal,
    utc_date,
    utc_day_start,
    utc_hour,
    utc_hour_start,
)

__all__ = [
    "as_date",
    "as_instant",
    "as_wallclock",
    "check_interval",
    "date_literal",
    "day_interval",
    "day_key",
    "instant_literal",
    "month_key",
    "ntz_literal",
    "utc_date",
    "utc_day_start",
    "utc_hour",
    "utc_hour_start",
]
