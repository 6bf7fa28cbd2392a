"""Column expressions shared by the jobs."""

from lakestrata.functions.dates import (
    as_date,
    created_date,
    created_ts,
    iso_bounds_text,
    leading_date10,
    lit_date,
    lit_instant,
    utc_day,
    utc_hour_of_day,
    utc_hour_start,
    utc_midnight,
    week_monday,
    weekday_label,
)

__all__ = [
    "as_date",
    "created_date",
    "created_ts",
    "iso_bounds_text",
    "leading_date10",
    "lit_date",
    "lit_instant",
    "utc_day",
    "utc_hour_of_day",
    "utc_hour_start",
    "utc_midnight",
    "week_monday",
    "weekday_label",
]
