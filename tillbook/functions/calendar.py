"""Calendar expressions shared by the ledger operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (weekday number 0..6).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp (DATE), without any time-zone shift."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def weekday_number(ts: Column | str) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts)


def weekday_name(ts: Column | str) -> Column:
    """English weekday name, Monday first."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_number(ts) + F.lit(1))


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' of the calendar month."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def period_start(ts: Column | str, unit: str) -> Column:
    """First day of the day, ISO week (Monday), month or quarter containing ``ts``."""
    c = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    units = {"D": None, "W": "week", "M": "month", "Q": "quarter"}
    if unit not in units:
        raise ValueError(f"unknown period unit {unit!r}; use one of {sorted(units)}")
    return c if units[unit] is None else F.trunc(c, units[unit])


def whole_day_bounds(col: Column, start: str, end: str) -> Column:
    """start <= col < end + 1 day: a date-only end bound includes the whole end day."""
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return (col >= lo) & (col < hi)
