"""Calendar helpers. Boundaries are UTC, the session zone the reports pin."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def utc_date(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("date")


def month_offset(later_month: Column, earlier_month: Column) -> Column:
    """Whole calendar months between two month starts (31 Jan → 1 Feb is 1)."""
    return ((F.year(later_month) - F.year(earlier_month)) * 12
            + F.month(later_month) - F.month(earlier_month)).cast("int")


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The report date: a given date, or today when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(dt.date.fromisoformat(str(as_of)) if not isinstance(as_of, dt.date) else as_of)


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("int")


def seconds_as_days(later: Column, earlier: Column) -> Column:
    """Exact time difference in days of 86,400 seconds, as a double."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros.cast("double") / F.lit(86_400_000_000.0)
