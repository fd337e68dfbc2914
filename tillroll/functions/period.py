"""Inclusive date periods.

A ``Period`` is the run parameter of every report: both ends are included, a
reversed period is refused, and its bounds become literals so the date filter
reaches the Parquet scan as a partition or row-group filter.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _month_end(year: int, month: int) -> dt.date:
    return dt.date(year, month, calendar.monthrange(year, month)[1])


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days."""

    from_date: dt.date
    to_date: dt.date

    def __init__(self, from_date: dt.date | str, to_date: dt.date | str):
        a, b = _as_date(from_date), _as_date(to_date)
        if a > b:
            raise ValueError(f"reversed period: from_date {a} is after to_date {b}")
        object.__setattr__(self, "from_date", a)
        object.__setattr__(self, "to_date", b)

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        return cls(dt.date(year, month, 1), _month_end(year, month))

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(dt.date(year, 1, 1), dt.date(year, 12, 31))

    @property
    def days(self) -> int:
        return (self.to_date - self.from_date).days + 1

    def contains(self, c: Column | str) -> Column:
        """Predicate: the date column lies in the period (null is outside)."""
        c = F.col(c) if isinstance(c, str) else c
        return c.between(F.lit(self.from_date), F.lit(self.to_date))

    def months(self) -> list["Period"]:
        """The calendar months touched, each clipped to the period."""
        out = []
        y, m = self.from_date.year, self.from_date.month
        while dt.date(y, m, 1) <= self.to_date:
            a = max(dt.date(y, m, 1), self.from_date)
            b = min(_month_end(y, m), self.to_date)
            out.append(Period(a, b))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out

    def next_month(self) -> "Period":
        """The calendar month after the one in which the period ends."""
        after = _month_end(self.to_date.year, self.to_date.month) + dt.timedelta(days=1)
        return Period.month(after.year, after.month)

    def shifted_years(self, years: int) -> "Period":
        """The same period ``years`` earlier or later.

        A bound on a month's last day stays on that month's last day, so
        2025-02-28 maps to 2024-02-29 and no leap day is lost.
        """

        def shift(d: dt.date) -> dt.date:
            y = d.year + years
            if d == _month_end(d.year, d.month):
                return _month_end(y, d.month)
            return dt.date(y, d.month, min(d.day, calendar.monthrange(y, d.month)[1]))

        return Period(shift(self.from_date), shift(self.to_date))

    def prior_year(self) -> "Period":
        return self.shifted_years(-1)


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def month_end(c: Column | str) -> Column:
    """Last day of the date's calendar month."""
    c = F.col(c) if isinstance(c, str) else c
    return F.last_day(c)


def clipped_month_bounds(c: Column | str, period: Period) -> tuple[Column, Column]:
    """The month of a date, clipped to the period, as (from_date, to_date)."""
    a = F.greatest(month_start(c), F.lit(period.from_date))
    b = F.least(month_end(c), F.lit(period.to_date))
    return a, b
