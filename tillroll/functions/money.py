"""Exact money arithmetic.

Money arrives as doubles holding two-decimal values. Summing doubles in
different orders gives different last bits, so ties in a ranking and equal
totals across engines would not be stable. Every money sum here is taken over
whole cents in a ``bigint`` (exact, associative and codegen friendly) and
turned back into a double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column | str) -> Column:
    """A two-decimal amount as a whole number of cents (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * 100).cast("long")


def cents_sum(c: Column | str) -> Column:
    """Aggregate: exact sum in cents; null when every value is null."""
    return F.sum(cents(c))


def from_cents(c: Column | str) -> Column:
    """Cents back to a double amount."""
    c = F.col(c) if isinstance(c, str) else c
    return c / F.lit(100.0)


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of a money column as a double; null if all null."""
    return from_cents(cents_sum(c))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null for a zero or null divisor."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100``; null for a zero or null divisor."""
    return ratio(num, den) * F.lit(100.0)


def growth_pct(current: Column | str, prior: Column | str) -> Column:
    """``(current - prior) / prior * 100``; null when prior is 0 or null."""
    current = F.col(current) if isinstance(current, str) else current
    prior = F.col(prior) if isinstance(prior, str) else prior
    return pct(current - prior, prior)
