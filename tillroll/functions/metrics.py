"""The seven store-day KPIs as ratios of sums.

Inputs are totals: ``sales_amount``, ``sales_quantity``, ``profit``,
``storeday`` and ``tickets``. A ratio of a subtotal is always computed from
the subtotal's own sums, never by averaging finer ratios.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tillroll.functions.money import pct, ratio

# KPI name -> (numerator column, denominator column); gp_pct is a percentage.
KPI_FORMULAS = {
    "bpsd": ("sales_amount", "storeday"),
    "upsd": ("sales_quantity", "storeday"),
    "tcpsd": ("tickets", "storeday"),
    "gppsd": ("profit", "storeday"),
    "ta": ("sales_amount", "tickets"),
    "ut": ("sales_quantity", "tickets"),
    "gp_pct": ("profit", "sales_amount"),
}

ALL_KPIS = ("bpsd", "upsd", "tcpsd", "gppsd", "ta", "ut", "gp_pct")
RECEIPT_KPIS = ("tcpsd", "ta", "ut")
SALES_KPIS = ("bpsd", "upsd", "gppsd", "gp_pct")


def kpi(name: str) -> Column:
    num, den = KPI_FORMULAS[name]
    if name == "gp_pct":
        return pct(num, den)
    return ratio(num, den)


def with_kpis(df: DataFrame, names=ALL_KPIS) -> DataFrame:
    """Append the named KPI columns, computed from the total columns."""
    return df.withColumns({n: kpi(n) for n in names})
