"""Order proposals and shelf swaps: worked answers on small tables, and the forecast held against what was sold."""

from __future__ import annotations

import pytest

from tests.test_golden import JANUARY, _lines, _table, star
from tillroll import jobs
from tillroll.functions.period import Period
from tillroll.plans import assortment, ordering

MARCH = Period.month(2025, 3)


def test_order_proposals(spark):
    """Two stores with equal items: a year of 12 units each, a third store that has stopped trading, one line too late to count."""
    months = [(2024, m) for m in range(3, 13)] + [(2025, 1), (2025, 2)]
    lines = [("R", f"{y}-{m:02}-05", store, item, 1, 1.0, 0.5) for y, m in months for store in ("S1", "S2") for item in ("A", "B")]
    lines += [("R", "2024-05-01", "S3", "A", 0, 9.0, 1.0), ("R", "2025-03-01", "S1", "C", 50, 9.0, 1.0), ("R", "2025-02-01", "S1", None, 50, 9.0, 1.0)]
    stock = [("2025-02-28", "S1", "A", 1, -1), ("2025-02-15", "S1", "A", None, -2), ("2025-02-28", "S2", "A", None, None), ("2025-02-28", "S2", "B", 0, 3),
             ("2025-01-31", "S1", "B", 9, 9)]
    inventory = _table(spark, "fact_inventory", "sales_date store_id item_code order_quantity stock_quantity", stock)
    rows = {(r.store_id, r.item_code): r for r in ordering.order_proposals(_lines(spark, lines), inventory, MARCH).collect()}
    assert set(rows) == {(s, i) for s in ("S1", "S2") for i in ("A", "B")}
    assert all(r.forecast_units == pytest.approx(1) for r in rows.values())
    held = {key: (r.order_quantity, r.stock_quantity) for key, r in rows.items()}
    assert held == {("S1", "A"): (1, -1), ("S1", "B"): (None, None), ("S2", "A"): (None, None), ("S2", "B"): (0, 3)}
    assert rows["S2", "B"].proposed_order == 0 and rows["S1", "B"].proposed_order in (1, 2)


def test_forecast_beats_repeating_the_last_month(spark, sf001):
    for month in (Period.month(2025, 12), Period.month(2025, 6)):
        row = jobs.order_forecast_error(spark, sf001, month=month).first()
        assert row.pairs > 1000 and row.error_ratio < 0.9


def test_shelf_swaps(spark, star):
    """With one best seller per category, Tea takes the place of the weakest drink where a store lacks it."""
    _, items, sales, stock = star
    parts = assortment.gap_parts(sales, items, stock, JANUARY, n=1)
    rows = ordering.shelf_swaps(parts, sales, items, stock, JANUARY).collect()
    # Tea sold for 100 on 4 store-days: 25 a day. ST3 traded one day and had no Tea and no other drink in stock.
    # ST2 has 5 Tea on order, so it lacks nothing; Tape has no rival on any shelf.
    assert rows == []
    more = stock.unionByName(_table(spark, "fact_inventory", "sales_date store_id item_code order_quantity stock_quantity",
                                    [("2025-01-31", "ST3", "D", 0, 4), ("2025-01-31", "ST3", "B", 0, 1)]))
    parts = assortment.gap_parts(sales, items, more, JANUARY, n=1)
    row, = ordering.shelf_swaps(parts, sales, items, more, JANUARY).collect()
    assert tuple(row) == ("ST3", "Beverage", 1, "A", 25.0, "B", 0.0, 25.0)
