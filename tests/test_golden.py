"""Hand-worked answers over ten receipt lines, and what a merge must keep and drop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.period import Period
from tillroll.operators.velocity import item_velocity, rank_items
from tillroll.plans import assortment, kpis, loads, reports
from tillroll.sources.raw import conform, spec
from tillroll.sources.warehouse import Warehouse

JANUARY = Period.month(2025, 1)
STORES = [
    ("ST1", "Alpha", "BKK", "Office", "2023-01-01", None), ("ST2", "Beach", "South", "Tourist", "2025-01-10", None),
    ("ST3", "Corner", "BKK", "Residential", "2023-01-01", "2025-01-20"), ("ST4", "Depot", "East", "Office", "2023-01-01", "2024-12-31"),
    ("ST5", "Elm", "Isan", "Residential", "2023-01-01", None),
]
ITEMS = [("A", "Tea", "Beverage"), ("B", "Cola", "Beverage"), ("C", "Water", "Beverage"), ("D", "Juice", "Beverage"),
         ("E", "Tape", "Hardware"), ("F", "Cord", "Hardware")]
SALES = [
    ("R1", "2025-01-01", "ST1", "A", 3, 60.0, 24.0), ("R1", "2025-01-01", "ST1", "B", 4, 40.0, 16.0),
    ("R2", "2025-01-01", "ST1", "E", 1, 100.0, 40.0), ("R3", "2025-01-31", "ST1", "A", 2, 40.0, 16.0),
    ("R4", "2025-01-10", "ST2", "C", 4, 40.0, 20.0), ("R4", "2025-01-10", "ST2", "D", 1, 40.0, 10.0),
    ("R5", "2025-01-15", "ST3", "X", 1, 30.0, 6.0), ("R6", "2025-02-01", "ST2", "A", 1, 20.0, 8.0),
    ("R7", "2024-01-05", "ST1", "A", 5, 100.0, 40.0), ("R8", "2024-01-06", "ST4", "F", 1, 200.0, 50.0),
]
STOCK = [
    ("2025-01-31", "ST1", "C", None, None), ("2025-01-31", "ST2", "A", 5, 0), ("2025-01-15", "ST2", "B", 0, 7),
    ("2025-01-31", "ST2", "B", 0, 1), ("2025-01-31", "ST3", "A", 0, 0), ("2025-01-15", "ST3", "C", 2, 0),
    ("2025-01-31", "ST3", "C", 3, 0), ("2024-12-31", "ST3", "E", 0, 9), ("2025-01-31", "ST5", "A", 0, 4),
]


def _table(spark, table, columns, rows):
    """Rows of a raw table; columns that are not named are null."""
    types = {f.name: f.dataType.simpleString() for f in spec(table).schema.fields}
    given = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if types[c] == 'date' else types[c]}" for c in columns.split()))
    return conform(given.withColumns({c: F.lit(None) for c in types if c not in given.columns}), table)


def _lines(spark, rows):
    return _table(spark, "fact_sales", "ticket_id sales_date store_id item_code sales_quantity sales_amount profit", rows)


@pytest.fixture()
def star(spark):
    return (
        _table(spark, "store_detail", "store_id storename zone profile openstoredate closestoredate", STORES),
        _table(spark, "item_detail", "item_code item_name category", ITEMS),
        _lines(spark, SALES),
        _table(spark, "fact_inventory", "sales_date store_id item_code order_quantity stock_quantity", STOCK),
    )


def test_seven_kpis(star):
    row = kpis.kpis(star[2], JANUARY).first()
    assert (row.sales_amount, row.sales_quantity, row.profit, row.tickets, row.storeday) == (350, 16, 132, 5, 4)
    assert (row.bpsd, row.upsd, row.tcpsd, row.gppsd, row.ta, row.ut) == (87.5, 4, 1.25, 33, 70, 3.2)
    assert row.gp_pct == pytest.approx(37.714285714)


def test_store_filter_narrows_the_store_days_and_an_item_filter_does_not(star):
    stores, items, sales, _ = star
    zone = kpis.kpis(sales, JANUARY, store_detail=stores, store_filter=F.col("zone") == "BKK").first()
    assert (zone.sales_amount, zone.storeday, zone.bpsd) == (270, 3, 90)
    item = kpis.kpis(sales, JANUARY, item_detail=items, item_filter=F.col("item_code") == "A").first()
    assert (item.sales_amount, item.storeday, item.bpsd) == (100, 4, 25)


def test_both_rank_orders(star):
    ranks = lambda order: {r.item_code: r["rank"] for r in rank_items(item_velocity(star[2], star[1], JANUARY), order).collect()}
    assert ranks("best") == {"A": 1, "B": 2, "C": 2, "D": 4, "E": 1, "X": 1}
    assert ranks("as_written") == {"B": 1, "C": 1, "D": 3, "A": 4, "E": 1, "X": 1}


def test_gap_names_what_a_store_neither_sold_stocked_nor_ordered(star):
    _, items, sales, stock = star
    gap = assortment.assortment_gap(sales, items, stock, JANUARY, n=2).collect()
    missing = {(r.store_id, r.item_code) for r in gap if r.missing_item == "missing"}
    assert len(gap) == 15
    assert missing == {("ST1", "C"), ("ST1", "X"), ("ST2", "E"), ("ST2", "X"), ("ST3", "A"), ("ST3", "B"), ("ST3", "E")}


def test_equal_sales_per_day_share_a_rank(spark, star):
    sales = _lines(spark, [("T1", "2025-01-01", "ST1", "A", 1, 0.7, 0.0)] + [(f"T{d}", f"2025-01-0{d}", "ST3", "A", 1, 0.7, 0.0) for d in (1, 2, 3)])
    assert [r.rank_in_zone for r in reports.store_rank_in_zone(sales, star[0], JANUARY).collect()] == [1, 1]


def test_merge_keeps_undated_lines_and_drops_days_left_empty(spark, scratch_dir):
    wh = Warehouse(scratch_dir)
    loads.first_load(wh, _lines(spark, [
        ("T1", None, "ST1", "A", 1, 1.0, 0.0), ("T2", "2025-01-01", "ST1", "A", 1, 2.0, 0.0), ("T3", "2025-01-02", "ST1", "A", 1, 3.0, 0.0),
    ]))
    batch = _lines(spark, [("T4", None, "ST1", "A", 1, 9.0, 0.0), ("T5", "2025-01-01", None, "A", 1, 4.0, 0.0)])
    for _ in range(2):  # a repeated merge changes nothing
        summary = loads.merge_restated_days(wh, batch).collect()
        assert [(r.sales_date, r.total_sales_amount) for r in summary] == [(dt.date(2025, 1, 2), 3.0)]
        assert sorted(r.ticket_id for r in wh.read(spark, "fact_sales").collect()) == ["T1", "T3", "T5"]


def test_month_whose_lines_were_withdrawn_leaves_the_saved_gap(spark, star, scratch_dir):
    _, items, sales, stock = star
    wh, months = Warehouse(scratch_dir), Period("2025-01-01", "2025-02-28")
    starts = [month.from_date for month in months.months()]
    assortment.save_gap(wh, assortment.monthly_assortment_gap(sales, items, stock, months), starts)
    assert wh.read(spark, "missing_item_monthly").select("from_date").distinct().count() == 2
    january = sales.where("sales_date < '2025-02-01'")
    assortment.save_gap(wh, assortment.monthly_assortment_gap(january, items, stock, months), starts)
    assert [r.from_date for r in wh.read(spark, "missing_item_monthly").select("from_date").distinct().collect()] == [dt.date(2025, 1, 1)]
