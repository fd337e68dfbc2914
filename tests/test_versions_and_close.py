"""Tables that outlive failed writes, published versions, the month-end run and reports on summaries."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.test_golden import ITEMS, STOCK, STORES, _lines, _table
from tillroll import jobs
from tillroll.functions.period import Period
from tillroll.operators.summaries import Summaries, daily_store_summary, item_time_summary
from tillroll.plans import assortment, dashboard, growth, loads, receipts, reports
from tillroll.plans.close import MonthEnd
from tillroll.sources.raw import Star
from tillroll.sources.warehouse import Warehouse

JANUARY = Period.month(2025, 1)


def star(spark, sales) -> Star:
    items = _table(spark, "item_detail", "item_code item_name category group_item", [(*item, "All") for item in ITEMS])
    return Star(
        _table(spark, "store_detail", "store_id storename zone profile openstoredate closestoredate", STORES), items,
        _lines(spark, sales), _table(spark, "fact_inventory", "sales_date store_id item_code order_quantity stock_quantity", STOCK),
    )


# --- tables and versions --------------------------------------------------------------

def test_failed_write_leaves_the_old_rows(spark, scratch_dir):
    wh = Warehouse(scratch_dir)
    for table in ("plain", "missing_item_monthly"):
        wh.write(spark.range(5), table, partition_by=(), cluster_by=())
        with pytest.raises(Exception, match="broken input"):
            wh.write(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken input"))).alias("id")),
                     table, partition_by=(), cluster_by=())
        assert spark.read.parquet(wh.path(spark, table)).count() == 5


def test_half_written_version_is_not_in_force(spark, scratch_dir):
    wh = Warehouse(scratch_dir)
    wh.write(spark.range(5), "plain")
    with open(os.path.join(scratch_dir, "plain", "_versions", "0000000002.json"), "w") as file:
        file.write('{"data": "da')
    assert wh.version(spark, "plain") == 1 and wh.read(spark, "plain").count() == 5
    wh.write(spark.range(7), "plain")
    assert wh.version(spark, "plain") == 3 and wh.read(spark, "plain").count() == 7


def test_summaries_built_on_publishing_shuffle_the_item_rows_once(spark, scratch_dir, monkeypatch):
    tables = star(spark, [("1", f"2025-01-0{day}", store, "A", 1, 5.0, 1.0) for day in range(1, 5) for store in ("ST1", "ST2") for _ in range(2)])
    frame, plans = type(tables.fact_sales), []
    arrange = frame.sortWithinPartitions

    def arranged(df, *columns):
        found = arrange(df, *columns)
        plans.append((df.columns, found._jdf.queryExecution().executedPlan().toString().count("Exchange ")))
        return found

    monkeypatch.setattr(frame, "sortWithinPartitions", arranged)
    wh = Warehouse(scratch_dir)
    four = {name: getattr(tables, name) for name in ("store_detail", "item_detail", "fact_sales", "fact_inventory")}
    assert loads.publish_star(wh, four).published
    opened = loads.PublishedStar(wh).open(spark)
    for name, summary in (("sales_by_date_store", daily_store_summary), ("sales_by_time_range_date_store_item", item_time_summary)):
        expected = summary(tables.fact_sales).select(*opened[name].columns)
        assert sorted(map(str, opened[name].collect())) == sorted(map(str, expected.collect()))
    assert [count for columns, count in plans if "time_range" in columns and "ticket_id" not in columns] == [1]


def test_only_folders_of_this_process_are_removed(spark, scratch_dir):
    wh = Warehouse(scratch_dir)
    old = wh.write(spark.range(5), "plain")
    wh.write(spark.range(6), "plain")
    wh.drop_superseded(spark, "plain")
    assert not os.path.exists(old) and wh.read(spark, "plain").count() == 6
    from tillroll.sources.files import remove_made

    with pytest.raises(ValueError, match="not written"):
        remove_made(spark, scratch_dir)


def test_readers_keep_their_version_of_the_star(spark, scratch_dir):
    def publish(amount):
        inputs = star(spark, [("T1", "2025-01-01", "ST1", "A", 1, amount, 0.0)])
        sales = inputs.fact_sales
        return loads.publish_star(Warehouse(scratch_dir), {
            **vars(inputs), "sales_by_date_store": daily_store_summary(sales), "sales_by_time_range_date_store_item": item_time_summary(sales),
        })

    published = loads.PublishedStar(Warehouse(scratch_dir))
    with pytest.raises(LookupError):
        published.open(spark)
    first = publish(1.0)
    reader = published.open(spark)
    second, failed = publish(2.0), publish(None)
    assert second.published and not failed.published and published.versions(spark) == [first.version, second.version]
    total = lambda tables: tables["sales_by_date_store"].first().total_sales_amount
    assert set(reader) == set(published.open(spark)) and len(reader) == 6
    assert (total(reader), total(published.open(spark))) == (1.0, 2.0)
    changed = reports.restated_days(reader["sales_by_date_store"], published.open(spark)["sales_by_date_store"]).collect()
    assert [tuple(row) for row in changed] == [(dt.date(2025, 1, 1), "ST1", 1.0, 2.0, 1.0, 1, 1)]
    published.remove(spark, first.version)
    assert published.versions(spark) == [second.version] and total(published.open(spark)) == 2.0
    with pytest.raises(ValueError, match="in force"):
        published.remove(spark, second.version)


def test_a_new_version_shares_the_days_that_did_not_change(spark, scratch_dir):
    lines = [(f"T{day}", f"2025-01-0{day}", "ST1", "A", 1, 1.0, 0.0) for day in range(1, 8)]
    late, published = ("T9", "2025-01-02", "ST2", "A", 1, 5.0, 0.0), loads.PublishedStar(Warehouse(scratch_dir))

    def publish(sales):
        four = {name: table for name, table in vars(star(spark, sales)).items() if name in ("store_detail", "item_detail", "fact_sales", "fact_inventory")}
        return loads.publish_star(Warehouse(scratch_dir), four, share_days=True)

    def is_version(sales, version):
        tables, rows = published.open(spark, version), star(spark, sales).fact_sales
        for name, expected in (("fact_sales", rows), ("sales_by_date_store", daily_store_summary(rows)), ("sales_by_time_range_date_store_item", item_time_summary(rows))):
            assert sorted(map(str, tables[name].collect())) == sorted(map(str, expected.select(*tables[name].columns).collect()))

    files = lambda: {f for f in glob.glob(f"{scratch_dir}/**/fact_sales/**/*.parquet", recursive=True)}
    deliveries = [lines, [*lines, late], [*lines[:5], late, late], [*lines[:5], late, late]]
    versions, before = [publish(deliveries[0]).version], files()
    versions.append(publish(deliveries[1]).version)
    assert {f.split("sales_date=")[1].split("/")[0] for f in files() - before} == {"2025-01-02"}
    assert not publish([*lines, ("T8", "2025-01-03", None, "A", 1, 1.0, 0.0)]).published
    versions += [publish(sales).version for sales in deliveries[2:]]
    for version, sales in zip(versions, deliveries):
        is_version(sales, version)
    for version in versions[:3]:
        published.remove(spark, version)
    is_version(deliveries[3], versions[3])


def test_stream_reads_a_table_written_as_a_folder(spark, sf0001, scratch_dir):
    lines = jobs.read_table(spark, sf0001, "fact_sales")
    lines.repartition(3).write.parquet(os.path.join(scratch_dir, "fact_sales.parquet"))
    result = jobs.sales_stream_daily_summary(spark, scratch_dir, root=os.path.join(scratch_dir, "pipeline"))
    assert_same_rows(result.toPandas(), daily_store_summary(lines).toPandas())


# --- month end --------------------------------------------------------------------------

SALES = [
    ("R1", "2025-01-01", "ST1", "A", 3, 60.0, 24.0), ("R2", "2025-01-02", "ST1", "B", 4, 40.0, 16.0), ("R3", "2025-01-02", "ST3", "C", 1, 30.0, 1.0),
    ("R4", "2025-01-03", "ST2", "X", 1, 99.0, 1.0), ("R5", "2025-01-03", None, "A", 1, 99.0, 1.0), ("R6", "2025-01-04", "ST9", "A", 1, 99.0, 1.0),
]


@pytest.mark.parametrize("stopped", MonthEnd.STEPS)
def test_month_end_goes_on_where_it_stopped(spark, scratch_dir, monkeypatch, stopped):
    wh, inputs = Warehouse(scratch_dir), star(spark, SALES)
    with monkeypatch.context() as patch:
        patch.setattr(MonthEnd, stopped, lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            MonthEnd(spark, wh, inputs, JANUARY).run()
    steps = Counter()
    for step in MonthEnd.STEPS:
        def counted(self, own=getattr(MonthEnd, step), name=step):
            steps[name] += 1
            own(self)
        monkeypatch.setattr(MonthEnd, step, counted)
    found = MonthEnd(spark, wh, inputs, JANUARY, resume=True).run().collect()
    assert list(steps) == list(MonthEnd.STEPS[MonthEnd.STEPS.index(stopped):])
    # ST1 and ST3 traded on 3 store-days. ST1 neither sold nor stocked C; ST3 had no A or B.
    assert sorted((r.store_id, r.zone, r.item_code, r["rank"], r.bpsd, r.storeday, r.uplift) for r in found) == [
        ("ST1", "BKK", "C", 3, 10.0, 2, 20.0), ("ST3", "BKK", "A", 1, 20.0, 1, 20.0), ("ST3", "BKK", "B", 2, 40 / 3, 1, 40 / 3),
    ]
    refused = {r.ticket_id: r.reason for r in wh.read(spark, "fact_sales_quarantine", loads.QUARANTINE.schema).collect()}
    assert refused == {"R4": "unknown_item", "R5": "null_required", "R6": "unknown_store"}


# --- reports on summaries ---------------------------------------------------------------

def test_dashboard_by_hand_and_without_receipt_lines(spark, sf0001, scratch_dir):
    inputs = star(spark, [*SALES[:3], ("R7", "2025-01-09", "ST3", "E", 1, 500.0, 5.0), ("R8", "2025-01-09", "ST2", "A", 1, 7.0, 5.0)])
    rows = dashboard.dashboard(
        Summaries.of_lines(inputs.fact_sales), inputs.store_detail, inputs.item_detail, JANUARY, n=2,
        store_filter=F.col("zone") == "BKK", item_filter=F.col("category") == "Beverage",
    ).collect()
    assert {(r.panel, r.label, r.sublabel): (r.position, r.sales_amount, r.storeday) for r in rows} == {
        ("total", None, None): (None, 130.0, 4), ("matrix", "BKK", "Office"): (None, 100.0, 2), ("matrix", "BKK", "Residential"): (None, 30.0, 2),
        ("hierarchy", "Beverage", None): (None, 130.0, 4), ("best_sellers", "A", "Tea"): (1, 60.0, 4), ("best_sellers", "B", "Cola"): (2, 40.0, 4),
    }
    jobs.stored_summaries(spark, sf0001, warehouse=scratch_dir)
    again = jobs.dashboard_refresh(spark, sf0001, warehouse=scratch_dir, refresh=False)
    assert not any("fact_sales" in file for file in again.inputFiles())


def test_dashboard_without_sales_has_a_total(spark):
    inputs = star(spark, SALES)
    rows = dashboard.dashboard(Summaries.of_lines(inputs.fact_sales.limit(0)), inputs.store_detail, inputs.item_detail, JANUARY).collect()
    assert [(r.panel, r.sales_amount, r.storeday, r.bpsd) for r in rows] == [("total", 0.0, 0, None)]


def test_growth_bridge_by_hand(spark):
    """A store doubles its days and halves its receipts a day; another opens."""
    sales = [("a", "2024-03-01", "S1", "A", 1, 60.0, 0.0), ("b", "2024-03-01", "S1", "A", 1, 40.0, 0.0), ("a", "2025-03-01", "S1", "A", 1, 70.0, 0.0),
             ("b", "2025-03-02", "S1", "A", 1, 80.0, 0.0), ("b", "2025-03-02", "S2", "A", 1, 5.0, 0.0)]
    found = growth.growth_bridge(Summaries.of_lines(_lines(spark, sales)), Period.year(2025), Period.year(2024))
    rows = {r.store_id: tuple(r)[1:] for r in found.collect()}
    assert rows == {"S1": ("comparable", 150.0, 100.0, 50.0, 0.0, 100.0, -100.0, 50.0), "S2": ("new", 5.0, 0.0, 5.0, 5.0, 0.0, 0.0, 0.0)}


def test_growth_adds_up_for_every_attribute(spark, sf001):
    rows, bridge = jobs.growth_by_attribute(spark, sf001).toPandas(), jobs.growth_bridge(spark, sf001).toPandas()
    growth_of_network = bridge.sales_change.sum() / bridge.sales_amount_prior.sum() * 100
    assert rows.groupby("attribute").contribution_pp.sum().tolist() == pytest.approx([growth_of_network] * 6)
    effects = bridge[["network_effect", "days_effect", "traffic_effect", "basket_effect"]].sum(axis=1)
    assert effects.tolist() == pytest.approx(bridge.sales_change.tolist(), abs=1e-6)


def test_every_outcome_of_a_flagged_gap(spark):
    """Four stores lack item A in January. In February one sells it, one stocks it, one closes, one goes on."""
    sales = [("1", "2025-01-05", s, "B", 1, 1.0, 0.0) for s in ("sells", "stocks", "closes", "waits")] + [("1", "2025-01-05", "big", "A", 1, 50.0, 0.0)]
    sales += [("2", "2025-02-05", "sells", "A", 1, 9.0, 0.0)] + [("2", "2025-02-05", s, "B", 1, 1.0, 0.0) for s in ("stocks", "waits")]
    stock = _table(spark, "fact_inventory", "sales_date store_id item_code order_quantity stock_quantity", [("2025-02-28", "stocks", "A", 0, 3), ("2025-02-28", "waits", "A", 0, 0)])
    items, both = _table(spark, "item_detail", "item_code item_name category", ITEMS), Summaries.of_lines(_lines(spark, sales))
    parts = assortment.gap_parts(both.items, items, stock, JANUARY, monthly=True, daily=both.daily)
    rows = assortment.gap_followup(parts, both, stock).where("item_code = 'A'").collect()
    assert {r.store_id: (r.outcome, r.uplift, r.next_storeday, r.next_sales_amount, r.next_stock_quantity) for r in rows} == {
        "sells": ("sold", 10.0, 1, 9.0, None), "stocks": ("restocked", 10.0, 1, None, 3),
        "closes": ("store inactive", 10.0, 0, None, None), "waits": ("still missing", 10.0, 1, None, 0),
    }


def test_pairs_of_small_and_very_large_receipts(spark):
    baskets = {"a": ["A", "B", "B"], "b": ["B", "A", "C"], "c": ["C"], "wholesale": [f"{k:03d}" for k in range(150)], "second": ["000", "149"]}
    lines = [(ticket, "2025-01-05", "S1", item, 1, 1.0, 0.0) for ticket, items in baskets.items() for item in items]
    lines += [("c", "2025-01-05", "S1", "A", -1, -1.0, 0.0), ("c", "2025-01-05", "S1", None, 1, 1.0, 0.0)]
    found = {(r.item_code_a, r.item_code_b): r.receipts_both for r in receipts.basket_pairs(_lines(spark, lines), JANUARY).collect()}
    assert found == Counter(pair for items in baskets.values() for pair in combinations(sorted(set(items)), 2))
    lift = receipts.basket_pairs(_lines(spark, lines), JANUARY).where("item_code_a = 'A' and item_code_b = 'B'").first().lift
    assert lift == pytest.approx(2 * 5 / (2 * 2))


def test_receipts_of_categories_are_close_to_exact(spark, sf001, scratch_dir):
    found = jobs.item_ticket_summary(spark, sf001, warehouse=scratch_dir).toPandas()
    lines = jobs.sales_enriched(spark, sf001).where("year(sales_date) = 2025 and store_id is not null")
    exact = {}
    for name, categories in jobs.SELECTIONS.items():
        own = lines.where(F.col("category").isin(*categories)).groupBy(F.trunc("sales_date", "month").alias("m")).agg(
            F.count_distinct("sales_date", "store_id", "ticket_id").alias("tickets"), F.sum("sales_amount").alias("amount"))
        exact |= {(name, row.m): (row.tickets, row.amount) for row in own.collect()}
    assert len(found) == 39
    months = found[found.to_date.map(str).str[5:7] == found.from_date.map(str).str[5:7]]
    for row in months.itertuples():
        tickets, amount = exact[(row.selection, row.from_date)]
        assert row.tickets == pytest.approx(tickets, rel=0.05) and row.sales_amount == pytest.approx(amount)
    for name in jobs.SELECTIONS:
        year = found[(found.selection == name) & (found.to_date.map(str) == "2025-12-31") & (found.from_date.map(str) == "2025-01-01")].iloc[0]
        assert year.tickets == pytest.approx(sum(t for (own, _), (t, _) in exact.items() if own == name), rel=0.05)


@pytest.mark.parametrize("request_", [
    {"by": ()}, {"by": ("zone", "profile")}, {"by": ("store_id", "month")}, {"by": ("group_item", "zone")},
    {"by": ("time_range",)}, {"by": ("profile",), "item_filter": "Snack", "time_ranges": ["morning"]}, {"by": ("zone",), "method": "lifespan"},
], ids=range(7))
def test_kpis_from_summaries_equal_those_from_lines(spark, sf001, request_):
    if "item_filter" in request_:
        request_ = request_ | {"item_filter": F.col("category") == request_["item_filter"]}
    stored = Summaries.of_lines(jobs.read_table(spark, sf001, "fact_sales"))
    from_summaries = jobs.kpis_request(spark, sf001, stored=stored, **request_)
    assert_same_rows(from_summaries.toPandas(), jobs.kpis_request(spark, sf001, **request_).toPandas())
