"""Refusals, reconciliations and plan shape of the jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_result
from tillroll import jobs
from tillroll.functions.period import Period
from tillroll.plans import assortment, kpis as kpi_plans
from tillroll.plans.sql import reference_sql
from tillroll.sources.raw import sales_in_period
from tillroll.sources.warehouse import Warehouse

SQL = reference_sql()


# --- refusals -----------------------------------------------------------------------

def test_sales_read_without_range_is_refused(spark, sf0001):
    sales = jobs.read_table(spark, sf0001, "fact_sales")
    with pytest.raises(ValueError, match="date range"):
        sales_in_period(sales, None)
    with pytest.raises(ValueError, match="date range"):
        jobs.sales_in_period(spark, sf0001)


def test_reversed_period_is_refused():
    with pytest.raises(ValueError, match="reversed"):
        Period("2025-01-31", "2025-01-01")


@pytest.mark.parametrize("metric", ["tcpsd", "ta", "ut"])
def test_receipt_metrics_refused_for_item_slices(spark, sf0001, metric):
    sales = jobs.read_table(spark, sf0001, "fact_sales")
    items = jobs.read_table(spark, sf0001, "item_detail")
    with pytest.raises(ValueError, match="receipt metrics"):
        kpi_plans.kpis(sales, jobs.MONTH, item_detail=items, by=["store_id"],
                       item_filter=F.col("category") == "Snack", metrics=["bpsd", metric])
    with pytest.raises(ValueError, match="receipt metrics"):
        kpi_plans.kpis(sales, jobs.MONTH, by=["time_range"], metrics=[metric])


# --- reconciliations ----------------------------------------------------------------

def test_item_filter_never_shrinks_store_days(spark, sf001):
    sliced = {r.store_id: r.storeday for r in jobs.kpis_item_filtered(spark, sf001).collect()}
    observed = {r.store_id: r.storeday for r in jobs.store_days_observed(spark, sf001).collect()}
    assert sliced == observed


def test_categories_share_their_zone_store_days(spark, sf001):
    zone_days = {r.zone: r.storeday for r in jobs.kpis_by_zone(spark, sf001).collect()}
    for r in jobs.kpis_by_zone_category(spark, sf001).collect():
        assert r.storeday == zone_days[r.zone]


def test_kpi_identities_hold(spark, sf001):
    for r in jobs.kpis_by_zone(spark, sf001).collect():
        assert r.ta == pytest.approx(r.bpsd / r.tcpsd)
        assert r.ut == pytest.approx(r.upsd / r.tcpsd)


def test_network_totals_equal_zone_totals(spark, sf001):
    net = jobs.kpis_network(spark, sf001).first()
    zones = jobs.kpis_by_zone(spark, sf001).agg(
        F.sum("sales_amount").alias("s"), F.sum("storeday").alias("d"), F.sum("tickets").alias("t")
    ).first()
    assert net.sales_amount == pytest.approx(zones.s)
    assert net.storeday == zones.d
    assert net.tickets == zones.t


def test_gap_rows_are_active_stores_times_top_items(spark, sf001):
    gap = jobs.assortment_gap_as_written(spark, sf001)
    stores = jobs.active_stores(spark, sf001).count()
    # the as-written ranking has its own top list; count it from the gap itself
    top = gap.select("item_code").distinct().count()
    assert gap.count() == stores * top


def test_monthly_gap_equals_one_gap_per_month(spark, sf0001):
    star = jobs.read_inputs(spark, sf0001)
    period = Period("2025-01-01", "2025-03-31")
    monthly = assortment.monthly_assortment_gap(star.fact_sales, star.item_detail, star.fact_inventory, period)
    singles = None
    for m in period.months():
        one = assortment.assortment_gap(star.fact_sales, star.item_detail, star.fact_inventory, m)
        singles = one if singles is None else singles.unionByName(one)
    assert_same_rows(monthly.toPandas(), singles.toPandas())


def test_growth_contributions_add_up_to_network_growth(spark, sf001):
    rows = jobs.growth_drivers(spark, sf001).collect()
    cur = sum(r.sales_amount for r in rows)
    prior = sum(r.sales_amount_prior for r in rows)
    network_growth = (cur - prior) / prior * 100
    assert sum(r.contribution_pp for r in rows) == pytest.approx(network_growth)


def test_summaries_add_up_to_the_fact(spark, sf001, scratch_dir):
    daily = jobs.build_sales_by_date_store(spark, sf001, warehouse=scratch_dir)
    items = jobs.build_sales_by_time_range_date_store_item(spark, sf001, warehouse=scratch_dir)
    sales = jobs.read_table(spark, sf001, "fact_sales")
    fact_total = sales.where("sales_date IS NOT NULL AND store_id IS NOT NULL").agg(F.sum("sales_amount")).first()[0]
    assert daily.agg(F.sum("total_sales_amount")).first()[0] == pytest.approx(fact_total)
    item_total = sales.where("sales_date IS NOT NULL AND store_id IS NOT NULL AND item_code IS NOT NULL").agg(
        F.sum("sales_amount")).first()[0]
    assert items.agg(F.sum("sales_amount")).first()[0] == pytest.approx(item_total)


def test_a_large_day_becomes_several_files_and_a_small_one_a_single_file(spark, scratch_dir):
    day = F.when(F.col("id") < 300_000, F.lit("2025-01-01")).otherwise(F.lit("2025-01-02")).cast("date")
    lines = spark.range(0, 300_100, 1, 16).select(
        day.alias("sales_date"), F.sha2(F.col("id").cast("string"), 256).alias("ticket_id"), F.lit("S1").alias("store_id")
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        path = Warehouse(scratch_dir).write(lines, "lines", partition_by=("sales_date",), cluster_by=("store_id",))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {day: len(glob.glob(f"{path}/sales_date={day}/*.parquet")) for day in ("2025-01-01", "2025-01-02")}
    assert files["2025-01-01"] > 2 and files["2025-01-02"] == 1
    assert spark.read.parquet(path).count() == 300_100


# --- the odd tables: nulls, repeated rows and repeated keys -------------------------

ODD_KEYS = [
    "assortment_gap", "item_rank_best", "item_rank_as_written", "kpis_by_zone", "kpis_by_zone_category",
    "kpis_item_filtered", "kpis_store_filtered", "executive_matrix", "hierarchy_drilldown", "check_not_null",
    "check_unique", "check_foreign_keys", "inventory_snapshot_conflicts", "store_days_compare",
    "check_sales_in_lifespan", "best_sellers_by_zone", "sales_enriched", "line_profit", "quarantine_sales_lines",
    "yoy_growth", "growth_drivers", "item_ticket_kpis", "kpis_by_payment", "store_bpsd_trailing_28d", "inventory_cover",
    "growth_bridge", "growth_by_attribute", "basket_pairs", "dashboard_refresh", "month_end_close", "gap_followup",
]


# --- plan shape ---------------------------------------------------------------------

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.sales_in_period(spark, sf001, period=jobs.MONTH))
    assert "PushedFilters: [IsNotNull(sales_date), GreaterThanOrEqual(sales_date,2025-01-01)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.store_days_observed(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "sales_amount" not in schema and "ticket_id" not in schema


@pytest.mark.parametrize("name", ["assortment_gap_as_written", "kpis_by_zone", "executive_matrix",
                                  "item_ticket_kpis", "store_bpsd_trailing_28d"])
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_items_use_a_group_limit(spark, sf001):
    plan = _plan(jobs.top_items_per_category(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_trailing_window_reads_back_27_days(spark, sf001):
    rows = jobs.store_bpsd_trailing_28d(spark, sf001).where(F.col("sales_date") == dt.date(2025, 1, 1)).collect()
    assert rows and max(r.window_days for r in rows) > 20  # December's days count on the first of January


# --- approximate counts and clean dimensions ----------------------------------------


def test_item_tickets_approx_within_five_percent(spark, sf001):
    approx = {r.category: r for r in jobs.item_ticket_kpis_approx(spark, sf001).collect()}
    exact = duckdb_result(sf001, SQL["item_ticket_kpis"])
    assert len(approx) == len(exact)
    for row in exact.itertuples(index=False):
        key = None if row.category is None or row.category != row.category else row.category
        a = approx[key]
        assert a.tickets == pytest.approx(row.tickets, rel=0.05)
        assert a.sales_amount == pytest.approx(row.sales_amount)
        assert a.storeday == row.storeday


@pytest.mark.parametrize("name,key,table", [
    ("store_detail_current", "store_id", "store_detail"),
    ("item_detail_current", "item_code", "item_detail"),
])
def test_current_dimensions_have_one_row_per_key(spark, name, key, table):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    current = getattr(jobs, name)(spark, odd)
    raw = jobs.read_table(spark, odd, table)
    assert current.count() == current.select(key).distinct().count() == raw.select(key).distinct().count()
    assert current.agg(F.sum("rows_sent")).first()[0] == raw.count()
