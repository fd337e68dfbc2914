"""Runnable jobs over a folder of raw inputs.

Each job takes a ``SparkSession`` and the folder holding the raw Parquet
inputs (``store_detail.parquet``, ``item_detail.parquet``,
``fact_sales.parquet``, ``fact_inventory.parquet``), reads only the tables it
needs in their fixed schemas, and returns a DataFrame. Run parameters are
keyword arguments; their defaults describe the standard monthly run
(January 2025, top ten per category) and the standard yearly run (2025
against 2024). Jobs that write tables write them under ``warehouse``, by
default a folder inside the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.period import Period
from tillroll.operators import dimensions, enrich, inventory, quality, store_days, summaries, velocity
from tillroll.plans import assortment, close, dashboard, growth, kpis as kpi_plans, loads, ordering, receipts, reports
from tillroll.sources.raw import Star, read_raw, sales_in_period as _sales_in_period
from tillroll.sources.schemas import FACT_SALES, MISSING_ITEM_MONTHLY, SALES_TICKETS_BY_DATE_CATEGORY
from tillroll.sources.warehouse import Warehouse, default_warehouse_root
from tillroll.streaming import live, upkeep

MONTH = Period.month(2025, 1)
YEAR = 2025
TOP_N = 10

BASE = ("sales_amount", "sales_quantity", "profit", "storeday")
SALES_KPIS = ("bpsd", "upsd", "gppsd", "gp_pct")


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw input table, conformed to its fixed schema."""
    return read_raw(spark, os.path.join(source_dir, f"{table}.parquet"), table)


def read_inputs(spark: SparkSession, source_dir: str) -> Star:
    return Star(*(read_table(spark, source_dir, t) for t in
                  ("store_detail", "item_detail", "fact_sales", "fact_inventory")))


def _wh(spark: SparkSession, warehouse: str | None, source_dir: str) -> Warehouse:
    """The given warehouse, or the default one of this source folder, so the
    tables built from two sources never mix."""
    if warehouse:
        return Warehouse(warehouse)
    tag = hashlib.sha1(os.path.abspath(source_dir).encode("utf-8")).hexdigest()[:12]
    return Warehouse(f"{default_warehouse_root(spark)}/{tag}")


def _gap_parts(spark, source_dir, period, n, order="best", monthly=False, regional=False):
    star = read_inputs(spark, source_dir)
    return assortment.gap_parts(
        star.fact_sales, star.item_detail, star.fact_inventory, period, n=n, order=order, monthly=monthly,
        store_detail=star.store_detail if regional else None,
    )


# --- the assortment gap family --------------------------------------------------

def item_velocity(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Network BPSD and UPSD of every SKU sold in the period."""
    return velocity.item_velocity(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "item_detail"), period
    )


def item_rank(spark: SparkSession, source_dir: str, *, period: Period = MONTH, order: str = "best") -> DataFrame:
    """SKUs ranked within their category (``best`` first, or ``as_written``)."""
    return velocity.rank_items(item_velocity(spark, source_dir, period=period), order)


def item_rank_best(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """SKUs ranked within category, best sellers first."""
    return item_rank(spark, source_dir, period=period, order="best")


def item_rank_as_written(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """SKUs ranked within category by sales ascending, then units descending,
    so rank 1 is the weakest seller: the order of monthly gap runs that sort
    sales ascending, kept so their results can be reproduced and compared."""
    return item_rank(spark, source_dir, period=period, order="as_written")


def top_items_per_category(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N
) -> DataFrame:
    """Each category's top ``n`` best sellers, ties at the cut included."""
    return velocity.top_items(item_rank_best(spark, source_dir, period=period), n)


def assortment_grid(spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N) -> DataFrame:
    """Every active store paired with every top item of every category."""
    return assortment.assortment_grid(_gap_parts(spark, source_dir, period, n))


def store_item_sales(spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N) -> DataFrame:
    """Each active store's period sales of the top items it sold."""
    return assortment.store_item_sales(_gap_parts(spark, source_dir, period, n))


def assortment_gap(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N,
    warehouse: str | None = None,
) -> DataFrame:
    """The monthly gap run: compute, replace table missing_item_monthly, read back."""
    wh = _wh(spark, warehouse, source_dir)
    gap = _gap_parts(spark, source_dir, period, n).gap
    assortment.save_gap(wh, gap)
    saved = wh.read(spark, MISSING_ITEM_MONTHLY.name)
    return saved.where((F.col("from_date") == F.lit(period.from_date)) & (F.col("to_date") == F.lit(period.to_date)))


def assortment_gap_as_written(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N
) -> DataFrame:
    """The gap with sales ranked ascending (rank 1 the weakest seller), as
    monthly runs that sort that way produce it."""
    return _gap_parts(spark, source_dir, period, n, order="as_written").gap


def assortment_gap_by_month(
    spark: SparkSession, source_dir: str, *, year: int = YEAR, period: Period | None = None, n: int = TOP_N,
    warehouse: str | None = None,
) -> DataFrame:
    """The gap of every month of a year (or of the months of ``period``,
    each clipped to it) in one job; saved months are kept and only the
    months of this run are replaced, so rerunning one month replaces it. The default
    warehouse is not that of ``assortment_gap``, which replaces its whole table."""
    wh = Warehouse(warehouse or f"{_wh(spark, None, source_dir).root}/by_month")
    period = period or Period.year(year)
    gap = _gap_parts(spark, source_dir, period, n, monthly=True).gap
    assortment.save_gap(wh, gap, [month.from_date for month in period.months()])
    return wh.read(spark, MISSING_ITEM_MONTHLY.name).where(period.contains("from_date"))


def assortment_gap_regional(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N
) -> DataFrame:
    """The gap with best sellers ranked within each store's zone."""
    return _gap_parts(spark, source_dir, period, n, regional=True).gap


def revenue_uplift(spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N) -> DataFrame:
    """Projected revenue of restocking each flagged gap item."""
    return assortment.revenue_uplift(_gap_parts(spark, source_dir, period, n))


def store_gap_scorecard(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N
) -> DataFrame:
    """Per active store: best sellers lacked and the uplift of restocking them."""
    return assortment.store_gap_scorecard(_gap_parts(spark, source_dir, period, n)).drop("from_date", "to_date")


def item_gap_reach(spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N) -> DataFrame:
    """Per best seller: stores lacking it and the uplift of restocking them all."""
    return assortment.item_gap_reach(_gap_parts(spark, source_dir, period, n)).drop("from_date", "to_date")


def delisted_gap_items(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N
) -> DataFrame:
    """Flagged gap rows whose SKU was delisted or not yet listed."""
    parts = _gap_parts(spark, source_dir, period, n)
    return assortment.delisted_gap_items(parts, read_table(spark, source_dir, "item_detail"))


def gap_persistence(spark: SparkSession, source_dir: str, *, year: int = YEAR, n: int = TOP_N) -> DataFrame:
    """Per store and best seller: months flagged missing and the longest run."""
    monthly = _gap_parts(spark, source_dir, Period.year(year), n, monthly=True).gap
    return assortment.gap_persistence(monthly)


def gap_followup(
    spark: SparkSession, source_dir: str, *, period: Period = Period("2025-01-01", "2025-11-30"), n: int = TOP_N
) -> DataFrame:
    """What became of every flagged gap item of the period's months in the month after."""
    star = read_inputs(spark, source_dir)
    around = Period(period.from_date, period.next_month().to_date)
    sales = summaries.Summaries.of_lines(_sales_in_period(star.fact_sales, around))
    parts = assortment.gap_parts(sales.items, star.item_detail, star.fact_inventory, period, n=n, monthly=True, daily=sales.daily)
    return assortment.gap_followup(parts, sales, star.fact_inventory.where(around.contains("sales_date")))


def shelf_swaps(spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N) -> DataFrame:
    """Each store's missing best sellers with the weak items that should make room for them."""
    star = read_inputs(spark, source_dir)
    parts = assortment.gap_parts(star.fact_sales, star.item_detail, star.fact_inventory, period, n=n)
    return ordering.shelf_swaps(parts, star.fact_sales, star.item_detail, star.fact_inventory, period)


# --- ordering -------------------------------------------------------------------

def order_proposals(spark: SparkSession, source_dir: str, *, month: Period = Period.month(2025, 12)) -> DataFrame:
    """Forecast units of every SKU in every store for a month, and what to order for it."""
    return ordering.order_proposals(read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "fact_inventory"), month)


def order_forecast_error(spark: SparkSession, source_dir: str, *, month: Period = Period.month(2025, 12)) -> DataFrame:
    """The forecast's error for a month that has passed, beside that of repeating the month before."""
    return ordering.forecast_error(read_table(spark, source_dir, "fact_sales"), month)


# --- store days, inventory, dimensions ------------------------------------------

def store_days_observed(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Each store's trading days (days with a line) in the period."""
    out = store_days.observed_store_days(read_table(spark, source_dir, "fact_sales"), period)
    return out.withColumn("storeday", F.col("storeday").cast("long"))


def store_days_lifespan(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Each listed store's open days in the period from its opening and closing dates."""
    return store_days.lifespan_store_days(read_table(spark, source_dir, "store_detail"), period)


def store_days_compare(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Observed and lifespan days side by side per store."""
    return store_days.store_days_compare(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "store_detail"), period
    )


def active_stores(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Stores with at least one line in the period."""
    return store_days.active_stores(read_table(spark, source_dir, "fact_sales"), period)


def inventory_position(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Per store and SKU: orders summed and the largest stock over the period's snapshots."""
    return inventory.inventory_position(read_table(spark, source_dir, "fact_inventory"), period)


def inventory_snapshot_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot keys sent more than once and whether the repeats disagree."""
    out = inventory.snapshot_conflicts(read_table(spark, source_dir, "fact_inventory"))
    return out.select(
        "sales_date", "store_id", "item_code", F.col("row_count").cast("long"), F.col("versions").cast("long"),
        "conflicting",
    )


def store_detail_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store list reduced to one current row per store."""
    return dimensions.current_stores(read_table(spark, source_dir, "store_detail"))


def item_detail_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue reduced to one current row per SKU."""
    return dimensions.current_items(read_table(spark, source_dir, "item_detail"))


# --- data quality ---------------------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of every required column of the four inputs."""
    return quality.check_not_null(read_inputs(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys of stores, catalogue items and inventory snapshots."""
    return quality.check_unique(read_inputs(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose store or item code is not in its dimension."""
    return quality.check_foreign_keys(read_inputs(spark, source_dir))


def check_sales_in_lifespan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store, lines dated outside its trading dates."""
    return quality.check_sales_in_lifespan(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "store_detail")
    )


# --- KPIs -----------------------------------------------------------------------

def _kpis(spark, source_dir, period, *, stores=False, items=False, **kw) -> DataFrame:
    return kpi_plans.kpis(
        read_table(spark, source_dir, "fact_sales"), period,
        store_detail=read_table(spark, source_dir, "store_detail") if stores else None,
        item_detail=read_table(spark, source_dir, "item_detail") if items else None,
        **kw,
    )


def kpis_network(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """The seven store-day KPIs of the whole network in one row."""
    return _kpis(spark, source_dir, period)


def kpis_network_approx(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """The network KPIs with sketched store-day and receipt counts: one pass, no distinct shuffle."""
    return kpi_plans.kpis_approx(read_table(spark, source_dir, "fact_sales"), period)


def kpis_by_zone(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """All seven KPIs per zone."""
    return _kpis(spark, source_dir, period, stores=True, by=["zone"])


def kpis_by_store(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """All seven KPIs per branch."""
    return _kpis(spark, source_dir, period, by=["store_id"])


def kpis_store_filtered(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, zones=("METRO", "EAST")
) -> DataFrame:
    """KPIs by store profile for the stores of the chosen zones."""
    return _kpis(spark, source_dir, period, stores=True, by=["profile"], store_filter=F.col("zone").isin(list(zones)))


def kpis_item_filtered(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, category: str = "Snack",
    time_ranges=("morning",),
) -> DataFrame:
    """Per-store velocity of a category and time-block slice over all the store's days."""
    return _kpis(
        spark, source_dir, period, items=True, by=["store_id"],
        item_filter=F.col("category") == F.lit(category), time_ranges=list(time_ranges),
    )


def kpis_by_zone_category(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Velocity per zone and category, each divided by all the zone's store-days."""
    return _kpis(spark, source_dir, period, stores=True, items=True, by=["zone", "category"], null_items=True)


def kpis_by_time_range(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Velocity per time block over all the network's store-days."""
    return _kpis(spark, source_dir, period, by=["time_range"])


def kpis_by_month(spark: SparkSession, source_dir: str, *, year: int = YEAR) -> DataFrame:
    """Monthly network trend of the seven KPIs."""
    return _kpis(spark, source_dir, Period.year(year), by=["month"])


def kpis_by_date(spark: SparkSession, source_dir: str, *, year: int = YEAR) -> DataFrame:
    """Daily network trend of the seven KPIs."""
    return _kpis(spark, source_dir, Period.year(year), by=["sales_date"])


def kpis_by_store_lifespan(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Per-store velocity over the days each listed store was open."""
    out = _kpis(spark, source_dir, period, stores=True, by=["store_id"], method="lifespan",
                metrics=list(SALES_KPIS))
    return out.select("store_id", *BASE, *SALES_KPIS)


def item_ticket_kpis(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Receipt KPIs per category from raw lines, exact."""
    out = kpi_plans.item_ticket_kpis(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "item_detail"), period
    )
    return out.select("category", "tickets", "sales_amount", "sales_quantity", "storeday", "tcpsd", "ta", "ut")


def item_ticket_kpis_approx(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Receipt KPIs per category with sketched receipt counts."""
    out = kpi_plans.item_ticket_kpis(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "item_detail"), period,
        approx=True,
    )
    return out.select("category", "tickets", "sales_amount", "sales_quantity", "storeday", "tcpsd", "ta", "ut")


def kpis_by_payment(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Receipts, ticket average and units per receipt by payment method."""
    out = kpi_plans.item_ticket_kpis(read_table(spark, source_dir, "fact_sales"), None, period, by=["payment"])
    return out.select("payment", "tickets", "sales_amount", "sales_quantity", "storeday", "bpsd", "tcpsd", "ta", "ut")


def kpis_request(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, by=("zone", "group_item"),
    metrics=None, store_filter: Column | None = None, item_filter: Column | None = None,
    time_ranges=None, method: str = "observed", stored: summaries.Summaries | None = None,
) -> DataFrame:
    """A dashboard request: any KPI set, filters and grouping (see ``kpis``), from receipt lines or, much
    faster, from ``stored_summaries``."""
    return kpi_plans.kpis(
        read_table(spark, source_dir, "fact_sales") if stored is None else stored.items, period,
        daily=None if stored is None else stored.daily,
        store_detail=read_table(spark, source_dir, "store_detail"),
        item_detail=read_table(spark, source_dir, "item_detail"),
        by=list(by), metrics=metrics, store_filter=store_filter, item_filter=item_filter,
        time_ranges=time_ranges, method=method,
    )


# --- reports --------------------------------------------------------------------

def best_sellers(spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N) -> DataFrame:
    """The network's top ``n`` SKUs with their velocity."""
    return reports.best_sellers(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "item_detail"), period, n
    )


def best_sellers_by_zone(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N
) -> DataFrame:
    """Each zone's top ``n`` SKUs."""
    return reports.best_sellers_by_zone(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "store_detail"),
        read_table(spark, source_dir, "item_detail"), period, n,
    )


def executive_matrix(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Zone x profile KPI matrix with subtotals."""
    return reports.executive_matrix(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "store_detail"), period
    )


def hierarchy_drilldown(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Velocity at every product tier."""
    return reports.hierarchy_drilldown(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "item_detail"), period
    )


def yoy_growth(spark: SparkSession, source_dir: str, *, year: int = YEAR) -> DataFrame:
    """Per store: a year against the year before."""
    return reports.yoy_growth(read_table(spark, source_dir, "fact_sales"), Period.year(year), Period.year(year - 1))


def yoy_growth_by_month(spark: SparkSession, source_dir: str, *, year: int = YEAR) -> DataFrame:
    """Per month: network sales and BPSD against the same month a year before."""
    return reports.yoy_growth_by_month(read_table(spark, source_dir, "fact_sales"), year)


def growth_drivers(spark: SparkSession, source_dir: str, *, year: int = YEAR) -> DataFrame:
    """Per category: growth, share of network growth, growth against the network."""
    return reports.growth_drivers(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "item_detail"),
        Period.year(year), Period.year(year - 1),
    )


def growth_bridge(spark: SparkSession, source_dir: str, *, year: int = YEAR) -> DataFrame:
    """Per store: the change in sales against the year before, split into its causes."""
    current, prior = Period.year(year), Period.year(year - 1)
    lines = _sales_in_period(read_table(spark, source_dir, "fact_sales"), Period(prior.from_date, current.to_date))
    return growth.growth_bridge(summaries.Summaries.of_lines(lines), current, prior)


def growth_by_attribute(spark: SparkSession, source_dir: str, *, year: int = YEAR) -> DataFrame:
    """Growth of every store attribute and product tier against the network's."""
    current, prior = Period.year(year), Period.year(year - 1)
    star = read_inputs(spark, source_dir)
    lines = _sales_in_period(star.fact_sales, Period(prior.from_date, current.to_date))
    return growth.growth_by_attribute(summaries.Summaries.of_lines(lines), star.store_detail, star.item_detail, current, prior)


def stored_summaries(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None, refresh: bool = True
) -> summaries.Summaries:
    """Both stored sales summaries; ``refresh`` builds them anew from all lines first, as does their absence."""
    wh = _wh(spark, warehouse, source_dir)
    names = ("sales_by_date_store", "sales_by_time_range_date_store_item")
    if refresh or not all(wh.exists(spark, name) for name in names):
        loads.build_summaries(wh, read_table(spark, source_dir, "fact_sales"))
    return summaries.Summaries(*(wh.read(spark, name) for name in names))


def dashboard_refresh(
    spark: SparkSession, source_dir: str, *, period: Period = Period("2025-01-01", "2025-03-31"),
    store_filter: Column | None = None, item_filter: Column | None = None, n: int = TOP_N,
    warehouse: str | None = None, refresh: bool = True,
) -> DataFrame:
    """All dashboard panels for one state of the filters, served from the stored summaries.

    By default the first quarter's drinks in the stores of two zones. With ``refresh=False`` the summaries
    are taken as they are stored, so that a changed filter reads no receipt lines.
    """
    stored = stored_summaries(spark, source_dir, warehouse=warehouse, refresh=refresh)
    return dashboard.dashboard(
        stored, read_table(spark, source_dir, "store_detail"), read_table(spark, source_dir, "item_detail"), period, n=n,
        store_filter=F.col("zone").isin("METRO", "NORTHEAST") if store_filter is None else store_filter,
        item_filter=F.col("group_item") == "Drinks" if item_filter is None else item_filter,
    )


SELECTIONS = {
    "breakfast": ("Bakery", "Dairy", "Tea & Coffee"),
    "drinks": ("Water", "Soft Drink", "Tea & Coffee", "Dairy", "Energy"),
    "snacking": ("Snack", "Confectionery", "Soft Drink"),
}


def item_ticket_summary(
    spark: SparkSession, source_dir: str, *, selections=SELECTIONS, periods=(*Period.year(YEAR).months(), Period.year(YEAR)),
    warehouse: str | None = None, refresh: bool = True,
) -> DataFrame:
    """Receipt KPIs of any sets of categories over any periods, answered from stored summaries."""
    wh = _wh(spark, warehouse, source_dir)
    table = SALES_TICKETS_BY_DATE_CATEGORY
    if refresh or not wh.exists(spark, table.name):
        sales = read_table(spark, source_dir, "fact_sales")
        wh.write(summaries.ticket_summary(sales, read_table(spark, source_dir, "item_detail")), table)
        wh.write(summaries.daily_store_summary(sales), "sales_by_date_store")
    return receipts.tickets_of_categories(wh.read(spark, table.name), wh.read(spark, "sales_by_date_store"), selections, periods)


def basket_pairs(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Which SKUs are bought together, and how much more often than by chance."""
    return receipts.basket_pairs(read_table(spark, source_dir, "fact_sales"), period)


def denominator_distortion(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Per SKU: correct BPSD beside the one counting only its selling days."""
    return reports.denominator_distortion(read_table(spark, source_dir, "fact_sales"), period)


def store_rank_in_zone(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Each branch's rank within its zone by BPSD."""
    return reports.store_rank_in_zone(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "store_detail"), period
    )


def store_bpsd_trailing_28d(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Per store and trading day: trailing 28-day BPSD."""
    return reports.store_bpsd_trailing(read_table(spark, source_dir, "fact_sales"), period, 28)


def inventory_cover(spark: SparkSession, source_dir: str, *, period: Period = MONTH) -> DataFrame:
    """Days of stock on hand per active store and SKU at the period's last snapshot."""
    return reports.inventory_cover(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "fact_inventory"), period
    )


# --- lines ----------------------------------------------------------------------

def sales_in_period(spark: SparkSession, source_dir: str, *, period: Period | None = None) -> DataFrame:
    """The receipt lines of one date range; a call without a range is refused."""
    return _sales_in_period(read_table(spark, source_dir, "fact_sales"), period)


def line_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line's recorded profit beside the one recomputed from unit cost."""
    return enrich.line_profit(read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "item_detail"))


def sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line with its store and item attributes."""
    return enrich.enrich_sales(
        read_table(spark, source_dir, "fact_sales"), read_table(spark, source_dir, "store_detail"),
        read_table(spark, source_dir, "item_detail"),
    )


# --- loads ----------------------------------------------------------------------

def _load(spark, source_dir, table, warehouse):
    raw = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
    return loads.load_table(_wh(spark, warehouse, source_dir), raw, table)


def load_store_detail(spark: SparkSession, source_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Write the store dimension table, replacing the previous version."""
    return _load(spark, source_dir, "store_detail", warehouse)


def load_item_detail(spark: SparkSession, source_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Write the item dimension table, replacing the previous version."""
    return _load(spark, source_dir, "item_detail", warehouse)


def load_fact_sales(spark: SparkSession, source_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Write the sales fact partitioned by trading day."""
    return _load(spark, source_dir, "fact_sales", warehouse)


def load_fact_inventory(spark: SparkSession, source_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Write the inventory fact partitioned by snapshot day."""
    return _load(spark, source_dir, "fact_inventory", warehouse)


def build_sales_by_date_store(spark: SparkSession, source_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Rebuild the daily store summary from all lines."""
    wh = _wh(spark, warehouse, source_dir)
    wh.write(summaries.daily_store_summary(read_table(spark, source_dir, "fact_sales")), "sales_by_date_store")
    return wh.read(spark, "sales_by_date_store")


def build_sales_by_time_range_date_store_item(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the item summary from all lines."""
    wh = _wh(spark, warehouse, source_dir)
    table = "sales_by_time_range_date_store_item"
    wh.write(summaries.item_time_summary(read_table(spark, source_dir, "fact_sales")), table)
    return wh.read(spark, table)


def publish_star(spark: SparkSession, source_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Validate and publish the six star tables together, or none."""
    star = read_inputs(spark, source_dir)
    tables = {
        "store_detail": star.store_detail,
        "item_detail": star.item_detail,
        "fact_sales": star.fact_sales,
        "fact_inventory": star.fact_inventory,
    }
    return loads.publish_star(_wh(spark, warehouse, source_dir), tables).report


def month_end_close(
    spark: SparkSession, source_dir: str, *, period: Period = MONTH, n: int = TOP_N, warehouse: str | None = None, resume: bool = False,
) -> DataFrame:
    """Month-end run from raw tables to the restocking list: quarantine, summaries, published star, gap.

    ``resume=True`` goes on with a run of this month that was stopped."""
    wh = Warehouse(warehouse or f"{_wh(spark, None, source_dir).root}/month_end")
    return close.MonthEnd(spark, wh, read_inputs(spark, source_dir), period, n, resume).run()


def quarantine_sales_lines(spark: SparkSession, source_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Write accepted lines to fact_sales and the rest, with reasons, to
    fact_sales_quarantine; returns the quarantined lines."""
    _, quarantined = loads.quarantine_sales_lines(
        _wh(spark, warehouse, source_dir), read_table(spark, source_dir, "fact_sales"),
        read_table(spark, source_dir, "store_detail"), read_table(spark, source_dir, "item_detail"),
    )
    return quarantined.select(*FACT_SALES.columns, "reason")


# --- streams --------------------------------------------------------------------

SALES_FILE = "fact_sales.parquet"


def sales_stream_daily_summary(
    spark: SparkSession, source_dir: str, *, root: str | None = None, max_files_per_trigger: int | None = None,
    file_glob: str = SALES_FILE,
) -> DataFrame:
    """Keep the daily store summary current from the receipt-line files of
    ``source_dir`` read as a stream; returns the summary after all available
    files are consumed. State and tables live under ``root`` (by default a
    folder of the shared folder, one per source)."""
    root = root or upkeep.pipeline_root(spark, "daily_summary", source_dir)
    return upkeep.daily_summary_stream(
        spark, source_dir, root, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )


def sales_stream_item_summary(
    spark: SparkSession, source_dir: str, *, root: str | None = None, max_files_per_trigger: int | None = None,
    file_glob: str = SALES_FILE,
) -> DataFrame:
    """Keep the item summary current from a stream of receipt lines."""
    root = root or upkeep.pipeline_root(spark, "item_summary", source_dir)
    return upkeep.item_summary_stream(
        spark, source_dir, root, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )


def assortment_gap_stream(
    spark: SparkSession, source_dir: str, *, root: str | None = None, n: int = TOP_N,
    max_files_per_trigger: int | None = None, file_glob: str = SALES_FILE, dimensions_dir: str | None = None,
) -> DataFrame:
    """Keep the monthly best-seller gap of every month current from a stream
    of receipt lines; the catalogue and stock snapshots are read as tables
    from ``dimensions_dir`` (by default the same folder)."""
    root = root or upkeep.pipeline_root(spark, "monthly_gap", source_dir)
    dims = dimensions_dir or source_dir
    return upkeep.monthly_gap_stream(
        spark, source_dir, root, read_table(spark, dims, "item_detail"), read_table(spark, dims, "fact_inventory"),
        n=n, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger,
    )


def live_scorecard(
    spark: SparkSession, source_dir: str, *, root: str | None = None, n: int = TOP_N,
    max_files_per_trigger: int | None = None, file_glob: str = SALES_FILE, dimensions_dir: str | None = None,
) -> DataFrame:
    """A monthly scorecard of every store, kept current from one stream that also feeds both summaries and the gap."""
    dims = dimensions_dir or source_dir
    return live.scorecard_stream(
        spark, source_dir, root or upkeep.pipeline_root(spark, "scorecard", source_dir), read_table(spark, dims, "item_detail"),
        read_table(spark, dims, "fact_inventory"), n=n, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger,
    )
