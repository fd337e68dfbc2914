"""Assortment gap: best sellers that an active store neither sold, stocked
nor ordered in a period.

One core serves every variant. A *scope* is the set of keys a run is
computed within: the period bounds (``from_date``, ``to_date``), which per
line are either the run's period or the line's calendar month, and, for the
regional variant, the store's zone. Within each scope the core computes:

1. store-days per active store (distinct days with a line) and their sum,
   the network store-days S;
2. exact sales and units per (store, item), then per item; BPSD = sales / S;
3. ranks within (scope, category) and the top ``n`` items, ties included;
4. the grid of active stores x top items, a broadcast-hash join of the
   distributed store list against the small top list;
5. the store's own sales of each top item, and orders summed and stock
   maximised over the period's snapshots of the top items;
6. the flag: null if sales, orders or stock is above 0, else 'missing'.

Every aggregate is partial-then-final on keys bounded by a store and a
month, so a hot store or SKU never lands in one task; raw lines are shuffled
twice (store-days and store-item sums) and never joined before aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.joins import join_null_safe
from tillroll.functions.money import cents, from_cents, money_sum, ratio
from tillroll.functions.period import Period, clipped_month_bounds
from tillroll.operators.dimensions import item_attributes, store_attributes
from tillroll.operators.summaries import Summaries
from tillroll.operators.velocity import item_totals, rank_items, top_items
from tillroll.sources.raw import trading_lines
from tillroll.sources.schemas import MISSING_ITEM_MONTHLY
from tillroll.sources.warehouse import Warehouse, shared_folder

GAP_COLUMNS = MISSING_ITEM_MONTHLY.columns
BOUNDS = ["from_date", "to_date"]


@dataclass(frozen=True)
class GapParts:
    """The intermediate results of one gap run, for the derived reports."""

    gap: DataFrame          # the gap rows (scope, store, item, measures, flag)
    grid: DataFrame         # scope, store_id, item_code, category, rank, bpsd
    store_days: DataFrame   # scope, store_id, storeday: the active stores
    top: DataFrame          # scope, item_code, category, rank, bpsd, ...
    store_items: DataFrame  # scope, store_id, item_code, sales_amount of top items
    scope: tuple[str, ...]


def _bounds(date_col: str, period: Period, monthly: bool) -> dict[str, Column]:
    if monthly:
        a, b = clipped_month_bounds(date_col, period)
    else:
        a, b = F.lit(period.from_date), F.lit(period.to_date)
    return {"from_date": a, "to_date": b}


def missing_flag(sales: Column, orders: Column, stock: Column) -> Column:
    """Null when any of the three is above 0, otherwise 'missing'.

    A null comparison is not true, so a row with all three null, or with
    only returns, is flagged.
    """
    return F.when((sales > 0) | (orders > 0) | (stock > 0), F.lit(None).cast("string")).otherwise(
        F.lit("missing")
    )


def gap_parts(
    fact_sales: DataFrame,
    item_detail: DataFrame,
    fact_inventory: DataFrame,
    period: Period,
    *,
    n: int = 10,
    order: str = "best",
    monthly: bool = False,
    store_detail: DataFrame | None = None,
    daily: DataFrame | None = None,
) -> GapParts:
    """Run the gap core; ``store_detail`` given means ranks are per zone.

    With ``daily``, the daily store summary, store-days come from it, and ``fact_sales`` may be the item
    summary: the run then reads no receipt lines.
    """
    regional = store_detail is not None
    lines = trading_lines(fact_sales, period).withColumns(_bounds("sales_date", period, monthly))
    scope = list(BOUNDS)
    # The store list grows with the data, so a store's zone is attached only
    # to aggregates (one row per store, or per store and item), never to raw
    # lines: a hot store then brings at most one row per SKU to the join.
    zones = store_attributes(store_detail, "zone") if regional else None
    if regional:
        scope.append("zone")

    # 1. active stores with their days, and the network store-days per scope
    days = lines if daily is None else trading_lines(daily, period).withColumns(_bounds("sales_date", period, monthly))
    store_days = days.groupBy(*BOUNDS, "store_id").agg(F.count_distinct("sales_date").cast("long").alias("storeday"))
    if regional:
        store_days = store_days.join(zones, "store_id", "left")
    network = store_days.groupBy(*scope).agg(F.sum("storeday").alias("network_storeday"))

    # 2. exact item sums per scope (partial aggregation first, so a hot SKU
    #    is combined map-side), with the item's category
    if regional:
        store_item = item_totals(lines, [*BOUNDS, "store_id"]).join(zones, "store_id", "left")
        per_item = store_item.groupBy(*scope, "item_code").agg(
            F.sum("sales_cents").alias("sales_cents"), F.sum("sales_quantity").alias("sales_quantity")
        )
    else:
        per_item = item_totals(lines, scope)
    items = (
        per_item
        .join(item_attributes(item_detail, "category"), "item_code", "left")
        .withColumn("sales_amount", from_cents("sales_cents"))
    )
    items = join_null_safe(items, F.broadcast(network), scope).withColumns({
        "bpsd": ratio("sales_amount", "network_storeday"),
        "upsd": ratio("sales_quantity", "network_storeday"),
    })

    # 3. ranks and the top list. It holds at most scopes x catalogue rows
    #    (categories x n plus ties in practice) and is used three times, so
    #    it is computed once and its lineage cut in the shared folder.
    shared_folder(fact_sales.sparkSession)
    ranked = top_items(rank_items(items, order, scope), n).select(
        *scope, "item_code", "category", "rank", "sales_amount", "sales_quantity", "bpsd", "upsd"
    ).persist()
    top = ranked.checkpoint(eager=True)
    ranked.unpersist()
    top_keys = F.broadcast(top.select(*scope, "item_code", "category", "rank", "bpsd"))

    # 4. grid: every active store of a scope with every top item of the scope
    grid = join_null_safe(store_days.select(*scope, "store_id"), top_keys, scope)

    # 5. the store's sales of top items: lines are cut to the top items
    #    before they are aggregated, so only those lines are shuffled
    top_list = F.broadcast(top.select(*scope, "item_code"))
    if regional:
        store_top = join_null_safe(store_item, top_list, [*scope, "item_code"], "left_semi")
    else:
        top_lines = join_null_safe(
            lines.where(F.col("item_code").isNotNull()), top_list, [*scope, "item_code"], "left_semi"
        )
        store_top = top_lines.groupBy(*scope, "store_id", "item_code").agg(
            F.sum(cents("sales_amount")).alias("sales_cents")
        )
    store_sales = store_top.select(
        *BOUNDS, "store_id", "item_code", from_cents("sales_cents").alias("sales_amount")
    )
    inv_bounds = _bounds("sales_date", period, monthly)
    inventory = (
        fact_inventory.where(period.contains("sales_date"))
        .withColumns(inv_bounds)
        .join(F.broadcast(top.select(*BOUNDS, "item_code").distinct()), [*BOUNDS, "item_code"], "left_semi")
        .groupBy(*BOUNDS, "store_id", "item_code")
        .agg(F.sum("order_quantity").alias("order_quantity"), F.max("stock_quantity").alias("stock_quantity"))
    )

    keys = [*BOUNDS, "store_id", "item_code"]
    gap = (
        grid.join(store_sales, keys, "left")
        .join(inventory, keys, "left")
        .withColumn(
            "missing_item",
            missing_flag(F.col("sales_amount"), F.col("order_quantity"), F.col("stock_quantity")),
        )
        .select(*(["zone"] if regional else []), *GAP_COLUMNS)
    )
    return GapParts(gap, grid, store_days, top, store_sales, tuple(scope))


def assortment_gap(
    fact_sales: DataFrame,
    item_detail: DataFrame,
    fact_inventory: DataFrame,
    period: Period,
    *,
    n: int = 10,
    order: str = "best",
) -> DataFrame:
    """The network gap of one period, ordered by from_date, to_date, store_id."""
    gp = gap_parts(fact_sales, item_detail, fact_inventory, period, n=n, order=order)
    return gp.gap.orderBy(*BOUNDS, "store_id")


def monthly_assortment_gap(
    fact_sales: DataFrame,
    item_detail: DataFrame,
    fact_inventory: DataFrame,
    period: Period,
    *,
    n: int = 10,
    order: str = "best",
) -> DataFrame:
    """The gap of every calendar month of the period (clipped), in one job.

    Equal to the union of one ``assortment_gap`` per month.
    """
    gp = gap_parts(fact_sales, item_detail, fact_inventory, period, n=n, order=order, monthly=True)
    return gp.gap.orderBy(*BOUNDS, "store_id")


def regional_assortment_gap(
    fact_sales: DataFrame,
    item_detail: DataFrame,
    fact_inventory: DataFrame,
    store_detail: DataFrame,
    period: Period,
    *,
    n: int = 10,
    order: str = "best",
) -> DataFrame:
    """The gap with best sellers ranked within each store's zone."""
    gp = gap_parts(fact_sales, item_detail, fact_inventory, period, n=n, order=order, store_detail=store_detail)
    return gp.gap.orderBy(*BOUNDS, "store_id")


def save_gap(warehouse: Warehouse, gap: DataFrame, from_dates: list | None = None) -> None:
    """Save the gap as table missing_item_monthly, rows ordered by from_date, to_date, store_id.

    With ``from_dates``, only the periods that start on these days are replaced, and one
    without rows is emptied; otherwise the whole table is replaced.
    """
    gap = gap.select(*GAP_COLUMNS)
    if from_dates is None:
        warehouse.write(gap, MISSING_ITEM_MONTHLY)
    else:
        warehouse.replace(gap, MISSING_ITEM_MONTHLY, from_dates)


def assortment_grid(parts: GapParts) -> DataFrame:
    """Active stores x top items, including items a store never sold."""
    return parts.grid.select("store_id", "item_code", "category", "rank")


def store_item_sales(parts: GapParts) -> DataFrame:
    """Each active store's period sales of the top items it sold."""
    return parts.store_items.select("store_id", "item_code", "sales_amount")


def revenue_uplift(parts: GapParts) -> DataFrame:
    """Projected revenue from restocking each flagged item.

    ``uplift = bpsd x the store's trading days``: the item's network sales
    per store-day, assuming average demand and no substitution.
    """
    flagged = parts.gap.where(F.col("missing_item") == "missing")
    days = parts.store_days.select(*BOUNDS, "store_id", "storeday")
    return flagged.join(days, [*BOUNDS, "store_id"], "left").select(
        *BOUNDS, "store_id", "category", "item_code", "bpsd", "storeday",
        (F.col("bpsd") * F.col("storeday")).alias("uplift"),
    )


def gap_followup(parts: GapParts, summaries: Summaries, fact_inventory: DataFrame) -> DataFrame:
    """What became of each flagged item in the calendar month after its period.

    ``outcome`` is 'sold' if the store sold the item then, otherwise 'restocked' if it stocked or ordered it,
    'store inactive' if the store had no trading day, or 'still missing'. The projected uplift stands beside
    what the item really earned.
    """
    flagged = revenue_uplift(parts).select(
        *BOUNDS, "store_id", "category", "item_code", "uplift", F.add_months(F.trunc("from_date", "month"), 1).alias("month")
    )
    month = F.trunc("sales_date", "month").alias("month")
    listed = F.broadcast(parts.top.select("item_code").distinct())  # bounded by the catalogue
    days = summaries.daily.groupBy(month, "store_id").agg(F.count_distinct("sales_date").alias("next_storeday"))
    sales = summaries.items.join(listed, "item_code", "left_semi").groupBy(month, "store_id", "item_code").agg(
        money_sum("sales_amount").alias("next_sales_amount")
    )
    stock = fact_inventory.join(listed, "item_code", "left_semi").groupBy(month, "store_id", "item_code").agg(
        F.sum("order_quantity").alias("next_order_quantity"), F.max("stock_quantity").alias("next_stock_quantity")
    )
    outcome = (
        F.when(F.col("next_sales_amount") > 0, "sold")
        .when((F.col("next_order_quantity") > 0) | (F.col("next_stock_quantity") > 0), "restocked")
        .when(F.col("next_storeday") == 0, "store inactive").otherwise("still missing")
    )
    return (
        flagged.join(days, ["month", "store_id"], "left")
        .join(sales, ["month", "store_id", "item_code"], "left").join(stock, ["month", "store_id", "item_code"], "left")
        .withColumn("next_storeday", F.coalesce("next_storeday", F.lit(0)))
        .select(*BOUNDS, "store_id", "category", "item_code", "uplift", "next_storeday", "next_sales_amount",
                "next_order_quantity", "next_stock_quantity", outcome.alias("outcome"))
    )


def _with_store_days(parts: GapParts) -> DataFrame:
    days = parts.store_days.select(*BOUNDS, "store_id", "storeday")
    is_missing = F.col("missing_item") == "missing"
    return parts.gap.join(days, [*BOUNDS, "store_id"], "left").withColumns({
        "is_missing": F.coalesce(is_missing, F.lit(False)),
        "row_uplift": F.when(is_missing, F.col("bpsd") * F.col("storeday")),
    })


def store_gap_scorecard(parts: GapParts) -> DataFrame:
    """Per store: grid rows, missing rows, coverage and the restocking uplift."""
    return (
        _with_store_days(parts)
        .groupBy(*BOUNDS, "store_id")
        .agg(
            F.count(F.lit(1)).alias("grid_items"),
            F.count_if("is_missing").cast("long").alias("missing_items"),
            F.first("storeday").alias("storeday"),
            F.coalesce(F.sum("row_uplift"), F.lit(0.0)).alias("uplift"),
        )
        .withColumn(
            "coverage_pct",
            ratio(F.col("grid_items") - F.col("missing_items"), "grid_items") * 100.0,
        )
        .select(*BOUNDS, "store_id", "grid_items", "missing_items", "coverage_pct", "storeday", "uplift")
    )


def item_gap_reach(parts: GapParts) -> DataFrame:
    """Per top item: stores lacking it and the uplift of restocking them all."""
    return (
        _with_store_days(parts)
        .groupBy(*BOUNDS, "item_code")
        .agg(
            F.first("category").alias("category"),
            F.first("rank").alias("rank"),
            F.first("bpsd").alias("bpsd"),
            F.count(F.lit(1)).alias("active_stores"),
            F.count_if("is_missing").cast("long").alias("missing_stores"),
            F.coalesce(F.sum("row_uplift"), F.lit(0.0)).alias("uplift"),
        )
        .withColumn("missing_pct", ratio("missing_stores", "active_stores") * 100.0)
        .select(*BOUNDS, "item_code", "category", "rank", "bpsd", "active_stores", "missing_stores",
                "missing_pct", "uplift")
    )


def delisted_gap_items(parts: GapParts, item_detail: DataFrame) -> DataFrame:
    """Flagged rows whose item was delisted by, or listed after, the period."""
    shelf = item_attributes(item_detail, "on_shelf_date", "off_shelf_date")
    delisted = F.col("off_shelf_date") <= F.col("to_date")
    not_listed = F.col("on_shelf_date") > F.col("from_date")
    return (
        parts.gap.where(F.col("missing_item") == "missing")
        .join(shelf, "item_code", "inner")
        .where(delisted | not_listed)
        .select(
            *BOUNDS, "store_id", "category", "item_code", "rank", "on_shelf_date", "off_shelf_date",
            F.when(delisted, F.lit("delisted")).otherwise(F.lit("not yet listed")).alias("reason"),
        )
    )


def gap_persistence(monthly_gap: DataFrame, december: int = 12) -> DataFrame:
    """Per store and item: months listed, months flagged, longest flagged run.

    Runs are found as islands: for flagged months in order, month number
    minus row number is constant along consecutive months. Windows are per
    (store, item), at most one row per month.
    """
    g = monthly_gap.select(
        "store_id", "item_code", "from_date",
        (F.col("missing_item") == "missing").alias("flagged"),
        (F.year("from_date") * 12 + F.month("from_date")).alias("month_no"),
    )
    flagged = g.where("flagged")
    w = Window.partitionBy("store_id", "item_code").orderBy("month_no")
    runs = (
        flagged.withColumn("island", F.col("month_no") - F.row_number().over(w))
        .groupBy("store_id", "item_code", "island").agg(F.count(F.lit(1)).alias("run"))
        .groupBy("store_id", "item_code").agg(F.max("run").cast("long").alias("longest_run"))
    )
    listed = g.groupBy("store_id", "item_code").agg(
        F.count_distinct("from_date").alias("months_listed"),
        F.count_distinct(F.when(F.col("flagged"), F.col("from_date"))).alias("months_missing"),
        F.min(F.when(F.col("flagged"), F.col("from_date"))).alias("first_missing"),
        F.max(F.when(F.col("flagged"), F.col("from_date"))).alias("last_missing"),
        F.max(F.col("flagged") & (F.month("from_date") == december)).alias("missing_in_december"),
    )
    return (
        listed.where(F.col("months_missing") > 0)
        .join(runs, ["store_id", "item_code"], "inner")
        .select(
            "store_id", "item_code", F.col("months_listed").cast("long"), F.col("months_missing").cast("long"),
            "longest_run", "first_missing", "last_missing",
            F.coalesce("missing_in_december", F.lit(False)).alias("missing_in_december"),
        )
    )
