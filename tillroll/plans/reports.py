"""Management reports: best sellers, the zone x profile matrix, the product
drill-down, year-over-year growth and its drivers, denominator distortion,
branch ranks within a zone and the trailing 28-day trend.

Every report first reduces receipt lines to a small grain with partial
aggregation (store-day, item or item-period), so a hot store or SKU is
combined map-side and never lands whole in one task. Money is summed in
exact cents and divided only at the end; every ratio is a ratio of sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.joins import join_null_safe
from tillroll.functions.metrics import with_kpis
from tillroll.functions.money import cents, from_cents, growth_pct, pct, ratio
from tillroll.functions.period import Period
from tillroll.operators.dimensions import item_attributes, store_attributes
from tillroll.operators.store_days import network_store_days
from tillroll.operators.velocity import item_totals
from tillroll.sources.raw import trading_lines



def _item_ok() -> Column:
    return F.col("item_code").isNotNull()


def store_day_totals(lines: DataFrame) -> DataFrame:
    """Per (store_id, sales_date): exact sums of lines with an item, and receipts.

    The store-day is the natural unit of every per-store-day KPI: store-days
    and receipts add up across stores and dates from here, and the grain is
    bounded by one store's day, so a hot store spreads over its days.
    """
    return lines.groupBy("store_id", "sales_date").agg(
        F.sum(F.when(_item_ok(), cents("sales_amount"))).alias("sales_cents"),
        F.sum(F.when(_item_ok(), F.col("sales_quantity"))).alias("sales_quantity"),
        F.sum(F.when(_item_ok(), cents("profit"))).alias("profit_cents"),
        F.count_distinct("ticket_id").alias("tickets"),
    )


def _sum0(c: str, alias: str | None = None) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).alias(alias or c)


def _money_out(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "sales_amount": from_cents("sales_cents"),
        "profit": from_cents("profit_cents"),
        "sales_quantity": F.col("sales_quantity").cast("long"),
    })


# --- best sellers -----------------------------------------------------------------

def best_sellers(fact_sales: DataFrame, item_detail: DataFrame, period: Period, n: int = 10) -> DataFrame:
    """The network's ``n`` best-selling SKUs of a period with their velocity.

    Order: sales descending, units descending (nulls last), item_code
    ascending, so exactly ``min(n, items sold)`` rows. The sort is a
    top-k (``TakeOrderedAndProject``) over the per-item totals.
    """
    lines = trading_lines(fact_sales, period)
    order = [F.desc_nulls_last("sales_cents"), F.desc_nulls_last("sales_quantity"), F.asc("item_code")]
    top = item_totals(lines).orderBy(*order).limit(int(n))
    storeday = network_store_days(fact_sales, period)
    return (
        top.join(item_attributes(item_detail, "item_name", "category"), "item_code", "left")
        .withColumn("sales_amount", from_cents("sales_cents"))
        .select(
            "item_code", "item_name", "category", "sales_amount",
            F.col("sales_quantity").cast("long").alias("sales_quantity"),
            ratio("sales_amount", storeday).alias("bpsd"),
            ratio("sales_quantity", storeday).alias("upsd"),
        )
    )


def best_sellers_by_zone(
    fact_sales: DataFrame, store_detail: DataFrame, item_detail: DataFrame, period: Period, n: int = 10
) -> DataFrame:
    """Each zone's ``n`` best sellers by the zone's own sales per store-day.

    The window is partitioned by zone over per-(zone, item) totals, so a
    partition holds at most the catalogue, and ``position <= n`` lets Spark
    cut each partition to ``n`` rows before the window.
    """
    lines = trading_lines(fact_sales, period)
    zones = store_attributes(store_detail, "zone")
    # zones are attached to per-store aggregates, never to raw lines
    zone_days = (
        lines.groupBy("store_id").agg(F.count_distinct("sales_date").alias("days"))
        .join(zones, "store_id", "left")
        .groupBy("zone").agg(F.sum("days").alias("storeday"))
    )
    totals = (
        item_totals(lines, ["store_id"]).join(zones, "store_id", "left")
        .groupBy("zone", "item_code")
        .agg(F.sum("sales_cents").alias("sales_cents"), F.sum("sales_quantity").alias("sales_quantity"))
    )
    w = Window.partitionBy("zone").orderBy(
        F.desc_nulls_last("sales_cents"), F.desc_nulls_last("sales_quantity"), F.asc("item_code")
    )
    top = totals.withColumn("position", F.row_number().over(w)).where(F.col("position") <= F.lit(int(n)))
    return (
        join_null_safe(top, zone_days, ["zone"], "left")
        .join(item_attributes(item_detail, "category"), "item_code", "left")
        .withColumn("sales_amount", from_cents("sales_cents"))
        .select(
            "zone", F.col("position").cast("int").alias("position"), "item_code", "category", "sales_amount",
            F.col("sales_quantity").cast("long").alias("sales_quantity"),
            ratio("sales_amount", "storeday").alias("bpsd"),
        )
    )


# --- zone x profile matrix and product drill-down ---------------------------------

MATRIX_LEVELS = {0: "zone x profile", 1: "zone", 2: "profile", 3: "network"}


def executive_matrix(fact_sales: DataFrame, store_detail: DataFrame, period: Period) -> DataFrame:
    """KPIs by zone x profile with zone, profile and grand subtotals.

    Store-day totals are reduced per store, attributes attached, and a
    ``cube`` adds the subtotals. ``level`` is ``grouping_id()``: 0 a cell,
    1 a zone, 2 a profile, 3 the network; it tells a real null zone (an
    unknown store) from a subtotal. Subtotal ratios come from subtotal sums.
    """
    per_store = (
        store_day_totals(trading_lines(fact_sales, period))
        .groupBy("store_id")
        .agg(
            _sum0("sales_cents"), _sum0("sales_quantity"), _sum0("profit_cents"),
            F.count(F.lit(1)).alias("storeday"), F.sum("tickets").alias("tickets"),
        )
        .join(store_attributes(store_detail, "zone", "profile"), "store_id", "left")
    )
    cube = per_store.cube("zone", "profile").agg(
        F.grouping_id().cast("long").alias("level"),
        F.sum("sales_cents").alias("sales_cents"),
        F.sum("sales_quantity").alias("sales_quantity"),
        F.sum("profit_cents").alias("profit_cents"),
        F.sum("storeday").cast("long").alias("storeday"),
        F.sum("tickets").cast("long").alias("tickets"),
    )
    out = _money_out(cube).select(
        "zone", "profile", "level", "sales_amount", "sales_quantity", "profit", "storeday", "tickets"
    )
    return with_kpis(out)


DRILL_LEVELS = {0: "item_code", 1: "sub_category", 3: "category", 7: "group_item", 15: "network"}


def hierarchy_drilldown(fact_sales: DataFrame, item_detail: DataFrame, period: Period) -> DataFrame:
    """Sales velocity at every product tier with one network denominator.

    Lines are reduced per SKU first (bounded by the catalogue), then a
    ``rollup`` over group_item > category > sub_category > item_code adds
    the tier totals. ``level`` is ``grouping_id()``: 0 SKU, 1 sub-category,
    3 category, 7 group, 15 network.
    """
    lines = trading_lines(fact_sales, period)
    per_item = (
        lines.where(_item_ok())
        .groupBy("item_code")
        .agg(
            F.sum(cents("sales_amount")).alias("sales_cents"),
            F.sum("sales_quantity").alias("sales_quantity"),
            F.sum(cents("profit")).alias("profit_cents"),
        )
        .join(item_attributes(item_detail, "group_item", "category", "sub_category"), "item_code", "left")
    )
    tiers = ["group_item", "category", "sub_category", "item_code"]
    rolled = per_item.rollup(*tiers).agg(
        F.grouping_id().cast("long").alias("level"),
        F.sum("sales_cents").alias("sales_cents"),
        F.sum("sales_quantity").alias("sales_quantity"),
        F.sum("profit_cents").alias("profit_cents"),
    )
    out = _money_out(rolled).withColumn(
        "storeday", network_store_days(fact_sales, period).cast("long")
    )
    return with_kpis(
        out.select(*tiers, "level", "sales_amount", "sales_quantity", "profit", "storeday"),
        ("bpsd", "upsd", "gppsd", "gp_pct"),
    )


# --- year over year ---------------------------------------------------------------

def _two_period_lines(fact_sales: DataFrame, current: Period, prior: Period) -> DataFrame:
    lines = fact_sales.where(current.contains("sales_date") | prior.contains("sales_date"))
    return lines.where(F.col("store_id").isNotNull()).withColumn("is_current", current.contains("sales_date"))


def yoy_growth(fact_sales: DataFrame, period: Period, prior: Period | None = None) -> DataFrame:
    """Per store: sales and BPSD of a period against the year before.

    One scan covers both periods; lines are reduced to store-days, then
    per store each side sums its own sales and counts its own store-days.
    A side without lines has sales 0 and a null BPSD; growth is null when
    the prior value is 0 or null.
    """
    prior = prior or period.prior_year()
    days = (
        _two_period_lines(fact_sales, period, prior)
        .groupBy("store_id", "sales_date", "is_current")
        .agg(F.sum(F.when(_item_ok(), cents("sales_amount"))).alias("sales_cents"))
    )
    cur, pri = F.col("is_current"), ~F.col("is_current")
    per_store = days.groupBy("store_id").agg(
        F.coalesce(F.sum(F.when(cur, F.col("sales_cents"))), F.lit(0)).alias("cur_cents"),
        F.coalesce(F.sum(F.when(pri, F.col("sales_cents"))), F.lit(0)).alias("prior_cents"),
        F.count_if(cur).alias("cur_days"),
        F.count_if(pri).alias("prior_days"),
    )
    out = per_store.select(
        "store_id",
        from_cents("cur_cents").alias("sales_amount"),
        from_cents("prior_cents").alias("sales_amount_prior"),
        ratio(from_cents("cur_cents"), "cur_days").alias("bpsd"),
        ratio(from_cents("prior_cents"), "prior_days").alias("bpsd_prior"),
    )
    return out.withColumns({
        "sales_growth_pct": growth_pct("sales_amount", "sales_amount_prior"),
        "bpsd_growth_pct": growth_pct("bpsd", "bpsd_prior"),
    }).select(
        "store_id", "sales_amount", "sales_amount_prior", "sales_growth_pct", "bpsd", "bpsd_prior",
        "bpsd_growth_pct",
    )


def yoy_growth_by_month(fact_sales: DataFrame, year: int) -> DataFrame:
    """Monthly network sales and BPSD of a year against the same months a year earlier.

    Each month compares with the whole same calendar month of the year
    before (all of a leap February). Every month of the year appears, a
    month without lines with sales 0 and a null BPSD.
    """
    current, prior = Period.year(year), Period.year(year - 1)
    monthly = (
        _two_period_lines(fact_sales, current, prior)
        .groupBy("store_id", "sales_date")
        .agg(F.sum(F.when(_item_ok(), cents("sales_amount"))).alias("sales_cents"))
        .groupBy(F.trunc("sales_date", "month").alias("month"))
        .agg(F.sum("sales_cents").alias("sales_cents"), F.count(F.lit(1)).alias("storeday"))
    )
    spark = fact_sales.sparkSession
    months = spark.range(12).select(
        F.add_months(F.lit(current.from_date), F.col("id").cast("int")).alias("month")
    )
    cur = monthly.select("month", F.col("sales_cents").alias("cur_cents"), F.col("storeday").alias("cur_days"))
    pri = monthly.select(
        F.add_months("month", 12).alias("month"),
        F.col("sales_cents").alias("prior_cents"), F.col("storeday").alias("prior_days"),
    )
    joined = months.join(cur, "month", "left").join(pri, "month", "left")
    out = joined.select(
        "month",
        from_cents(F.coalesce("cur_cents", F.lit(0))).alias("sales_amount"),
        from_cents(F.coalesce("prior_cents", F.lit(0))).alias("sales_amount_prior"),
        F.coalesce("cur_days", F.lit(0)).cast("long").alias("storeday"),
        F.coalesce("prior_days", F.lit(0)).cast("long").alias("storeday_prior"),
    )
    return out.withColumns({
        "sales_growth_pct": growth_pct("sales_amount", "sales_amount_prior"),
        "bpsd": ratio("sales_amount", "storeday"),
        "bpsd_prior": ratio("sales_amount_prior", "storeday_prior"),
    }).withColumn("bpsd_growth_pct", growth_pct("bpsd", "bpsd_prior")).select(
        "month", "sales_amount", "sales_amount_prior", "sales_growth_pct", "storeday", "storeday_prior",
        "bpsd", "bpsd_prior", "bpsd_growth_pct",
    )


def growth_drivers(
    fact_sales: DataFrame, item_detail: DataFrame, period: Period, prior: Period | None = None
) -> DataFrame:
    """Per category: year-over-year growth, its share of network growth and
    its growth against the network's.

    ``contribution_pp = (current - prior) / network prior * 100`` sums to
    the network's growth; ``vs_network_pp`` is the category's growth minus
    the network's. Sales are reduced per SKU and period side before the
    category join, so the join sees at most the catalogue.
    """
    prior = prior or period.prior_year()
    lines = _two_period_lines(fact_sales, period, prior)
    cur, pri = F.col("is_current"), ~F.col("is_current")
    per_item = (
        lines.where(_item_ok())
        .groupBy("item_code")
        .agg(
            F.sum(F.when(cur, cents("sales_amount"))).alias("cur_cents"),
            F.sum(F.when(pri, cents("sales_amount"))).alias("prior_cents"),
        )
        .join(item_attributes(item_detail, "category"), "item_code", "left")
    )
    per_cat = per_item.groupBy("category").agg(
        F.coalesce(F.sum("cur_cents"), F.lit(0)).alias("cur_cents"),
        F.coalesce(F.sum("prior_cents"), F.lit(0)).alias("prior_cents"),
    )
    days = lines.groupBy("store_id", "sales_date", "is_current").agg(F.lit(1).alias("one"))
    cur_days = days.agg(F.count_if(cur)).scalar()
    prior_days = days.agg(F.count_if(pri)).scalar()
    net_cur = per_item.agg(F.coalesce(F.sum("cur_cents"), F.lit(0))).scalar()
    net_prior = per_item.agg(F.coalesce(F.sum("prior_cents"), F.lit(0))).scalar()
    net_growth = growth_pct(from_cents(net_cur), from_cents(net_prior))
    out = per_cat.select(
        "category",
        from_cents("cur_cents").alias("sales_amount"),
        from_cents("prior_cents").alias("sales_amount_prior"),
    )
    return out.withColumns({
        "sales_growth_pct": growth_pct("sales_amount", "sales_amount_prior"),
        "bpsd": ratio("sales_amount", cur_days),
        "bpsd_prior": ratio("sales_amount_prior", prior_days),
        "contribution_pp": pct(F.col("sales_amount") - F.col("sales_amount_prior"), from_cents(net_prior)),
    }).withColumns({
        "bpsd_growth_pct": growth_pct("bpsd", "bpsd_prior"),
        "vs_network_pp": F.col("sales_growth_pct") - net_growth,
    }).select(
        "category", "sales_amount", "sales_amount_prior", "sales_growth_pct", "bpsd", "bpsd_prior",
        "bpsd_growth_pct", "contribution_pp", "vs_network_pp",
    )


# --- denominators, ranks and trends -----------------------------------------------

def denominator_distortion(fact_sales: DataFrame, period: Period) -> DataFrame:
    """Per SKU: the correct BPSD beside the one that counts only its selling days.

    ``naive_bpsd = sales / selling_days`` is what a report gets when an
    item filter also narrows the store-days; ``inflation`` says by how much.
    """
    lines = trading_lines(fact_sales, period)
    per_item = lines.where(_item_ok()).groupBy("item_code").agg(
        F.sum(cents("sales_amount")).alias("sales_cents"),
        F.count_distinct("store_id", "sales_date").alias("selling_days"),
    )
    storeday = network_store_days(fact_sales, period)
    return per_item.select(
        "item_code",
        from_cents("sales_cents").alias("sales_amount"),
        F.col("selling_days").cast("long").alias("selling_days"),
        storeday.cast("long").alias("storeday"),
    ).withColumns({
        "bpsd": ratio("sales_amount", "storeday"),
        "naive_bpsd": ratio("sales_amount", "selling_days"),
        "inflation": ratio("storeday", "selling_days"),
    })


def store_rank_in_zone(fact_sales: DataFrame, store_detail: DataFrame, period: Period) -> DataFrame:
    """Each branch's rank within its zone by sales per store-day, highest first.

    Equal BPSDs share a rank and the next rank skips. Ranks compare whole cents per store-day,
    one rounded division, so equal ratios are equal numbers. The window holds one row per store
    of the zone, never receipt lines.
    """
    per_store = (
        store_day_totals(trading_lines(fact_sales, period))
        .groupBy("store_id")
        .agg(_sum0("sales_cents"), F.count(F.lit(1)).alias("storeday"))
        .join(store_attributes(store_detail, "zone"), "store_id", "left")
        .withColumn("sales_amount", from_cents("sales_cents"))
        .withColumn("bpsd", ratio("sales_amount", "storeday"))
    )
    zone = Window.partitionBy("zone")
    return per_store.select(
        "zone", "store_id", F.col("storeday").cast("long").alias("storeday"), "sales_amount", "bpsd",
        F.rank().over(zone.orderBy((F.col("sales_cents") / F.col("storeday")).desc_nulls_last())).cast("long").alias("rank_in_zone"),
        F.count(F.lit(1)).over(zone).cast("long").alias("stores_in_zone"),
    )


def store_bpsd_trailing(fact_sales: DataFrame, period: Period, days: int = 28) -> DataFrame:
    """Per store and trading day of the period: BPSD over the trailing ``days`` days.

    The window of a day runs from ``days - 1`` days before it up to it and
    may reach before the period, so lines are read from that earlier day on.
    Lines are first reduced to store-days; the range window then runs per
    store over at most one row per day.
    """
    lookback = Period(period.from_date - dt.timedelta(days=days - 1), period.to_date)
    daily = (
        trading_lines(fact_sales, lookback)
        .groupBy("store_id", "sales_date")
        .agg(F.sum(F.when(_item_ok(), cents("sales_amount"))).alias("sales_cents"))
        .withColumn("day_no", F.unix_date("sales_date"))
    )
    w = Window.partitionBy("store_id").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return (
        daily.select(
            "store_id", "sales_date",
            F.count(F.lit(1)).over(w).cast("long").alias("window_days"),
            F.coalesce(F.sum("sales_cents").over(w), F.lit(0)).alias("window_cents"),
        )
        .where(period.contains("sales_date"))
        .select(
            "store_id", "sales_date", "window_days", from_cents("window_cents").alias("window_sales"),
        )
        .withColumn("bpsd_28d", ratio("window_sales", "window_days"))
    )



def inventory_cover(fact_sales: DataFrame, fact_inventory: DataFrame, period: Period) -> DataFrame:
    """Days of stock on hand per active store and SKU at the period's last snapshot.

    The snapshot is the latest one dated in the period (a repeated key on
    that day takes its largest stock). ``upsd`` is the store's own units of
    the SKU per trading day of the store in the period, and
    ``cover_days = stock_quantity / upsd``, null when the store sold no
    units of it. Both sides are reduced per (store, SKU) before the join.
    """
    latest = (
        fact_inventory.where(period.contains("sales_date"))
        .groupBy("store_id", "item_code")
        .agg(F.max(F.struct("sales_date", "stock_quantity")).alias("snap"))
        .select("store_id", "item_code", F.col("snap.sales_date").alias("snapshot_date"),
                F.col("snap.stock_quantity").alias("stock_quantity"))
    )
    lines = trading_lines(fact_sales, period)
    days = lines.groupBy("store_id").agg(F.count_distinct("sales_date").cast("long").alias("storeday"))
    units = lines.where(_item_ok()).groupBy("store_id", "item_code").agg(F.sum("sales_quantity").alias("units"))
    return (
        latest.join(days, "store_id", "inner")
        .join(units, ["store_id", "item_code"], "left")
        .select(
            "store_id", "item_code", "snapshot_date", "stock_quantity",
            F.coalesce("units", F.lit(0)).cast("long").alias("units"), "storeday",
        )
        .withColumn("upsd", ratio("units", "storeday"))
        .withColumn("cover_days", F.when(F.col("upsd") > 0, ratio("stock_quantity", "upsd")))
    )


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Store-days whose figures differ between two versions of the daily store summary, or that one lacks."""
    days = ["sales_date", "store_id"]
    of = lambda df, name: df.select(
        *days, cents("total_sales_amount").alias(f"cents_{name}"), F.col("total_transaction_count").alias(f"transactions_{name}")
    )
    same = F.col("cents_before").eqNullSafe(F.col("cents_after")) & F.col("transactions_before").eqNullSafe(F.col("transactions_after"))
    return of(before, "before").join(of(after, "after"), days, "full").where(~same).select(
        *days, from_cents("cents_before").alias("sales_before"), from_cents("cents_after").alias("sales_after"),
        from_cents(F.coalesce("cents_after", F.lit(0)) - F.coalesce("cents_before", F.lit(0))).alias("sales_change"),
        "transactions_before", "transactions_after",
    )
