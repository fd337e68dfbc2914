"""What a store should order next month, and which weak items should make room for best sellers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents_sum, from_cents, ratio
from tillroll.functions.period import Period
from tillroll.operators.dimensions import item_attributes
from tillroll.operators.inventory import inventory_position
from tillroll.plans.assortment import GapParts, revenue_uplift
from tillroll.sources.raw import trading_lines

PAIR = ["store_id", "item_code"]
# Months of evidence that the expected units of a store and item weigh against the store's own sales of it.
PRIOR_MONTHS = 10


def shelf_swaps(parts: GapParts, fact_sales: DataFrame, item_detail: DataFrame, fact_inventory: DataFrame, period: Period) -> DataFrame:
    """Missing best sellers of a store paired with the items that could make room for them.

    Within a store and category, the best-ranked missing item takes the place of the carried item that
    sold least, the second that of the second, and so on. Carried is what the store sold or had in stock in
    the period, best sellers apart. Only pairs that would earn more than they give up are returned.
    ``parts`` is the network gap of the same period.
    """
    shelf = ["store_id", "category"]
    ranks = parts.top.select("item_code", "rank")
    numbered = lambda *order: F.row_number().over(Window.partitionBy(*shelf).orderBy(*order)).cast("long").alias("position")
    adds = revenue_uplift(parts).where(F.col("category").isNotNull()).join(ranks, "item_code").select(
        *shelf, F.col("item_code").alias("add_item_code"), "uplift", numbered("rank", "item_code")
    )
    sold = trading_lines(fact_sales, period).where(F.col("item_code").isNotNull()).groupBy(*PAIR).agg(cents_sum("sales_amount").alias("sales_cents"))
    stocked = inventory_position(fact_inventory, period).where("stock_quantity > 0").select(*PAIR)
    drops = (
        sold.join(stocked, PAIR, "full").join(ranks, "item_code", "left_anti")
        .join(item_attributes(item_detail, "category").where(F.col("category").isNotNull()), "item_code")
        .withColumn("drop_sales_amount", from_cents(F.coalesce("sales_cents", F.lit(0))))
        .select(*shelf, F.col("item_code").alias("drop_item_code"), "drop_sales_amount", numbered("drop_sales_amount", "item_code"))
    )
    gain = F.col("uplift") - F.col("drop_sales_amount")
    return adds.join(drops, [*shelf, "position"]).withColumn("gain", gain).where("gain > 0").select(
        *shelf, "position", "add_item_code", "uplift", "drop_item_code", "drop_sales_amount", "gain"
    )


def _units(period: Period) -> Column:
    """Aggregate: units sold in a period, 0 without any."""
    return F.coalesce(F.sum(F.when(period.contains("sales_date"), F.col("sales_quantity"))), F.lit(0))


def forecast_units(fact_sales: DataFrame, month: Period, prior_months: float = PRIOR_MONTHS) -> DataFrame:
    """Expected units of every store and item in ``month``, from the twelve months before it alone.

    Most items sell a few units a month in a store, so a store's own sales of an item say little. They are
    averaged with what its size and the item's share of the network's units suggest, which counts as
    ``prior_months`` months of evidence. The result is scaled by how the same month a year earlier stood
    to the network's mean month. Returns ``store_id``, ``item_code``, ``forecast_units`` and
    ``last_month_units`` for pairs sold in those months, in stores that traded in the last one.
    """
    before = month.from_date - dt.timedelta(days=1)
    history, last = Period(month.prior_year().from_date, before), Period.month(before.year, before.month)
    month_bit = F.expr("shiftleft(1, month(sales_date))")  # which months had a line, as bits
    pairs = trading_lines(fact_sales, history).where(F.col("item_code").isNotNull()).groupBy(*PAIR).agg(
        _units(history).alias("units"), _units(last).alias("last_month_units"), _units(month.prior_year()).alias("year_ago"),
        F.bit_or(month_bit).alias("months"),
    )
    stores = pairs.groupBy("store_id").agg(F.sum("units").alias("store_units"), F.bit_or("months").alias("store_months"))
    stores = stores.where(F.col("store_months").bitwiseAND(F.lit(1 << last.from_date.month)) != 0)
    items = pairs.groupBy("item_code").agg(F.sum("units").alias("item_units"))
    network = pairs.agg(F.sum("units").alias("network_units"), F.sum("year_ago").alias("network_year_ago"))
    own_months = F.bit_count("store_months")
    expected = F.coalesce(ratio(F.col("store_units") * F.col("item_units"), F.col("network_units") * own_months), F.lit(0.0))
    season = F.coalesce(ratio(F.col("network_year_ago") * len(history.months()), "network_units"), F.lit(1.0))
    mean = (F.col("units") + expected * prior_months) / (own_months + prior_months)
    return (
        pairs.join(stores, "store_id").join(items, "item_code").crossJoin(F.broadcast(network))  # the network is one row
        .select(*PAIR, F.greatest(F.lit(0.0), mean * season).alias("forecast_units"), "last_month_units")
    )


def order_proposals(fact_sales: DataFrame, fact_inventory: DataFrame, month: Period) -> DataFrame:
    """Units to order for ``month``: the forecast less what was in stock or on order in the month before, rounded up."""
    before = month.from_date - dt.timedelta(days=1)
    position = inventory_position(fact_inventory, Period.month(before.year, before.month))
    held = F.coalesce("order_quantity", F.lit(0)) + F.coalesce("stock_quantity", F.lit(0))
    return forecast_units(fact_sales, month).join(position, PAIR, "left").select(
        *PAIR, "forecast_units", "order_quantity", "stock_quantity",
        F.greatest(F.lit(0), F.ceil(F.col("forecast_units") - held)).cast("long").alias("proposed_order"),
    )


def forecast_error(fact_sales: DataFrame, month: Period) -> DataFrame:
    """How far the forecast of a month that has passed was off, beside repeating the month before it.

    One row: ``from_date``, ``pairs`` (stores and items forecast), both summed squared errors and their ratio.
    """
    sold = trading_lines(fact_sales, month).groupBy(*PAIR).agg(_units(month).alias("sold"))
    off = lambda guess: F.sum(F.pow(F.col(guess) - F.coalesce("sold", F.lit(0)), F.lit(2)))
    return forecast_units(fact_sales, month).join(sold, PAIR, "left").agg(
        F.count(F.lit(1)).alias("pairs"), off("forecast_units").alias("forecast_error"), off("last_month_units").alias("repeat_error"),
    ).select(F.lit(month.from_date).alias("from_date"), "*", ratio("forecast_error", "repeat_error").alias("error_ratio"))
