"""All panels of the sales dashboard for one state of its filters, from the two summaries.

A store filter narrows sales and store-days. An item filter narrows the sales only: a store that sold none
of the chosen items still had its trading days, and they count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.metrics import SALES_KPIS, with_kpis
from tillroll.functions.money import cents, from_cents
from tillroll.functions.period import Period
from tillroll.operators.dimensions import current_items, current_stores
from tillroll.operators.summaries import Summaries

# Panel -> its two labels. The total has none.
PANELS = {
    "total": (), "matrix": ("zone", "profile"), "hierarchy": ("category", "sub_category"), "best_sellers": ("item_code", "item_name"),
}
SUMS = ("sales_cents", "sales_quantity", "profit_cents")


def _panel_rows(df: DataFrame, panels: dict[str, tuple]) -> DataFrame:
    """Add up ``df`` for all panels in one pass: (panel, label, sublabel) and the sums."""
    keys = [key for labels in panels.values() for key in labels]
    # In the id of a grouping set, a key's bit (the first key highest) is 1 where the set lacks the key.
    ids = {name: sum(1 << k for k, key in enumerate(reversed(keys)) if key not in labels) for name, labels in panels.items()}
    chosen = lambda value: F.coalesce(*[F.when(F.col("grouping") == ids[name], value(name)) for name in panels])
    label = lambda k: chosen(lambda name: F.col(panels[name][k]) if panels[name] else F.lit(None).cast("string"))
    sums = [c for c in df.columns if c not in keys]
    return df.groupingSets([list(labels) for labels in panels.values()], *keys).agg(
        F.grouping_id().alias("grouping"), *[F.sum(c).alias(c) for c in sums]
    ).select(chosen(F.lit).alias("panel"), label(0).alias("label"), label(1).alias("sublabel"), *sums)


def dashboard(
    summaries: Summaries, store_detail: DataFrame, item_detail: DataFrame, period: Period, *,
    store_filter: Column | None = None, item_filter: Column | None = None, n: int = 10,
) -> DataFrame:
    """One row per entry of each panel: the total, zone by profile, product hierarchy and ``n`` best sellers.

    ``store_filter`` and ``item_filter`` are conditions on the store list and the catalogue, each reduced to
    one row per key. Without one, unknown stores or items take part, with null labels. There is always a
    total, also without sales.
    """
    summaries = summaries.within(period)
    stores, items = current_stores(store_detail), current_items(item_detail)
    of_stores, of_items = "left" if store_filter is None else "inner", "left" if item_filter is None else "inner"
    stores = (stores if store_filter is None else stores.where(store_filter)).select("store_id", *PANELS["matrix"])
    items = (items if item_filter is None else items.where(item_filter)).select("item_code", "item_name", *PANELS["hierarchy"])

    days = summaries.daily.groupBy("store_id").agg(F.count(F.lit(1)).alias("storeday")).join(stores, "store_id", of_stores)
    network = days.agg(F.coalesce(F.sum("storeday"), F.lit(0)).alias("storeday"))
    sales = (
        summaries.items.groupBy("store_id", "item_code")
        .agg(F.sum(cents("sales_amount")).alias("sales_cents"), F.sum("sales_quantity").alias("sales_quantity"),
             F.sum(cents("profit")).alias("profit_cents"))
        .join(items, "item_code", of_items).join(stores, "store_id", of_stores).drop("store_id")
    )

    none = F.lit(None).cast("string")
    by_pair = days.groupBy(*PANELS["matrix"]).agg(F.sum("storeday").alias("storeday"))
    with_days = network.select(F.lit("total").alias("panel"), none.alias("label"), none.alias("sublabel"), "storeday").unionByName(
        by_pair.select(F.lit("matrix").alias("panel"), F.col("zone").alias("label"), F.col("profile").alias("sublabel"), "storeday")
    )
    rows = _panel_rows(sales, PANELS).unionByName(with_days, allowMissingColumns=True).groupBy("panel", "label", "sublabel").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS], F.sum("storeday").alias("storeday")
    )
    order = Window.partitionBy("panel").orderBy(F.desc("sales_cents"), F.desc("sales_quantity"), "label")  # at most the catalogue
    best = F.col("panel") == "best_sellers"
    return with_kpis(
        rows.withColumn("position", F.when(best, F.row_number().over(order)).cast("long")).where(~best | (F.col("position") <= n)).select(
            "panel", "label", "sublabel", "position", from_cents("sales_cents").alias("sales_amount"), "sales_quantity",
            from_cents("profit_cents").alias("profit"), F.coalesce("storeday", network.scalar()).alias("storeday"),
        ), SALES_KPIS,
    )
