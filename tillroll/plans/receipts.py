"""Questions about single receipts: what is bought together, and receipts of any set of categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents, from_cents, ratio
from tillroll.functions.period import Period
from tillroll.sources.raw import trading_lines

RECEIPT = ("sales_date", "store_id", "ticket_id")
PART = 64  # items of a receipt that are paired within one row


def basket_pairs(fact_sales: DataFrame, period: Period) -> DataFrame:
    """Every pair of items that share a receipt: receipts with both and with each, and the lift, how many
    times more often than by chance they meet.

    Returns (no positive quantity) do not count. An item is on a receipt once. A receipt of more than 64
    items, say a wholesale order, is cut into parts, and each pair of parts becomes a row of its own that
    any task can take, so no task pairs all items of a very large receipt.
    """
    bought = trading_lines(fact_sales, period).where(F.col("item_code").isNotNull() & (F.col("sales_quantity") > 0))
    baskets = bought.groupBy(*RECEIPT).agg(F.array_sort(F.collect_set("item_code")).alias("items"))  # at most the catalogue
    last = F.floor((F.size("items") - 1) / PART).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice("items", k * PART + 1, F.lit(PART)))
    small = baskets.where(F.size("items") <= PART).select(F.col("items").alias("a"), F.col("items").alias("b"))
    large = (
        baskets.where(F.size("items") > PART).select(parts.alias("parts"))
        .select("parts", F.posexplode("parts").alias("k", "a"))
        .select("a", F.explode(F.slice("parts", F.col("k") + 1, F.size("parts"))).alias("b"))
    )
    large = large.repartition(F.xxhash64("a", "b"))
    pairs = (
        small.unionByName(large).select("b", F.explode("a").alias("item_code_a"))
        .select("item_code_a", F.explode(F.filter("b", lambda item: item > F.col("item_code_a"))).alias("item_code_b"))
        .groupBy("item_code_a", "item_code_b").agg(F.count(F.lit(1)).alias("receipts_both"))
    )
    singles = baskets.select(F.explode("items").alias("item_code")).groupBy("item_code").agg(F.count(F.lit(1)).alias("receipts"))
    of = lambda side: singles.select(F.col("item_code").alias(f"item_code_{side}"), F.col("receipts").alias(f"receipts_{side}"))
    receipts = baskets.agg(F.count(F.lit(1))).scalar()
    return pairs.join(of("a"), "item_code_a").join(of("b"), "item_code_b").select(
        "item_code_a", "item_code_b", "receipts_both", "receipts_a", "receipts_b",
        ratio(F.col("receipts_both").cast("double") * receipts, F.col("receipts_a").cast("double") * F.col("receipts_b")).alias("lift"),
    )


def tickets_of_categories(
    tickets: DataFrame, daily: DataFrame, selections: Mapping[str, Sequence[str]], periods: Sequence[Period],
) -> DataFrame:
    """Receipt KPIs of any sets of categories over any periods, from the stored receipt summary.

    A receipt counts once in a selection, however many of its categories it touches, with a standard error
    of about 1 per cent. Sums and store-days are exact. ``selections`` names sets of categories.
    """
    bounds = F.array(*[F.struct(F.lit(p.from_date).alias("from_date"), F.lit(p.to_date).alias("to_date")) for p in periods])
    dated = lambda df: df.select("*", F.inline(F.filter(bounds, lambda p: F.col("sales_date").between(p["from_date"], p["to_date"]))))
    names = F.array(*[F.when(F.col("category").isin(*chosen), F.lit(name)) for name, chosen in selections.items()])
    found = (
        dated(tickets.select("*", F.explode(F.array_compact(names)).alias("selection")))
        .groupBy("selection", "from_date", "to_date").agg(
            F.hll_sketch_estimate(F.hll_union_agg("tickets")).alias("tickets"),
            F.coalesce(F.sum(cents("sales_amount")), F.lit(0)).alias("sales_cents"),
            F.coalesce(F.sum("sales_quantity"), F.lit(0)).alias("sales_quantity"),
        )
    )
    days = dated(daily.groupBy("sales_date").agg(F.count(F.lit(1)).alias("stores"))).groupBy("from_date", "to_date").agg(F.sum("stores").alias("storeday"))
    return found.join(days, ["from_date", "to_date"]).withColumn("sales_amount", from_cents("sales_cents")).select(
        "selection", "from_date", "to_date", "tickets", "sales_amount", "sales_quantity", "storeday",
        ratio("tickets", "storeday").alias("tcpsd"), ratio("sales_amount", "tickets").alias("ta"), ratio("sales_quantity", "tickets").alias("ut"),
    )
