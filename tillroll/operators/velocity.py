"""Item sales velocity and within-category ranking.

Velocity divides an item's network sales and units by the network's
store-days (BPSD, UPSD). Ranks are computed on the exact cent sums inside a
window partitioned by category (and any scope keys), so only the small
per-item aggregate is sorted, never the raw lines; Spark applies a
per-partition group limit before the window when the filter is ``rank <= n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents_sum, from_cents, ratio
from tillroll.functions.period import Period
from tillroll.operators.dimensions import item_attributes
from tillroll.operators.store_days import network_store_days
from tillroll.sources.raw import trading_lines

RANK_ORDERS = ("best", "as_written")


def item_totals(lines: DataFrame, scope: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per scope and non-null item_code: exact sales (cents) and units."""
    return (
        lines.where(F.col("item_code").isNotNull())
        .groupBy(*scope, "item_code")
        .agg(cents_sum("sales_amount").alias("sales_cents"), F.sum("sales_quantity").alias("sales_quantity"))
    )


def velocity_columns(storeday: Column) -> list[Column]:
    return [
        ratio("sales_amount", storeday).alias("bpsd"),
        ratio("sales_quantity", storeday).alias("upsd"),
    ]


def item_velocity(fact_sales: DataFrame, item_detail: DataFrame, period: Period) -> DataFrame:
    """Network BPSD and UPSD of every SKU sold in the period."""
    lines = trading_lines(fact_sales, period)
    totals = item_totals(lines)
    cats = item_attributes(item_detail, "category")
    return (
        totals.join(cats, "item_code", "left")
        .withColumn("sales_amount", from_cents("sales_cents"))
        .select(
            "item_code", "category", "sales_amount", "sales_quantity",
            *velocity_columns(network_store_days(fact_sales, period)),
        )
    )


def rank_order(order: str) -> list[Column]:
    """Sort keys of a ranking.

    ``best``: sales descending, then units descending (nulls last).
    ``as_written``: sales ascending with a null first, then units
    descending, which puts the weakest sellers first; kept to reproduce
    gap runs that rank this way.
    """
    if order == "best":
        return [F.desc_nulls_last("sales_amount"), F.desc_nulls_last("sales_quantity")]
    if order == "as_written":
        return [F.asc_nulls_first("sales_amount"), F.desc_nulls_last("sales_quantity")]
    raise ValueError(f"order must be one of {RANK_ORDERS}, not {order!r}")


def rank_items(velocity: DataFrame, order: str = "best", scope: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank`` within (scope, category); ties share a rank and leave gaps."""
    w = Window.partitionBy(*scope, "category").orderBy(*rank_order(order))
    return velocity.withColumn("rank", F.rank().over(w).cast("long"))


def top_items(ranked: DataFrame, n: int = 10) -> DataFrame:
    """Keep ranks up to ``n``; ties at the cut all stay."""
    return ranked.where(F.col("rank") <= F.lit(int(n)))
