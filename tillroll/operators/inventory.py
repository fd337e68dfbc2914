"""Inventory reductions over stock snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.period import Period


def inventory_position(fact_inventory: DataFrame, period: Period, scope: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per store and SKU: orders summed and the largest stock over the snapshots.

    Every snapshot row in the period counts, so a repeated or mid-month
    snapshot adds its orders again; negative stock is kept.
    """
    return (
        fact_inventory.where(period.contains("sales_date"))
        .groupBy(*scope, "store_id", "item_code")
        .agg(F.sum("order_quantity").alias("order_quantity"), F.max("stock_quantity").alias("stock_quantity"))
    )


def snapshot_conflicts(fact_inventory: DataFrame) -> DataFrame:
    """Snapshot keys sent more than once and whether the repeats disagree.

    ``versions`` counts distinct (order_quantity, stock_quantity) pairs with
    nulls equal to nulls: a struct of the pair keeps null fields distinct
    from each other but equal across rows.
    """
    return (
        fact_inventory.groupBy("sales_date", "store_id", "item_code")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct("order_quantity", "stock_quantity")).alias("versions"),
        )
        .where(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )
