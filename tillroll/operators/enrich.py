"""Attaching dimension attributes to receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dimensions import item_attributes, store_attributes


def enrich_sales(
    fact_sales: DataFrame,
    store_detail: DataFrame,
    item_detail: DataFrame,
    store_columns=("zone", "profile", "subprofile"),
    item_columns=("group_item", "category", "sub_category", "item_name"),
) -> DataFrame:
    """Every line with store and item attributes; unknown keys get nulls.

    Dimensions are reduced to one row per key first, so no line is
    multiplied by a repeated dimension key.
    """
    return (
        fact_sales.join(store_attributes(store_detail, *store_columns), "store_id", "left")
        .join(item_attributes(item_detail, *item_columns), "item_code", "left")
        .select(*fact_sales.columns, *store_columns, *item_columns)
    )


def line_profit(fact_sales: DataFrame, item_detail: DataFrame) -> DataFrame:
    """Recorded profit beside ``sales_amount - sales_quantity * unit_cost``."""
    return (
        fact_sales.join(item_attributes(item_detail, "unit_cost"), "item_code", "left")
        .select(
            "ticket_id", "sales_date", "store_id", "item_code", "sales_quantity", "sales_amount",
            "profit", "unit_cost",
            (F.col("sales_amount") - F.col("sales_quantity") * F.col("unit_cost")).alias("profit_calc"),
        )
    )
