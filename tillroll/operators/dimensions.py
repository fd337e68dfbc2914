"""Clean one-row-per-key dimensions from dimension tables sent with repeats.

Stores and catalogue items can arrive twice (a re-sent row with another
case or price). Joining a fact to a repeated key would multiply the fact's
rows, so every job joins to these reductions instead: per key, each
attribute is its smallest non-null value, the opening date the earliest and
the closing date the latest, a null close on any row meaning still open.
The reductions aggregate the small dimension only; they never touch facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE_ATTRIBUTES = ("storename", "zone", "profile", "subprofile")
ITEM_ATTRIBUTES = (
    "item_name", "group_item", "category_code", "category", "sub_category_code",
    "sub_category", "unit_price", "unit_cost", "on_shelf_date", "off_shelf_date",
)


def current_stores(store_detail: DataFrame) -> DataFrame:
    """One row per store_id: smallest non-null attributes and trading dates."""
    return store_detail.groupBy("store_id").agg(
        *[F.min(c).alias(c) for c in STORE_ATTRIBUTES],
        F.min("openstoredate").alias("openstoredate"),
        F.when(F.count_if(F.col("closestoredate").isNull()) > 0, F.lit(None).cast("date"))
        .otherwise(F.max("closestoredate"))
        .alias("closestoredate"),
        F.count(F.lit(1)).alias("rows_sent"),
    )


def current_items(item_detail: DataFrame) -> DataFrame:
    """One row per item_code: the smallest non-null value of each attribute."""
    return item_detail.groupBy("item_code").agg(
        *[F.min(c).alias(c) for c in ITEM_ATTRIBUTES],
        F.count(F.lit(1)).alias("rows_sent"),
    )


def store_attributes(store_detail: DataFrame, *columns: str) -> DataFrame:
    """store_id with the chosen current attributes."""
    return current_stores(store_detail).select("store_id", *columns)


def item_attributes(item_detail: DataFrame, *columns: str) -> DataFrame:
    """item_code with the chosen current attributes."""
    return item_detail.groupBy("item_code").agg(*[F.min(c).alias(c) for c in columns])


def with_store_attributes(df: DataFrame, store_detail: DataFrame, *columns: str) -> DataFrame:
    """Left join store attributes; unknown or null stores get nulls."""
    if not columns:
        return df
    return df.join(store_attributes(store_detail, *columns), "store_id", "left")


def with_item_attributes(df: DataFrame, item_detail: DataFrame, *columns: str) -> DataFrame:
    """Left join item attributes; unknown or null items get nulls.

    The catalogue is bounded (tens of thousands of SKUs), so adaptive
    execution turns this into a broadcast hash join at runtime.
    """
    if not columns:
        return df
    return df.join(item_attributes(item_detail, *columns), "item_code", "left")
