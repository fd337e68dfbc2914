"""Data-quality reports for the declared rules of the star schema.

Each check returns ``(table_name, rule, violations)`` rows. Every count is a
single aggregate pass per table (one ``count_if`` per rule), so the checks
scale with a scan, and the foreign-key check uses anti-joins against the
deduplicated key lists of the dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.raw import Star
from tillroll.sources.schemas import INPUT_TABLES

REPORT_COLUMNS = ("table_name", "rule", "violations")


def null_counts(df: DataFrame, table_name: str, columns) -> DataFrame:
    """One row per column: how many rows hold a null there."""
    columns = list(columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], columns, "rule", "violations")
    return long.select(F.lit(table_name).alias("table_name"), "rule", F.col("violations").cast("long"))


def check_not_null(star: Star) -> DataFrame:
    """Null counts of every required column of the four input tables."""
    parts = [
        null_counts(getattr(star, name), name, spec.required)
        for name, spec in INPUT_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_keys(df: DataFrame, table_name: str, keys) -> DataFrame:
    """Distinct key values held by two or more rows (keys with a null part skipped)."""
    keys = list(keys)
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    n = (
        df.where(complete).groupBy(*keys).count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    return n.select(
        F.lit(table_name).alias("table_name"),
        F.lit("unique(" + ", ".join(keys) + ")").alias("rule"),
        F.col("violations").cast("long"),
    )


def check_unique(star: Star) -> DataFrame:
    """Repeated keys of the store list, the catalogue and the snapshots."""
    return reduce(DataFrame.unionByName, [
        repeated_keys(star.store_detail, "store_detail", ["store_id"]),
        repeated_keys(star.item_detail, "item_detail", ["item_code"]),
        repeated_keys(star.fact_inventory, "fact_inventory", ["sales_date", "store_id", "item_code"]),
    ])


def orphans(fact: DataFrame, fact_name: str, key: str, dim: DataFrame, dim_name: str) -> DataFrame:
    """Fact rows whose non-null key matches no dimension key exactly.

    Rows are counted per key before the join, so the join sees one row per
    key however many lines a hot store or SKU has.
    """
    per_key = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    n = (
        per_key.join(dim.select(key).distinct(), key, "left_anti")
        .agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("violations"))
    )
    return n.select(
        F.lit(fact_name).alias("table_name"),
        F.lit(f"{fact_name}.{key} -> {dim_name}.{key}").alias("rule"),
        F.col("violations").cast("long"),
    )


def check_foreign_keys(star: Star) -> DataFrame:
    """Orphan counts on the four fact-to-dimension links."""
    return reduce(DataFrame.unionByName, [
        orphans(star.fact_sales, "fact_sales", "store_id", star.store_detail, "store_detail"),
        orphans(star.fact_sales, "fact_sales", "item_code", star.item_detail, "item_detail"),
        orphans(star.fact_inventory, "fact_inventory", "store_id", star.store_detail, "store_detail"),
        orphans(star.fact_inventory, "fact_inventory", "item_code", star.item_detail, "item_detail"),
    ])


def check_sales_in_lifespan(fact_sales: DataFrame, store_detail: DataFrame) -> DataFrame:
    """Per store, receipt lines dated before opening or after closing.

    Lines are first counted per store and day, so the join with the store
    list sees at most one row per store-day, however hot the store.
    """
    from tillroll.operators.dimensions import current_stores

    spans = current_stores(store_detail).select("store_id", "openstoredate", "closestoredate")
    per_day = (
        fact_sales.where(F.col("sales_date").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id", "sales_date")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    before = F.col("sales_date") < F.col("openstoredate")
    after = F.col("closestoredate").isNotNull() & (F.col("sales_date") > F.col("closestoredate"))
    return (
        per_day.join(spans, "store_id", "inner")
        .where(before | after)
        .groupBy("store_id")
        .agg(
            F.coalesce(F.sum(F.when(before, F.col("lines"))), F.lit(0)).cast("long").alias("lines_before_open"),
            F.coalesce(F.sum(F.when(after, F.col("lines"))), F.lit(0)).cast("long").alias("lines_after_close"),
            F.min("sales_date").alias("first_date"),
            F.max("sales_date").alias("last_date"),
        )
    )


QUARANTINE_REASONS = ("null_required", "unknown_store", "unknown_item")


def classify_sales_lines(fact_sales: DataFrame, store_detail: DataFrame, item_detail: DataFrame) -> DataFrame:
    """Every line with ``reason``: the first rule it breaks, or null if none.

    Rules in order: a required column is null, the store is not in the store
    list, the item is not in the catalogue. Keys compare exactly as stored.
    Membership is tested with left joins against the distinct key lists plus
    a marker column, so each line keeps its own row and none is multiplied.
    """
    required = ("sales_date", "store_id", "item_code", "sales_quantity", "sales_amount", "profit")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    stores = store_detail.select("store_id").distinct().withColumn("__known_store", F.lit(True))
    items = item_detail.select("item_code").distinct().withColumn("__known_item", F.lit(True))
    marked = fact_sales.join(stores, "store_id", "left").join(items, "item_code", "left")
    reason = (
        F.when(any_null, F.lit("null_required"))
        .when(F.col("__known_store").isNull(), F.lit("unknown_store"))
        .when(F.col("__known_item").isNull(), F.lit("unknown_item"))
    )
    return marked.select(*fact_sales.columns, reason.alias("reason"))
