"""Store operating days: the denominator of every per-store-day KPI.

Two definitions exist. *Observed* days are days with at least one receipt
line, which leaves temporary closures out. *Lifespan* days are the days
between a store's opening and closing dates inside the period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.period import Period
from tillroll.operators.dimensions import current_stores
from tillroll.sources.raw import trading_lines


def active_stores(fact_sales: DataFrame, period: Period) -> DataFrame:
    """Stores with at least one line in the period, whatever their open dates."""
    return trading_lines(fact_sales, period).select("store_id").distinct()


def observed_store_days(fact_sales: DataFrame, period: Period) -> DataFrame:
    """Per store, the distinct days with a line in the period (storeday)."""
    return (
        trading_lines(fact_sales, period)
        .groupBy("store_id")
        .agg(F.count_distinct("sales_date").alias("storeday"))
    )


def network_store_days(fact_sales: DataFrame, period: Period) -> Column:
    """Scalar column: the network's distinct (store_id, sales_date) pairs.

    Evaluated once as a scalar subquery, so attaching it to a result needs
    no join.
    """
    return (
        trading_lines(fact_sales, period)
        .agg(F.count_distinct("store_id", "sales_date").alias("storeday"))
        .scalar()
    )


def lifespan_days_expr(open_c: Column, close_c: Column, period: Period) -> Column:
    """Open days inside the period, both ends included, never negative."""
    first = F.greatest(open_c, F.lit(period.from_date))
    last = F.least(F.coalesce(close_c, F.lit(period.to_date)), F.lit(period.to_date))
    return F.greatest(F.lit(0), F.datediff(last, first) + 1).cast("long")


def lifespan_store_days(store_detail: DataFrame, period: Period) -> DataFrame:
    """Per store of the store list, its open days in the period (storeday)."""
    stores = current_stores(store_detail)
    return stores.select(
        "store_id",
        lifespan_days_expr(F.col("openstoredate"), F.col("closestoredate"), period).alias("storeday"),
    )


def store_days_compare(fact_sales: DataFrame, store_detail: DataFrame, period: Period) -> DataFrame:
    """Observed and lifespan days side by side, with their difference."""
    observed = observed_store_days(fact_sales, period).withColumnRenamed("storeday", "observed_days")
    lifespan = lifespan_store_days(store_detail, period).withColumnRenamed("storeday", "lifespan_days")
    return (
        observed.join(lifespan, "store_id", "full")
        .select(
            "store_id",
            F.coalesce("observed_days", F.lit(0)).cast("long").alias("observed_days"),
            F.col("lifespan_days").cast("long").alias("lifespan_days"),
        )
        .withColumn("gap_days", F.col("lifespan_days") - F.col("observed_days"))
    )
