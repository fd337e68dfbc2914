"""The pre-aggregated summaries that reports read instead of raw lines.

They are built from all receipt lines, grouped at a grain that is bounded
by one store-day, so a hot store or SKU spreads over its days and no group
can hold a third of the data. Money is summed exactly in cents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.functions.period import Period
from tillroll.operators.dimensions import with_item_attributes

SKETCH_BITS = 13  # 2**13 registers: a standard error of about 1 per cent in at most 8 KB


def daily_store_summary(fact_sales: DataFrame) -> DataFrame:
    """sales_by_date_store: net sales and distinct receipts per store-day.

    Ticket numbers restart every store-day, so a distinct ticket_id within a
    (sales_date, store_id) group is a distinct receipt.
    """
    return (
        fact_sales.where(F.col("sales_date").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("sales_date", "store_id")
        .agg(
            money_sum("sales_amount").alias("total_sales_amount"),
            F.count_distinct("ticket_id").alias("total_transaction_count"),
        )
    )


def item_time_summary(fact_sales: DataFrame) -> DataFrame:
    """sales_by_time_range_date_store_item: sums per day, store, SKU and block.

    A null time block is a group of its own (grouping treats nulls as equal).
    """
    return (
        fact_sales.where(
            F.col("sales_date").isNotNull()
            & F.col("store_id").isNotNull()
            & F.col("item_code").isNotNull()
        )
        .groupBy("sales_date", "store_id", "item_code", "time_range")
        .agg(
            F.sum("sales_quantity").alias("sales_quantity"),
            money_sum("sales_amount").alias("sales_amount"),
            money_sum("profit").alias("profit"),
        )
    )


@dataclass(frozen=True)
class Summaries:
    """Both summaries, which answer everything but questions about single receipts."""

    daily: DataFrame  # sales_by_date_store
    items: DataFrame  # sales_by_time_range_date_store_item

    @classmethod
    def of_lines(cls, fact_sales: DataFrame) -> "Summaries":
        """The summaries of these lines, computed where they are used."""
        return cls(daily_store_summary(fact_sales), item_time_summary(fact_sales))

    def within(self, *periods: Period) -> "Summaries":
        """The trading days of the periods only."""
        inside = reduce(lambda a, b: a | b, [period.contains("sales_date") for period in periods])
        return Summaries(self.daily.where(inside), self.items.where(inside))


def ticket_summary(fact_sales: DataFrame, item_detail: DataFrame) -> DataFrame:
    """sales_tickets_by_date_category: sums and a sketch of the receipts per trading day and category.

    A receipt that touches several categories counts once in any set of them, so counts cannot be added.
    Sketches can: the union of several estimates the distinct receipts of all.
    """
    receipt = F.xxhash64("sales_date", "store_id", "ticket_id")
    lines = fact_sales.where(F.col("sales_date").isNotNull() & F.col("store_id").isNotNull())
    return with_item_attributes(lines, item_detail, "category").groupBy("sales_date", "category").agg(
        F.sum("sales_quantity").alias("sales_quantity"), money_sum("sales_amount").alias("sales_amount"),
        F.hll_sketch_agg(receipt, F.lit(SKETCH_BITS)).alias("tickets"),
    )
