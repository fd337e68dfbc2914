"""One stream of receipt lines that keeps both summaries, the monthly gap and a store scorecard current.

Every line is stored once, for all targets. New lines land in the table of recent batches, which has a fixed
number of slots per trading day. Every ``SLOTS`` batches the recent lines move to the table of landed lines,
whose touched days are written anew in files of the usual size. So a day has a bounded number of files,
however many batches bring lines for it.

A number in the version log says up to which batch lines have moved: the landed table counts up to there, the
recent one from there on. That makes every step safe to repeat. If a batch stops half-way and comes again, it
finds or rewrites its own lines and adds none twice.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import cents, from_cents, pct, ratio
from tillroll.functions.period import Period
from tillroll.operators.summaries import Summaries, daily_store_summary, item_time_summary
from tillroll.plans.assortment import gap_parts, save_gap
from tillroll.sources.files import join
from tillroll.sources.schemas import FACT_SALES, MISSING_ITEM_MONTHLY, SALES_BY_DATE_STORE, SALES_BY_TIME_RANGE_DATE_STORE_ITEM
from tillroll.sources.versions import VersionLog
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.upkeep import read_sales_stream, run_stream

SLOTS = 8
LANDED, RECENT = "fact_sales_landed", "fact_sales_recent"


class LandedLines:
    """All receipt lines that have arrived."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark, self.warehouse = spark, warehouse
        self.moved = VersionLog(join(warehouse.root, "moved_batches"))
        self.stored: dict[int, Observation] = {}

    def _moved_up_to(self) -> int:
        found = self.moved.latest(self.spark)
        return found[1]["batch"] if found else -1

    def _lines(self) -> DataFrame | None:
        up_to, parts = self._moved_up_to(), []
        for table, current in ((LANDED, F.col("batch_id") <= up_to), (RECENT, F.col("batch_id") > up_to)):
            if self.warehouse.exists(self.spark, table):
                parts.append(self.warehouse.read(self.spark, table).select(*FACT_SALES.columns, "batch_id").where(current))
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch, or store it again if it is a repetition. Its trading days are noted on the way."""
        self.stored = {batch_id: Observation()}
        days = F.collect_set(F.when(F.col("store_id").isNotNull(), F.col("sales_date"))).alias("days")  # calendar days
        lines = batch.select(*FACT_SALES.columns).observe(self.stored[batch_id], days)
        lines = lines.withColumns({"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % SLOTS)})
        layout = {"cluster_by": ("store_id", "item_code"), "replace_partitions": True}
        self.warehouse.write(lines, RECENT, partition_by=("sales_date", "slot"), **layout)
        if (batch_id + 1) % SLOTS == 0 and batch_id > self._moved_up_to():
            recent = self.warehouse.read(self.spark, RECENT).where(F.col("batch_id") > self._moved_up_to())
            self.warehouse.write(self.of_days(recent), LANDED, partition_by=("sales_date",), **layout)
            self.moved.commit(self.spark, {"batch": batch_id})

    def days_of(self, batch_id: int) -> list[date]:
        """The trading days that the batch added last has lines of a store for."""
        schema = T.StructType([*FACT_SALES.schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("slot", T.IntegerType())])
        recent = self.warehouse.read(self.spark, RECENT, schema).where((F.col("slot") == batch_id % SLOTS) & (F.col("batch_id") == batch_id))
        return self.stored[batch_id].get["days"] if recent.head(1) else []  # without rows, Spark observes nothing

    def of_days(self, touched: DataFrame) -> DataFrame:
        """All lines of the trading days that ``touched`` has lines of; lines without a day are one more."""
        days = touched.select(F.col("sales_date").alias("day")).distinct()
        bounds = days.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.count_if(F.col("day").isNull()).alias("undated")).first()
        inside = F.col("sales_date").between(F.lit(bounds["first"]), F.lit(bounds["last"]))  # prunes partitions
        lines = self._lines().where(inside | F.col("sales_date").isNull() if bounds.undated else inside)
        return lines.join(F.broadcast(days), F.col("sales_date").eqNullSafe(F.col("day")), "left_semi")  # one row per day


def refresh(warehouse: Warehouse, item_detail: DataFrame, fact_inventory: DataFrame, n: int, batch: DataFrame, batch_id: int) -> None:
    """Take in one batch: store it, then bring the days and months it touches up to date in all targets.

    The batch is read once, to store it. Everything else reads the columns it needs from the stored lines.
    """
    spark = batch.sparkSession
    landed = LandedLines(spark, warehouse)
    landed.add(batch, int(batch_id))
    days = landed.days_of(int(batch_id))
    months = sorted({day.replace(day=1) for day in days})
    if not months:
        return
    lines = landed.of_days(spark.createDataFrame([(day,) for day in days], "sales_date date"))
    warehouse.write(daily_store_summary(lines), SALES_BY_DATE_STORE, replace_partitions=True)
    warehouse.write(item_time_summary(lines), SALES_BY_TIME_RANGE_DATE_STORE_ITEM, replace_partitions=True)
    # The gap of a month is worked out from its summaries, so a late line does not read the month's lines again.
    span = Period(min(months), Period.month(max(months).year, max(months).month).to_date)
    touched = F.trunc("sales_date", "month").isin(months)
    stored = current_summaries(spark, warehouse).within(span)
    parts = gap_parts(stored.items.where(touched), item_detail, fact_inventory, span, n=n, monthly=True, daily=stored.daily.where(touched))
    save_gap(warehouse, parts.gap, months)


def current_summaries(spark: SparkSession, warehouse: Warehouse) -> Summaries:
    return Summaries(
        warehouse.read(spark, SALES_BY_DATE_STORE.name), warehouse.read(spark, SALES_BY_TIME_RANGE_DATE_STORE_ITEM.name)
    )


def scorecard(summaries: Summaries, gap: DataFrame) -> DataFrame:
    """Per month and store: trading days, receipts, sales, profit and how many best sellers it lacks."""
    keys = [F.trunc("sales_date", "month").alias("month"), F.col("store_id")]
    activity = summaries.daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("storeday"), F.sum("total_transaction_count").alias("tickets")
    )
    sales = summaries.items.groupBy(*keys).agg(
        F.sum(cents("sales_amount")).alias("sales_cents"), F.sum("sales_quantity").alias("sales_quantity"), F.sum(cents("profit")).alias("profit_cents")
    )
    missing = gap.groupBy(F.col("from_date").alias("month"), "store_id").agg(F.count_if(F.col("missing_item") == "missing").alias("missing_items"))
    zero = ["sales_cents", "sales_quantity", "profit_cents", "missing_items"]
    return (
        activity.join(sales, ["month", "store_id"], "left").join(missing, ["month", "store_id"], "left").fillna(0, zero)
        .withColumns({"sales_amount": from_cents("sales_cents"), "profit": from_cents("profit_cents")})
        .select("month", "store_id", "storeday", "tickets", "sales_amount", "sales_quantity", "profit", ratio("sales_amount", "storeday").alias("bpsd"),
                ratio("sales_amount", "tickets").alias("ta"), pct("profit", "sales_amount").alias("gp_pct"), "missing_items")
    )


def scorecard_stream(
    spark: SparkSession, source_dir: str, root: str, item_detail: DataFrame, fact_inventory: DataFrame, *,
    n: int = 10, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every available file and return the scorecard of all months seen."""
    warehouse = Warehouse(root)
    stream = read_sales_stream(spark, source_dir, file_glob, max_files_per_trigger)
    body = partial(refresh, warehouse, item_detail, fact_inventory, n)
    run_stream(stream, body, join(root, "_checkpoint"), "live_scorecard").awaitTermination()
    return scorecard(current_summaries(spark, warehouse), warehouse.read(spark, MISSING_ITEM_MONTHLY.name))
