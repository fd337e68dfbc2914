"""Keeping the summaries and the monthly gap current from a stream of receipt lines.

Receipt lines arrive as Parquet files in a folder and are read with
Structured Streaming. Each micro-batch is handled in ``foreachBatch``:

1. *Land.* The batch's lines are appended to the landed-lines table,
   partitioned by trading day and by batch id, with dynamic partition
   overwrite. A batch that is replayed after a failure (same batch id, same
   lines) therefore replaces its own partitions instead of adding its lines
   twice, which together with the stream checkpoint gives exactly-once
   results across stops and restarts.
2. *Refresh.* The days (or, for the gap, the months) that the batch touches
   are recomputed from all landed lines of those days, and only those day
   or month partitions of the target table are rewritten. A late line,
   dated weeks before its arrival, reopens exactly its own day or month.

Recomputing a touched day from its landed lines, rather than adding the
batch to stored totals, keeps exact distinct receipt counts without holding
every ticket id in streaming state, and makes every refresh idempotent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.period import Period
from tillroll.operators.summaries import daily_store_summary, item_time_summary
from tillroll.plans.assortment import gap_parts, save_gap
from tillroll.sources.raw import conform, trading_lines
from tillroll.sources.schemas import (
    FACT_SALES,
    MISSING_ITEM_MONTHLY,
    SALES_BY_DATE_STORE,
    SALES_BY_TIME_RANGE_DATE_STORE_ITEM,
)
from tillroll.sources.warehouse import Warehouse, shared_folder

LANDED = "fact_sales_landed"


def pipeline_root(spark: SparkSession, name: str, source: str) -> str:
    """A pipeline's own folder in the shared folder, one per source folder."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark).rstrip('/')}/tillroll_streams/{name}-{tag}"


def read_sales_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The receipt-line files that ``file_glob`` names in a folder, as a stream, oldest file first.

    A name may also be that of a table written by Spark, a folder of files.
    """
    # A stream takes a plain path for a folder. As a pattern, a name stands for a file or a folder.
    pattern = file_glob if set("*?[{") & set(file_glob) else f"[{file_glob[0]}]{file_glob[1:]}"
    path = f"{source_dir.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return conform(reader.parquet(path), FACT_SALES)


def land_batch(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> Observation:
    """Write one micro-batch into the landed-lines table, replacing a replay of it.

    Its trading days, and those with lines of a store, are observed on the way, so that nothing needs to read
    the batch again.
    """
    landed, store_day = Observation(), F.when(F.col("store_id").isNotNull(), F.col("sales_date"))
    observed = lines.observe(landed, F.collect_set("sales_date").alias("days"), F.collect_set(store_day).alias("store_days"))
    warehouse.write(
        observed.withColumn("batch_id", F.lit(int(batch_id)).cast("long")),
        LANDED,
        partition_by=("sales_date", "batch_id"),
        cluster_by=("store_id", "item_code"),
        replace_partitions=True,
    )
    return landed


def landed_lines(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return warehouse.read(spark, LANDED).select(*FACT_SALES.columns)


def touched_days(batch: DataFrame, landed: Observation) -> tuple[DataFrame, object, object]:
    """The distinct trading days observed when the batch landed, and their min and max (for pruning)."""
    found = landed.get["days"] if batch.head(1) else []  # without rows, Spark observes nothing
    days = batch.sparkSession.createDataFrame([(day,) for day in found], "sales_date date")
    return days, min(found, default=None), max(found, default=None)


def lines_of_days(spark: SparkSession, warehouse: Warehouse, days: DataFrame, lo, hi) -> DataFrame:
    """All landed lines of the given days; the bounds prune day partitions."""
    return (
        landed_lines(spark, warehouse)
        .where(F.col("sales_date").between(F.lit(lo), F.lit(hi)))
        .join(F.broadcast(days), "sales_date", "left_semi")
    )


def refresh_daily_summary(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """foreachBatch body: land, then rewrite the touched days of sales_by_date_store."""
    spark = batch.sparkSession
    days, lo, hi = touched_days(batch, land_batch(warehouse, batch, batch_id))
    if lo is None:
        return
    lines = lines_of_days(spark, warehouse, days, lo, hi)
    warehouse.write(daily_store_summary(lines), SALES_BY_DATE_STORE, replace_partitions=True)


def refresh_item_summary(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """foreachBatch body: land, then rewrite the touched days of the item summary."""
    spark = batch.sparkSession
    days, lo, hi = touched_days(batch, land_batch(warehouse, batch, batch_id))
    if lo is None:
        return
    lines = lines_of_days(spark, warehouse, days, lo, hi)
    warehouse.write(item_time_summary(lines), SALES_BY_TIME_RANGE_DATE_STORE_ITEM, replace_partitions=True)


def refresh_monthly_gap(
    warehouse: Warehouse, item_detail: DataFrame, fact_inventory: DataFrame, n: int, order: str,
    batch: DataFrame, batch_id: int,
) -> None:
    """foreachBatch body: land, then recompute the gap of every touched month."""
    spark = batch.sparkSession
    landed = land_batch(warehouse, batch, batch_id)
    months = sorted({day.replace(day=1) for day in landed.get["store_days"]}) if batch.head(1) else []  # without rows, Spark observes nothing
    if not months:
        return
    period = Period(months[0], Period.month(months[-1].year, months[-1].month).to_date)
    lines = trading_lines(landed_lines(spark, warehouse), period).where(F.trunc("sales_date", "month").isin(months))
    days = lines.select("sales_date", "store_id").distinct().persist()  # one row per store-day, read for the ranks and for the grid
    try:
        gap = gap_parts(lines, item_detail, fact_inventory, period, n=n, order=order, monthly=True, daily=days).gap
        save_gap(warehouse, gap, months)
    finally:
        days.unpersist()


def run_stream(
    stream: DataFrame, body: Callable[[DataFrame, int], None], checkpoint: str, name: str,
    available_now: bool = True, processing_time: str | None = None,
):
    """Start the stream with its checkpoint; ``available_now`` processes what is
    there and stops, otherwise it runs on a processing-time trigger. The body
    should read its batch only once, since each read goes back to the files."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(body)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def daily_summary_stream(
    spark: SparkSession, source_dir: str, root: str, *, file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every available file and return the up-to-date daily summary."""
    warehouse = Warehouse(root)
    stream = read_sales_stream(spark, source_dir, file_glob, max_files_per_trigger)
    q = run_stream(
        stream, partial(refresh_daily_summary, warehouse), f"{root}/_checkpoint", "daily_summary"
    )
    q.awaitTermination()
    return warehouse.read(spark, SALES_BY_DATE_STORE.name)


def item_summary_stream(
    spark: SparkSession, source_dir: str, root: str, *, file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every available file and return the up-to-date item summary."""
    warehouse = Warehouse(root)
    stream = read_sales_stream(spark, source_dir, file_glob, max_files_per_trigger)
    q = run_stream(
        stream, partial(refresh_item_summary, warehouse), f"{root}/_checkpoint", "item_summary"
    )
    q.awaitTermination()
    return warehouse.read(spark, SALES_BY_TIME_RANGE_DATE_STORE_ITEM.name)


def monthly_gap_stream(
    spark: SparkSession, source_dir: str, root: str, item_detail: DataFrame, fact_inventory: DataFrame, *,
    n: int = 10, order: str = "best", file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every available file and return the gap of every month seen."""
    warehouse = Warehouse(root)
    stream = read_sales_stream(spark, source_dir, file_glob, max_files_per_trigger)
    body = partial(refresh_monthly_gap, warehouse, item_detail, fact_inventory, n, order)
    q = run_stream(stream, body, f"{root}/_checkpoint", "monthly_gap")
    q.awaitTermination()
    return warehouse.read(spark, MISSING_ITEM_MONTHLY.name)
