"""Loading jobs: raw inputs into the warehouse, the two summaries, the
write-audit-publish of the star schema, quarantine of bad receipt lines and
the merge of a re-sent batch of recent trading days.

Every write replaces: a whole table, or (for incremental jobs) only the day
partitions of the written rows. A rerun therefore never appends twice. A task
or executor lost halfway is retried by Spark, and a job that fails leaves the
rows before it in force.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.quality import classify_sales_lines
from tillroll.operators.summaries import daily_store_summary, item_time_summary
from tillroll.sources.files import join, remove_made, was_made, write_text
from tillroll.sources.raw import conform
from tillroll.sources.schemas import (
    FACT_SALES,
    SALES_BY_DATE_STORE,
    SALES_BY_TIME_RANGE_DATE_STORE_ITEM,
    STAR_TABLES,
    SUMMARY_TABLES,
    TableSpec,
)
from tillroll.sources.versions import VersionLog
from tillroll.sources.warehouse import Warehouse, read_rows

QUARANTINE = TableSpec(
    "fact_sales_quarantine",
    "Receipt lines that break a declared rule, each with the first rule it breaks.",
    T.StructType([
        *FACT_SALES.schema.fields,
        T.StructField("reason", T.StringType(), True, metadata={"comment": "First rule the line breaks"}),
    ]),
    required=("reason",),
    partition_by=(),
    cluster_by=("reason",),
)


def load_table(warehouse: Warehouse, raw: DataFrame, table: str) -> DataFrame:
    """Conform raw rows to ``table``'s schema, replace the table, read it back.

    Rows are kept exactly as sent (no trimming, re-casing or de-duplication).
    """
    warehouse.write(conform(raw, table), table)
    return warehouse.read(raw.sparkSession, table)


def build_summaries(warehouse: Warehouse, fact_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuild both day-partitioned summaries from all receipt lines.

    The item summary has nearly as many rows as there are lines. They are shuffled once, by day, which serves
    both the grouping and the table's layout.
    """
    spark = fact_sales.sparkSession
    warehouse.write(daily_store_summary(fact_sales), SALES_BY_DATE_STORE)
    warehouse.write(item_time_summary(fact_sales.repartition("sales_date")), SALES_BY_TIME_RANGE_DATE_STORE_ITEM, gathered=True)
    return (
        warehouse.read(spark, SALES_BY_DATE_STORE.name),
        warehouse.read(spark, SALES_BY_TIME_RANGE_DATE_STORE_ITEM.name),
    )


# --- write, audit, publish --------------------------------------------------------

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_violations", T.LongType()),
    T.StructField("published", T.BooleanType()),
])

PUBLISH_REQUIRED = {
    **{name: spec.required for name, spec in STAR_TABLES.items()},
    SALES_BY_TIME_RANGE_DATE_STORE_ITEM.name: tuple(
        c for c in SALES_BY_TIME_RANGE_DATE_STORE_ITEM.columns if c != "time_range"
    ),
}


def _audit(df: DataFrame, required) -> DataFrame:
    nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in required])
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count"), nulls.cast("long").alias("null_violations"))


@dataclass(frozen=True)
class PublishResult:
    report: DataFrame
    published: bool
    version: int | None


def _parts(entry: str | list[dict]) -> list[dict]:
    """The folders that make up a table of a version, each with the days of it that do not count."""
    return [{"folder": entry, "without": []}] if isinstance(entry, str) else entry


def _without_days(parts: list[dict], days: list[str]) -> list[dict]:
    return [{**part, "without": sorted({*part["without"], *days})} for part in parts]


def _contents_by_day(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Per day (null: one more) the number of rows and the sums of both halves of a 64-bit hash of each row."""
    columns = [F.col(f.name).cast(f.dataType) for f in table.schema.fields]
    hashed = rows.select(F.col(table.partition_by[0]).alias("day"), F.xxhash64(*columns, *(c.isNull() for c in columns)).alias("hash"))
    return hashed.groupBy("day").agg(F.struct(
        F.count(F.lit(1)), F.sum(F.shiftright("hash", 32)), F.sum(F.col("hash").bitwiseAND(F.lit(2**32 - 1)))
    ).alias("contents"))


@dataclass(frozen=True)
class PublishedStar:
    """The star tables as published under one namespace, opened by name.

    Every publication is a version of its own with all six tables. A reader keeps the version that it
    opened while others are published. Versions may share the files of days that are the same in both.
    """

    warehouse: Warehouse
    namespace: str = "star"

    MOST_PARTS = 8  # a table in more folders than this is written anew

    @property
    def root(self) -> str:
        return join(self.warehouse.root, self.namespace)

    @property
    def _log(self) -> VersionLog:
        return VersionLog(self.root)

    def versions(self, spark: SparkSession) -> list[int]:
        """The numbers of all versions kept, oldest first."""
        return list(self._log.all(spark))

    def _rows(self, spark: SparkSession, table: str, parts: list[dict]) -> DataFrame:
        def rows(part):
            found = read_rows(spark, join(self.root, part["folder"]), table)
            if not part["without"]:
                return found
            day = F.col(STAR_TABLES[table].partition_by[0])
            return found.where(~F.coalesce(day.isin([date.fromisoformat(d) for d in part["without"]]), F.lit(False)))

        return reduce(DataFrame.unionByName, map(rows, parts))

    def open(self, spark: SparkSession, version: int | None = None) -> dict[str, DataFrame]:
        """The tables of a version by name, by default of the latest one."""
        latest = self._log.latest(spark)
        if latest is None:
            raise LookupError(f"nothing is published under {self.root}")
        content = latest[1] if version is None else self._log.read(spark, version)
        return {table: self._rows(spark, table, _parts(content[table])) for table in STAR_TABLES}

    def remove(self, spark: SparkSession, version: int) -> None:
        """Remove an old version that this process published; the latest one stays, and so do files that others share."""
        folders = lambda content: {part["folder"] for table in STAR_TABLES for part in _parts(content[table])}
        own = folders(self._log.read(spark, version))
        if version == self._log.latest(spark)[0]:
            raise ValueError(f"version {version} is the one in force")
        self._log.retire(spark, version)
        shared = set().union(*map(folders, self._log.all(spark).values()))
        for folder in sorted(own - shared):
            if was_made(join(self.root, folder)):
                remove_made(spark, join(self.root, folder))

    def stage(self) -> Warehouse:
        """A new folder for the tables of the next version."""
        return Warehouse(join(self.root, f"v_{uuid.uuid4().hex[:12]}"))

    def unchanged(self, spark: SparkSession, rows: DataFrame, table: TableSpec) -> tuple[list[date], list[str]] | None:
        """Which days of ``rows`` are the same in the latest version's table, and which differ or are gone.

        Null if the table is better written anew: there is no version whose summaries were built from its lines,
        most days differ, rows have no day, or the table already lies in many folders."""
        latest = self._log.latest(spark)
        if latest is None or not latest[1].get("summaries_built") or len(_parts(latest[1][table.name])) >= self.MOST_PARTS:
            return None
        before = _contents_by_day(self._rows(spark, table.name, _parts(latest[1][table.name])), table).withColumnRenamed("contents", "before")
        both = _contents_by_day(rows, table).withColumnRenamed("day", "today").join(before, F.col("today").eqNullSafe(F.col("day")), "full")
        days = both.select(F.coalesce("today", "day").alias("day"), F.col("contents").eqNullSafe(F.col("before")).alias("same")).collect()  # calendar days
        same = [row.day for row in days if row.same]
        if any(row.day is None for row in days) or 2 * len(same) < len(days):
            return None
        return same, [row.day.isoformat() for row in days if not row.same]

    def publish(
        self, spark: SparkSession, staged: Warehouse, changed: dict[str, list[str]] | None = None, summaries_built: bool = False,
    ) -> PublishResult:
        """Audit the tables (row counts, and nulls in required columns) and publish all or none.

        One file puts all of them in force. If any is not clean, what was staged is removed and the version
        before stays the latest. Of the tables in ``changed`` only those days are staged; all others are the latest
        version's.
        """
        folders = {name: staged.path(spark, name) for name in STAR_TABLES}
        content = {name: folder[len(self.root) + 1 :] for name, folder in folders.items()}
        for name, days in (changed or {}).items():
            kept = _without_days(_parts(self._log.latest(spark)[1][name]), days)
            content[name] = [*kept, *(_parts(content[name]) if days else [])]
        audits = [
            _audit(self._rows(spark, name, _parts(content[name])), PUBLISH_REQUIRED[name]).select(F.lit(name).alias("table_name"), "*")
            for name in STAR_TABLES
        ]
        rows = reduce(DataFrame.unionByName, audits).collect()
        ok = all(row.null_violations == 0 for row in rows)
        version = None
        if ok:
            version = self._log.commit(spark, {**content, "summaries_built": summaries_built})
            absolute = lambda entry: join(self.root, entry) if isinstance(entry, str) else [{**part, "folder": join(self.root, part["folder"])} for part in entry]
            published = {name: absolute(entry) for name, entry in content.items()}
            write_text(spark, join(self.root, "_published.json"), json.dumps(published, sort_keys=True))  # for other tools
        else:
            for folder in folders.values():
                remove_made(spark, folder)
        report = spark.createDataFrame([(r.table_name, r.row_count, r.null_violations, ok) for r in rows], REPORT_SCHEMA)
        return PublishResult(report, ok, version)


def publish_star(warehouse: Warehouse, star: dict[str, DataFrame], namespace: str = "star", share_days: bool = False) -> PublishResult:
    """Write the six star tables and publish them together, or none of them.

    Without summaries in ``star``, both are built from its receipt lines as stored: sorted by day, store and
    item, they take less room in a shuffle. With ``share_days``, days whose rows are the same as in the latest version
    are not written again, and summaries are built for the other days only; the new version shares those files.
    """
    published = PublishedStar(warehouse, namespace)
    staged, spark = published.stage(), next(iter(star.values())).sparkSession
    build, changed = not SUMMARY_TABLES.keys() & star.keys(), {}
    for name, df in star.items():
        spec = STAR_TABLES[name]
        found = published.unchanged(spark, df, spec) if share_days and build and spec.partition_by else None
        if found:
            same, changed[name] = found
            df = df.where(~F.col(spec.partition_by[0]).isin(same))
        staged.write(df, name)
    if build:
        build_summaries(staged, staged.read(spark, FACT_SALES.name))
        if FACT_SALES.name in changed:
            changed |= dict.fromkeys(SUMMARY_TABLES, changed[FACT_SALES.name])
    return published.publish(spark, staged, changed, summaries_built=build)


# --- quarantine -------------------------------------------------------------------

def quarantine_sales_lines(
    warehouse: Warehouse, fact_sales: DataFrame, store_detail: DataFrame, item_detail: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into accepted (table fact_sales) and quarantined ones.

    Both tables are replaced on every run. Returns (accepted, quarantined)
    as read back from the warehouse.
    """
    spark = fact_sales.sparkSession
    classified = classify_sales_lines(conform(fact_sales, FACT_SALES), store_detail, item_detail)
    warehouse.write(classified.where(F.col("reason").isNull()).drop("reason"), FACT_SALES)
    warehouse.write(classified.where(F.col("reason").isNotNull()), QUARANTINE)
    return (
        warehouse.read(spark, FACT_SALES.name),
        warehouse.read(spark, QUARANTINE.name, schema=QUARANTINE.schema),
    )


# --- restated days ----------------------------------------------------------------

def merge_restated_days(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge a re-sent batch whose days replace those days of the sales fact.

    Both summaries are then recomputed for exactly those days from the merged fact. A day that is
    left without summary rows loses its old ones. Lines without a date restate no day: those
    already loaded stay, and those of the batch are not merged, since a second run would double
    them (``quarantine_sales_lines`` keeps such lines with their reason). Running the same merge
    twice gives the same tables. Returns the daily summary after the merge.
    """
    spark = batch.sparkSession
    batch = conform(batch, FACT_SALES).where(F.col("sales_date").isNotNull())
    days = [row.sales_date for row in batch.select("sales_date").distinct().collect()]  # calendar days
    if days:
        warehouse.replace(batch, FACT_SALES, days)
        restated = warehouse.read(spark, FACT_SALES.name).where(F.col("sales_date").isin(days))
        warehouse.replace(daily_store_summary(restated), SALES_BY_DATE_STORE, days)
        warehouse.replace(item_time_summary(restated), SALES_BY_TIME_RANGE_DATE_STORE_ITEM, days)
    return warehouse.read(spark, SALES_BY_DATE_STORE.name)


def first_load(warehouse: Warehouse, fact_sales: DataFrame) -> None:
    """Load the sales fact and build both summaries from it."""
    warehouse.write(conform(fact_sales, FACT_SALES), FACT_SALES)
    build_summaries(warehouse, warehouse.read(fact_sales.sparkSession, FACT_SALES.name))
