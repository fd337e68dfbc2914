"""A path-based warehouse of Parquet tables.

Each table is a folder under the warehouse root. Fact and summary tables are
partitioned by day. A day is one file, or several of the session's target size,
each sorted on the table's cluster keys, so its min/max statistics let scans skip
row groups by store or item.

Replacing a whole table writes its rows to a new folder and then puts that folder in
force as the table's next version, so a write that fails leaves the old rows readable,
and a reader that has opened the old version keeps it. Incremental jobs replace only
the partitions present in the written rows (dynamic partition overwrite) together with
those the caller names as replaced, so a rerun of a day or a month never appends twice
and leaves nothing stale.

The root is any Hadoop-compatible URI shared by the cluster (HDFS, object
store, or a local folder in tests).
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.files import join, made, path_exists, read_text, remove_made, was_made, write_text
from tillroll.sources.schemas import ALL_TABLES, TableSpec
from tillroll.sources.versions import VersionLog


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` of the session.

    On a cluster the setting must be given (a folder every executor sees).
    A local-mode session without it gets a fresh folder of its own, set as
    its checkpoint folder, since there the one machine is the whole cluster.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


@contextmanager
def _unmerged_tasks(spark: SparkSession) -> Iterator[None]:
    """While a day-partitioned table is written, keep its small tasks apart: merged into one, they
    would write hundreds of day folders in turn."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def default_warehouse_root(spark: SparkSession) -> str:
    """The warehouse root the jobs use unless told otherwise."""
    return join(shared_folder(spark), "tillroll_warehouse")


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under one root folder."""

    root: str

    def _log(self, table: str) -> VersionLog:
        return VersionLog(join(self.root, table))

    def version(self, spark: SparkSession, table: str) -> int | None:
        """The number of the table's version in force, or null if there is no such table."""
        found = self._log(table).latest(spark)
        return found and found[0]

    def exists(self, spark: SparkSession, table: str) -> bool:
        return self.version(spark, table) is not None

    def path(self, spark: SparkSession, table: str) -> str:
        """The folder that holds the table's rows."""
        found = self._log(table).latest(spark)
        if found is None:
            raise LookupError(f"{self.root} has no table {table}")
        return join(self.root, table, found[1]["data"])

    def write(
        self,
        df: DataFrame,
        table: str | TableSpec,
        *,
        partition_by: tuple[str, ...] | None = None,
        cluster_by: tuple[str, ...] | None = None,
        replace_partitions: bool = False,
        gathered: bool = False,
    ) -> str:
        """Write ``df`` as a table; returns the folder of its rows.

        ``replace_partitions=True`` replaces only the partitions that ``df``
        has rows for; otherwise the whole table is replaced. ``gathered=True`` says
        that each day's rows are in one task already, so they are not shuffled again.
        """
        spec = ALL_TABLES.get(table) if isinstance(table, str) else table
        name = table if isinstance(table, str) else table.name
        if partition_by is None:
            partition_by = spec.partition_by if spec else ()
        if cluster_by is None:
            cluster_by = spec.cluster_by if spec else ()
        layout = [*partition_by, *cluster_by]
        if gathered:
            df = df.sortWithinPartitions(*layout)
        elif partition_by and not (spec and spec.ordered):
            # Each day goes to one task. Adaptive execution splits those above its target size,
            # so a large day becomes several files of that size, each sorted on the cluster keys.
            df = df.hint("rebalance", *partition_by).sortWithinPartitions(*layout)
        elif layout:
            df = df.repartitionByRange(*layout).sortWithinPartitions(*layout)
        spark = df.sparkSession
        kept = replace_partitions and self.exists(spark, name)
        data = f"data-{uuid.uuid4().hex[:12]}"
        target = self.path(spark, name) if kept else made(join(self.root, name, data))
        writer = df.write.option("compression", "zstd")  # a third smaller than the default
        if kept:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with _unmerged_tasks(spark) if partition_by else nullcontext():
            writer.parquet(target)
        if spec is not None:
            describe = {
                "table": spec.name,
                "description": spec.description,
                "partitioned_by": list(partition_by),
                "clustered_by": list(cluster_by),
                "columns": {f.name: f.metadata.get("comment", "") for f in spec.schema.fields},
            }
            write_text(spark, join(target, "_table.json"), json.dumps(describe, indent=1))
        if not kept:
            self._log(name).commit(spark, {"data": data})
        return target

    def replace(self, df: DataFrame, table: TableSpec, values: list) -> None:
        """Replace the partitions of ``values`` (days or months) with the rows of ``df``.

        A partition without rows in ``df`` is emptied; rows of other partitions, and rows
        without a value there (null), stay as they are and are not taken from ``df``.
        """
        spark, column = df.sparkSession, table.partition_by[0]
        written = Observation()
        rows = df.where(F.col(column).isin(values)).observe(written, F.collect_set(column).alias("values"))  # one per day at most
        self.write(rows, table, replace_partitions=True)
        empty = spark.createDataFrame([], T.StructType([f for f in table.schema.fields if f.name != column]))
        for value in set(values) - set(written.get["values"]):
            partition = join(self.path(spark, table.name), f"{column}={value}")
            if path_exists(spark, partition):
                empty.write.mode("overwrite").parquet(partition)

    def drop_superseded(self, spark: SparkSession, table: str) -> None:
        """Delete the versions of a table that are no longer in force, of those this process wrote."""
        versions = self._log(table).all(spark)
        for number in list(versions)[:-1]:
            data = join(self.root, table, versions[number]["data"])
            if was_made(data):
                self._log(table).retire(spark, number)
                remove_made(spark, data)

    def describe(self, spark: SparkSession, table: str) -> dict:
        """The table's description and column comments written beside it."""
        return json.loads(read_text(spark, join(self.path(spark, table), "_table.json")))

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read the version of a table that is in force, in its declared column order."""
        return read_rows(spark, self.path(spark, table), table, schema)


def read_rows(spark: SparkSession, folder: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder of a table's rows in the declared column order."""
    spec = ALL_TABLES.get(table)
    schema = schema or (spec.schema if spec else None)
    if schema is None:
        return spark.read.parquet(folder)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
