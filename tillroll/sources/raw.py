"""Reading raw inputs into their fixed schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.period import Period
from tillroll.sources.schemas import ALL_TABLES, FACT_SALES, TableSpec


def spec(table: str | TableSpec) -> TableSpec:
    return table if isinstance(table, TableSpec) else ALL_TABLES[table]


def conform(df: DataFrame, table: str | TableSpec) -> DataFrame:
    """Select a table's columns in schema order, cast to their types.

    Values are kept as sent. A column missing from the input is an error,
    unless the table declares a default for it (then every row takes it).
    Column descriptions travel in the field metadata.
    """
    t = spec(table)
    present = set(df.columns)
    cols = []
    for f in t.schema.fields:
        if f.name in present:
            c = F.col(f.name).cast(f.dataType)
        elif f.name in t.defaults:
            c = F.lit(t.defaults[f.name]).cast(f.dataType)
        else:
            raise ValueError(f"{t.name}: input has no column {f.name!r}")
        cols.append(c.alias(f.name, metadata=f.metadata))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, table: str | TableSpec) -> DataFrame:
    """Read a raw Parquet input and conform it to its table schema."""
    return conform(spark.read.parquet(path), table)


@dataclass(frozen=True)
class Star:
    """The four input tables of the star schema, conformed."""

    store_detail: DataFrame
    item_detail: DataFrame
    fact_sales: DataFrame
    fact_inventory: DataFrame


def read_star(spark: SparkSession, directory: str) -> Star:
    """Read ``<directory>/<table>.parquet`` for the four inputs."""

    def one(name: str) -> DataFrame:
        return read_raw(spark, os.path.join(directory, f"{name}.parquet"), name)

    return Star(one("store_detail"), one("item_detail"), one("fact_sales"), one("fact_inventory"))


def sales_in_period(fact_sales: DataFrame, period: Period | None) -> DataFrame:
    """Receipt lines of one period, all columns unchanged.

    The sales fact is the largest table, so a read without a date range is
    refused before any plan is built. The literal bounds reach the scan as a
    partition filter on a day-partitioned table, or a row-group filter on a
    flat file.
    """
    if period is None:
        raise ValueError("a read of fact_sales needs a date range (Period)")
    if not isinstance(period, Period):
        raise TypeError("period must be a Period")
    return fact_sales.where(period.contains("sales_date"))


def trading_lines(fact_sales: DataFrame, period: Period) -> DataFrame:
    """Period lines that name a day and a store: the input of every KPI."""
    return sales_in_period(fact_sales, period).where(F.col("store_id").isNotNull())


def sales_schema_columns() -> list[str]:
    return FACT_SALES.columns
