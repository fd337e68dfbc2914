"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.warehouse import shared_folder

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bucket_of(ident: Column, modulus: int) -> Column:
    """The id's CRC-32 (of its decimal text) modulo ``modulus``: a split of the documents
    that never changes between runs. A null id falls in bucket 0."""
    return F.coalesce(F.crc32(ident.cast("string").cast("binary")) % modulus, F.lit(0))


def run_folder(spark, label: str) -> str:
    """A new folder in the cluster's shared folder, unique to this call."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back, so several
    readers, or a retry after a lost executor, do not compute it again."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, size: int, ident: str, within: str) -> DataFrame:
    """At most ``size`` rows for every value of ``within``, chosen by a hash of ``ident``.

    Rows are counted first, so that each value passes only about twice what it needs on to the
    task that makes the exact cut, however many rows it has. The values are classes to learn, few
    enough for one model, so their counts are sent to all tasks. The column ``turn`` numbers the rows kept, from 1.
    """
    chance = F.xxhash64(ident) / F.lit(2.0**64) + 0.5
    counts = rows.groupBy(within).agg(F.count(F.lit(1)).alias("rows"))
    likely = rows.join(F.broadcast(counts), within).where(chance * F.col("rows") <= 2 * size + 50).drop("rows")
    turn = F.row_number().over(Window.partitionBy(within).orderBy(F.xxhash64(ident), *rows.columns))
    return likely.withColumn("turn", turn).where(F.col("turn") <= size)
