"""Exact deduplication with a stream and disk-backed state.

Documents arrive as Parquet files and are read with Structured Streaming. For every digest of
a normalised text, the state (RocksDB on disk, without expiry) retains the document to keep, a
locator of its content (file and row) and the number of copies seen. A later run with the same
state folder reads only files it has not seen. A document whose digest is known counts as a copy
only after its full text has been compared with the text at the keeper's locator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import lower_ascii

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition reserves disk for its logs
}


def _located(documents: DataFrame, ident: str, text: str, digest) -> DataFrame:
    """Id, normalised text, its digest and the locator of each row of a file source."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return documents.select(
        F.col(ident).alias("doc_id"), lower_ascii(F.col(text)).alias("content"), place.alias("place")
    ).withColumn("digest", digest(F.col("content")))


def sha256(content):
    """SHA-256 of a text's UTF-8 bytes as 64 lower-case hex digits."""
    return F.sha2(content, 256)


def update_ledger(
    spark: SparkSession, path: str, state: str, ident: str = "doc_id", text: str = "text", digest=sha256,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Feed the unseen files under ``path`` into the keyed state and return the state:
    one row (digest, keeper, place, copies) per distinct digest."""
    session = spark.newSession()  # does not take over settings made at run time
    partitions = {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}
    for name, value in (STATE_SETTINGS | partitions).items():
        session.conf.set(name, value)
    parent, _, name = path.rstrip("/").rpartition("/")
    stream = (
        session.readStream.schema(spark.read.parquet(path).schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(f"{parent}/{{{name}}}")  # a glob may name one file or a folder; a plain path only a folder
    )
    seen = (
        _located(stream, ident, text, digest)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "place")).alias("keeper"), F.count(F.lit(1)).alias("copies"))
    )
    query = (
        seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    held = session.read.format("statestore").load(state).select("key.*", "value.*")
    digest_name, keeper, copies = held.columns
    return held.select(
        F.col(digest_name).alias("digest"), F.col(f"{keeper}.doc_id").alias("keeper"),
        F.col(f"{keeper}.place").alias("keeper_place"), F.col(copies).alias("copies"),
    )


def exact_copies(
    spark: SparkSession, path: str, state: str, ident: str = "doc_id", text: str = "text", digest=sha256,
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null equals empty. The row with the
    largest id of a group stays, a null id counting as the smallest; of rows that share that id
    the last located one stays. A text that only shares its digest with the keeper differs from
    it in the comparison and stays as a group of one. A table without rows gives none.
    """
    ledger = update_ledger(spark, path, state, ident, text, digest)
    rows = _located(spark.read.parquet(path), ident, text, digest)
    known = rows.join(ledger, "digest")
    keepers = (
        known.where((F.col("copies") > 1) & (F.col("place") == F.col("keeper_place")))
        .select("digest", F.col("content").alias("keeper_content"))
    )
    same = (F.col("copies") == 1) | (F.col("content") == F.col("keeper_content"))
    return known.join(keepers, "digest", "left").select(
        "doc_id",
        F.when(same, F.col("keeper")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.when(same, F.col("copies")).otherwise(1).cast("long").alias("group_size"),
        (~same | (F.col("place") == F.col("keeper_place"))).alias("kept"),
        sha256(F.col("content")).alias("text_sha256"),
    )
