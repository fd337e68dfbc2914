"""Mixing sources to target weights.

Every document gets a hash-random key. Within a source, documents are ordered by that key;
a prefix sum of their word counts says where each document starts, and the source is cut at
its budget. A budget above the source's size repeats the whole source first.

The prefix sum is distributed: keys are split into fixed ranges, each range is summed on its
own, and only the sums of the ranges are accumulated per source. A source that holds a third
of all documents is therefore spread over all ranges, never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.joins import join_null_safe
from tillroll.llm.shared import settled, word_count

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
KEY_RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take per source, from one row (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn. The targets share the
    total size by weight; a target stops at ``max_epochs`` times its source's size and the
    excess is shared again by weight. That fixed point is ``min(cap, weight * level)``, where
    ``level`` is the largest value of (total - caps already filled) / weights still open over
    the sources sorted by cap / weight.
    """
    if max_epochs < 1 or not weights or min(weights) <= 0:
        raise ValueError("weights must be positive and max_epochs at least 1")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still_open = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn("level", (F.sum("source_size").over(everything) - filled) / still_open)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def mixture(
    docs: DataFrame, ident: str = "doc_id", source: str = "source", text: str = "text",
    weights=WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0,
) -> DataFrame:
    """Words that the mix takes of every document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (its words), ``source_size``,
    ``target`` (of its source) and ``taken`` (words taken, repeats counted). A source's taken
    words equal its target rounded to a whole number; the one document at the cut is taken in part.
    Null and empty texts have size 0 and nothing taken. A null source is a source of its own.
    Rows with equal ids are ordered by size; ties beyond that are equal rows. No rows give no rows.
    """
    key = F.xxhash64(F.lit(seed), F.col(ident))
    rows = settled(
        docs.select(
            F.col(ident).alias("doc_id"), F.col(source).cast("string").alias("source"),
            word_count(F.col(text)).alias("size"), key.alias("key"),
            F.shiftright(key, 64 - KEY_RANGE_BITS).alias("key_range"),
        ),
        "mixture",
    )
    ranges = rows.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("source", "key_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    plan = join_null_safe(offsets, targets, ["source"]).withColumn("budget", F.round("target").cast("long"))
    inside = Window.partitionBy("source", "key_range").orderBy("key", "doc_id", "size")
    start = F.col("offset") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0).cast("long")
    return (
        join_null_safe(rows, plan, ["source", "key_range"])
        .withColumn("start", start)
        .withColumn("epochs", epochs)
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size"))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.col("epochs") * F.col("size")
             + F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start")))).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, ident: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Texts stay whole: the document at a source's cut is kept when at least half of it fits the
    budget. Documents without words have nothing to take and are left out. Ids should be
    unique; rows that share an id are all kept as often as the most taken of them.
    """
    taken = mixture(docs, ident, source, text, **options)
    copies = (
        taken.where(F.col("taken") > 0)
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("__copies"))
    )
    repeated = docs.join(copies, docs[ident].eqNullSafe(copies["__id"]))
    return repeated.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies")))).select(*docs.columns)
