"""Groups of spelling variants: every frequent word with the commoner word it is likely meant to be.

Two words are near when one letter inserted, deleted or replaced turns one into the other. They are
found without comparing words. Each beginning of a word is a node of a trie, and each ending a node of
the trie of reversed words. A word read up to position i and on from i + 1 is a pair (prefix node,
suffix node) that skips a letter:

- words with the same skipping pair differ in the skipped letter alone;
- a word whose whole pair (prefix node i, suffix node i) equals a skipping pair of another lacks its
  skipped letter.

Words that share a pair have equal letters everywhere else, so there are never more of them than there
are letters, however common a beginning or ending is. A node's number is worked out from its parent's
number and its letter, so all tasks number nodes alike without a shared table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import MIX, mixed
from tillroll.llm.shared import lower_ascii, settled

LETTERS = r"[A-Za-zÀ-ÿ]+"
BATCH_LETTERS = 1 << 20
PAIRS = "prefix long, suffix long, order long, letter int, first boolean"


def words_of(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, word) per run of letters, A-Z lower-cased. A null text has none."""
    runs = F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(LETTERS), F.lit(0)))
    return docs.select(F.col(ident).alias("doc_id"), runs.alias("word"))


def _nodes(letters: np.ndarray) -> np.ndarray:
    """Numbers of the nodes on the way through a trie, one row per word and one column more than letters."""
    nodes = np.zeros((letters.shape[0], letters.shape[1] + 1), np.uint64)
    for k in range(letters.shape[1]):
        nodes[:, k + 1] = mixed((nodes[:, k] + letters[:, k] + np.uint64(1)) * MIX)
    return nodes


def _pairs(batches):
    """Every word's pairs of nodes: ``letter`` is the skipped one, or -1 where none is. Of equal letters
    in a row only the ``first`` counts as left out, since leaving out any of them gives the same word."""
    for batch in batches:
        words, orders = batch.column("word").to_pylist(), batch.column("order").to_numpy()
        lengths = np.array([len(word) for word in words])
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            for part in np.array_split(own, len(own) * length // BATCH_LETTERS + 1):
                if not len(part):
                    continue
                text = "".join(words[k] for k in part.tolist())
                letters = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, length).astype(np.uint64)
                prefix, suffix = _nodes(letters), _nodes(letters[:, ::-1])[:, ::-1]
                first = np.ones(letters.shape, bool)
                first[:, 1:] = letters[:, 1:] != letters[:, :-1]
                columns = [
                    np.hstack([prefix, prefix[:, :-1]]).view(np.int64), np.hstack([suffix, suffix[:, 1:]]).view(np.int64),
                    np.repeat(orders[part, None], 2 * length + 1, axis=1),
                    np.hstack([np.full(prefix.shape, -1, np.int32), letters.astype(np.int32)]),
                    np.hstack([np.zeros(prefix.shape, bool), first]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in columns], ["prefix", "suffix", "order", "letter", "first"])


def near_words(words: DataFrame) -> DataFrame:
    """(order, n_near, nearest) for each word with near words, from one row (word, order) per distinct
    word: how many there are and the lowest ``order`` among them."""
    skipping, order = F.col("letter") >= 0, F.col("order")
    sharing = (
        words.select("word", "order").mapInArrow(_pairs, PAIRS).groupBy("prefix", "suffix")
        .agg(
            F.max(F.when(~skipping, order)).alias("whole"),
            F.collect_list(F.when(skipping, F.struct("order", "first"))).alias("skips"),  # at most one per letter
        )
        .where((F.size("skips") > 1) | (F.col("whole").isNotNull() & (F.size("skips") > 0)))
    )
    least = lambda members: F.array_min(F.transform(members, lambda m: m["order"]))
    others = sharing.withColumns({
        "lacking": F.filter("skips", lambda m: m["first"] & F.col("whole").isNotNull()),
        "least": least(F.col("skips")),
    }).withColumn("second", least(F.filter("skips", lambda m: m["order"] != F.col("least"))))

    def found(member: Column) -> Column:
        """What a word that skips a letter here meets: the other skipping words, and the one that lacks the letter."""
        lacks = member["first"] & F.col("whole").isNotNull()
        other = F.when(member["order"] == F.col("least"), F.col("second")).otherwise(F.col("least"))
        return F.struct(
            member["order"].alias("order"), (F.size("skips") - 1 + lacks.cast("int")).alias("n"),
            F.least(other, F.when(lacks, F.col("whole"))).alias("nearest"),
        )

    complete = F.struct(F.col("whole").alias("order"), F.size("lacking").alias("n"), least(F.col("lacking")).alias("nearest"))
    met = others.select(F.inline(F.concat(F.transform("skips", found), F.array(complete)))).where("order is not null and n > 0")
    return met.groupBy("order").agg(F.sum("n").alias("n_near"), F.min("nearest").alias("nearest"))


def group_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per distinct ``word`` of at least ``min_length`` letters that has ``min_count`` rows or more:
    ``word``, ``n`` (its rows), ``n_near`` (its near words), ``form`` and ``form_n``, ``root``.

    ``form`` is the near word with the most rows, of equal ones the first in code-point order, if it has at
    least ``ratio`` times the word's own; otherwise null. ``root`` follows forms up to a word without one,
    which is the word itself where it has none. Null words are left out; no rows give no rows.
    """
    counted = (
        words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    )
    # Commonest first, so that the nearest word of lowest order is the one to choose.
    ranked = settled(counted.orderBy(F.desc("n"), "word").withColumn("order", F.monotonically_increasing_id()), "words")
    near = ranked.join(near_words(ranked), "order", "left")
    target = ranked.select(F.col("order").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    chosen = F.col("form_n") >= ratio * F.col("n")
    formed = settled(
        near.join(target, "nearest", "left").select(
            "word", "order", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            *[F.when(chosen, F.col(c)).alias(c) for c in ("form", "form_n")], F.when(chosen, F.col("nearest")).alias("up"),
        ), "forms",
    )
    # Each round doubles the length of the way that is followed; a way grows in count at every step, so it ends.
    ways = formed.where("up is not null").select("order", "up")
    while True:
        further = ways.select(F.col("order").alias("up"), F.col("up").alias("top"))
        moved = settled(ways.join(further, "up", "left").select("order", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")), "ways")
        ways = moved.select("order", "up")
        if moved.where("moved").isEmpty():
            break
    roots = ways.join(ranked.select(F.col("order").alias("up"), F.col("word").alias("root")), "up").select("order", "root")
    return formed.join(roots, "order", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
