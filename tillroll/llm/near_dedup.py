"""Near-duplicate documents with MinHash labels.

A document is the set of its word shingles. Documents with the same set collapse to one
representative first. Each representative gets a number of labels, each made of several MinHash
values, and all documents that share a label are candidates of each other. Two documents that are
80 per cent alike share none of their labels with a probability of 0.001 per cent, whatever the
size of the table and however many others share their labels.

Candidates are confirmed on the full sets. Of the documents that share a label, the one that has
most in common with others is their hub. Every document is compared with its likeliest hub first;
after that only candidates that would join two components still matter.

Documents that labels connect, directly or over others, are a region. Crowded regions, thousands of edited
copies of one text say, share labels whether or not two copies are alike, and comparing all of them would
take the square of their number. There the documents are compared by their *differences*: what most of a
region has in common is taken out. A region's own centre, the document that differs least for its size, is
compared with all of it, and labels of the differences find further hubs.

The rest is exact. Two documents of a region that are alike are either both like the centre or share
differences, the more of them the closer one is to the centre. So all pairs that share one of their rarest
differences, and have no component in common yet, are candidates as well. No link inside a crowded region is
left out, however many documents it has.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import MIX, chunks, hashed_words, mixed, shingles
from tillroll.llm.components import components
from tillroll.llm.shared import settled

LABELS = 64
LABEL_VALUES = 8     # MinHash values in a label: unrelated texts on common subjects share none
CROWD = 128          # more candidates than this in one region are told apart by their differences
SAMPLE = 64          # documents of a region that show what it has in common
# Labels of a document's differences and the MinHash values in each. One edit changes as many shingles as they
# have words, so with longer shingles unrelated differences overlap more and take deeper labels.
DEEP = {False: (256, 3), True: (512, 4)}
LONG_SHINGLE = 4
SET_SCHEMA = "doc_id long, n_shingles long, digest binary, labels array<long>"


def _multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(1).integers(1, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def _labels(values: np.ndarray, multipliers: np.ndarray, depth: int = LABEL_VALUES) -> np.ndarray:
    """The labels of one set, each a hash of its own ``depth`` MinHash values."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for part in np.array_split(values, len(values) // 256 + 1):
        np.minimum(least, (part[:, None] * multipliers).min(axis=0), out=least)
    label = np.arange(len(multipliers) // depth, dtype=np.uint64)
    for column in least.reshape(-1, depth).T:
        label = mixed(label * MIX + column)
    return label.view(np.int64)


def _sets(batches, words: int):
    """Size, digest and labels of each text's shingle set."""
    multipliers = _multipliers(LABELS * LABEL_VALUES)
    for batch in batches:
        for chunk in chunks(batch):
            texts = [(t or "").encode() for t in chunk.column("text").to_pylist()]
            hashes, offsets = hashed_words(texts)
            sizes, digests, labels = [], [], []
            for a, b in zip(offsets, offsets[1:]):
                values = np.unique(shingles(hashes[a:b], words))
                sizes.append(len(values))
                digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
                labels.append(_labels(values, multipliers) if len(values) else [])
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(labels, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "labels"],
            )


def similar(a: str, b: str, words: int, percent: int) -> bool:
    """Whether two texts' full shingle sets overlap by ``percent`` of their union or more."""
    sets = []
    for text in (a, b):
        found = text.encode().lower().split()
        n = min(words, len(found))
        sets.append(set(zip(*(found[i:] for i in range(n)))))
    shared = len(sets[0] & sets[1])
    return 100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared)


def sharing(labels: DataFrame) -> DataFrame:
    """(label, doc_id, sharers, first) for every label that several representatives have, from one row
    (doc_id, labels) per representative. ``first`` is the smallest id that has the label."""
    rows, label = labels.select("doc_id", F.explode("labels").alias("label")), Window.partitionBy("label")
    return rows.withColumns({"sharers": F.count(F.lit(1)).over(label), "first": F.min("doc_id").over(label)}).where("sharers > 1")


def likeliest_hubs(shared: DataFrame) -> DataFrame:
    """One pair (a, b) per document a that shares labels: b is the hub of most of them."""
    common = shared.groupBy("doc_id").agg(F.sum("sharers").alias("common"))
    hubs = shared.join(common, "doc_id").groupBy("label").agg(F.max(F.struct("common", "doc_id")).alias("hub"))
    votes = (
        shared.join(hubs, "label").where("doc_id != hub.doc_id")
        .groupBy(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).agg(F.count(F.lit(1)).alias("votes"))
    )
    return votes.groupBy("a").agg(F.max_by("b", F.struct("votes", "b")).alias("b"))


def open_candidates(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """All pairs (a, b) of documents that share a label but no component yet."""
    rooted = shared.select("label", "doc_id").join(roots.withColumnRenamed("member", "doc_id"), "doc_id", "left").select(
        "label", "doc_id", F.coalesce("root", "doc_id").alias("root")
    )
    divided = rooted.groupBy("label").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    rooted = settled(rooted.join(divided.select("label"), "label", "left_semi"), "open-labels")
    side = lambda rows, name: rows.select("label", F.col("doc_id").alias(name), F.col("root").alias(f"root_{name}"))
    pairs = side(rooted, "a").join(side(rooted, "b"), "label").where("root_a < root_b")
    return pairs.select("a", "b").distinct()


def crowded(shared: DataFrame) -> DataFrame:
    """(doc_id, region, members) of all documents in regions of more than ``CROWD``. Documents that share a
    label are in one region, alike or not."""
    regions = components(shared.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    regions = regions.unionByName(regions.select(F.col("root").alias("member"), "root").distinct())
    sizes = regions.groupBy("root").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > CROWD)
    return regions.join(sizes, "root").select(F.col("member").alias("doc_id"), F.col("root").alias("region"), "members")


def _elements(batches, words: int):
    """One row per region and shingle of each text."""
    for batch in batches:
        for chunk in chunks(batch):
            hashes, offsets = hashed_words([t.encode() for t in chunk.column("text").to_pylist()])
            sets = [np.unique(shingles(hashes[a:b], words)) for a, b in zip(offsets, offsets[1:])]
            regions = np.repeat(chunk.column("region").to_numpy(), [len(own) for own in sets])
            yield pa.RecordBatch.from_arrays([pa.array(regions), pa.array(np.concatenate(sets).view(np.int64))], ["region", "element"])


def _differences(batches, words: int):
    """The shingles that set each text apart from what its region has in common, and labels of these."""
    count, depth = DEEP[words >= LONG_SHINGLE]
    multipliers = _multipliers(count * depth)
    for batch in batches:
        for row in batch.to_pylist():
            hashes, _ = hashed_words([row["text"].encode()])
            own = np.unique(shingles(hashes, words))
            apart = np.setxor1d(own, np.array(row["common"], np.int64).view(np.uint64))
            labels = _labels(apart, multipliers, depth) ^ np.int64(row["region"]) if len(apart) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["doc_id"]]), pa.array([row["region"]]), pa.array([len(own)]),
                 pa.array([apart.view(np.int64)], pa.list_(pa.int64())), pa.array([labels], pa.list_(pa.int64()))],
                ["doc_id", "region", "n_shingles", "changes", "labels"],
            )


def differences(crowd: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, region, n_shingles, changes, labels) of each document of the crowd, by its differences from what
    most of its region has in common. A sample shows that; which documents are in it changes no comparison's outcome."""
    chance = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    sample = crowd.where(chance * F.col("members") <= SAMPLE).select("doc_id", "region")
    elements = sample.join(texts, "doc_id").select("region", "text").mapInArrow(partial(_elements, words=words), "region long, element long")
    sizes = sample.groupBy("region").agg(F.count(F.lit(1)).alias("sampled"))
    common = (
        elements.groupBy("region", "element").agg(F.count(F.lit(1)).alias("times")).join(sizes, "region")
        .where(2 * F.col("times") > F.col("sampled")).groupBy("region").agg(F.collect_list("element").alias("common"))  # twice a text at most
    )
    told = crowd.join(texts, "doc_id").join(common, "region", "left").select("doc_id", "region", "text", F.coalesce("common", F.array().cast("array<long>")).alias("common"))
    return told.mapInArrow(partial(_differences, words=words), "doc_id long, region long, n_shingles long, changes array<long>, labels array<long>")


def excess(percent: int) -> Column:
    """By how much a document's differences exceed its share of what two similar texts may differ by.

    Sets A and B overlap by ``percent`` of their union exactly if (100 + percent) * |A xor B| is at most
    (100 - percent) * (|A| + |B|). Of two documents whose excesses add up to 0 or less that is always true."""
    return (100 + percent) * F.size("changes") - (100 - percent) * F.col("n_shingles")


def sharing_differences(apart: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b) of a region that have no component in common yet, once each document has been compared with
    its region's centre, the one of least excess. No two similar documents are left out.

    If the excesses of two similar documents add up to 0 or less, both are like the centre. If not, they share at
    least their sum's part of 2 * (100 + percent) differences, so they meet in one of the rarest of both: whoever has to
    share ``k`` of ``n`` differences shares one of the ``n - k + 1`` rarest. The larger excess of the two is one that
    does not settle likeness to the centre. A document close to the centre has to share most of its differences with
    such a text, and only its very rarest are looked up, not the changes that many copies have in common."""
    whole = 2 * (100 + percent)
    centre = apart.groupBy("region").agg(F.min(excess(percent)).alias("central"))
    own, least = F.col("excess"), F.col("central")
    with_larger = F.size("changes") - F.ceil((own + F.greatest(own, 1 - least)) / whole) + 1
    lacking = F.expr(f"{100 - percent} * n_shingles div {percent}")  # of its differences, those that a similar text may lack
    with_smaller = F.least(F.size("changes") - F.ceil((own + least) / whole), lacking) + 1
    rows = (
        apart.join(roots.withColumnRenamed("member", "doc_id"), "doc_id", "left").join(centre, "region").withColumn("excess", excess(percent))
        .select("region", "doc_id", F.coalesce("root", "doc_id").alias("root"), "excess", with_larger.alias("with_larger"),
                F.when(own + least > 0, with_smaller).otherwise(0).alias("with_smaller"), F.xxhash64("changes").alias("text"), F.explode("changes").alias("change"))
    )
    spread = rows.groupBy("region", "change").agg(F.count(F.lit(1)).alias("times"), F.min("root").alias("least"), F.max("root").alias("last"))
    rarest = F.dense_rank().over(Window.partitionBy("doc_id", "text").orderBy("times", "change"))
    met = rows.join(spread, ["region", "change"]).withColumn("turn", rarest).where("turn <= greatest(with_larger, with_smaller) and least != last")
    met = settled(met.select("region", "change", "doc_id", "root", "excess", *((F.col("turn") <= F.col(c)).alias(c) for c in ("with_larger", "with_smaller"))), "shared-differences")
    side = lambda role, name: met.where(role).select("region", "change", *(F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "root", "excess")))
    pairs = side("with_larger", "a").join(side("with_smaller", "b"), ["region", "change"]).where("root_a != root_b and excess_a <= excess_b")
    return pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def alike_by_differences(pairs: DataFrame, apart: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of a region whose differences are few enough, or shared enough, for similar texts."""
    sets = lambda name: apart.select(F.col("doc_id").alias(name), F.col("changes").alias(f"changes_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    differing = F.size("changes_a") + F.size("changes_b") - 2 * F.size(F.array_intersect("changes_a", "changes_b"))
    alike = (100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(sets("a"), "a").join(sets("b"), "b").where(alike).select("a", "b").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def confirm(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(x, y, words, percent) for x, y in zip(a, b)], dtype=bool)

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").where(confirm("text_a", "text_b")).select("a", "b")


def near_duplicates(
    docs: DataFrame, ident: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when the shingle sets (``words`` words each, A-Z lower-cased) overlap
    by ``percent`` of their union or more. ``component_id`` is the smallest id reachable over
    links; that document is kept. A text with fewer words is one shingle. Null and empty texts
    have no shingle, link with nothing and are kept, as are rows with a null id. Rows that share
    an id count as one document for links. No rows give no rows.
    """
    source = docs.select(F.col(ident).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = settled(source.mapInArrow(partial(_sets, words=words), SET_SCHEMA), "shingle-sets")
    groups = (
        sets.where("doc_id is not null and digest is not null")
        .groupBy("digest").agg(F.min(F.struct("doc_id", "labels")).alias("first"))
        .select("digest", F.col("first.doc_id").alias("doc_id"), F.col("first.labels").alias("labels"))
    )
    shared = settled(sharing(groups), "shared-labels")
    involved = shared.select("doc_id").distinct()
    texts = settled(source.where("text is not null").join(involved, "doc_id", "left_semi"), "candidate-texts")
    confirmed = lambda pairs: settled(_confirmed(pairs, texts, words, percent), "links")
    hubs = settled(likeliest_hubs(shared), "hubs")
    links = confirmed(hubs)
    crowd = settled(crowded(shared), "crowd")
    if crowd.isEmpty():
        links = links.unionByName(confirmed(open_candidates(shared, components(links))))
    else:
        apart = settled(differences(crowd, texts, words), "differences")
        centres = apart.groupBy("region").agg(F.min_by("doc_id", F.struct(excess(percent), "doc_id")).alias("b"))
        central = apart.join(centres, "region").where("doc_id != b").select(F.col("doc_id").alias("a"), "b")
        deep = settled(sharing(apart), "deep-labels")
        links = links.unionByName(confirmed(central.unionByName(likeliest_hubs(deep)).distinct()))
        roots = settled(components(links), "roots")
        loose = open_candidates(shared.join(crowd, "doc_id", "left_anti"), roots)
        close = alike_by_differences(sharing_differences(apart, roots, percent), apart, percent)
        links = links.unionByName(confirmed(loose.unionByName(close)))
    roots = components(links)
    member_of = groups.select("digest", F.col("doc_id").alias("member")).join(roots, "member", "left").select(
        "digest", F.coalesce("root", "member").alias("root")
    )
    found = sets.select("doc_id", "n_shingles", "digest").join(member_of, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
