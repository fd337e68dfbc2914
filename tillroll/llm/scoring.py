"""Log-probability of texts under prediction by partial matching.

A byte-context trie holds, for every context of up to ``ORDER`` bytes, which bytes followed it
in the training documents. The longest contexts count every occurrence; a shorter one counts in
how many longer ones a byte followed it (update exclusion). A byte that never followed its
context is reached by an escape to the next shorter context, where the bytes of the longer one
are excluded. Every distinct follower gives half a count to the escape (method D).

The trie is a table of byte runs, packed into integers. It is worked out branch by branch, a branch
being the contexts with the same last two bytes, so it may outgrow any one machine. Documents are dealt to blocks. Each block asks for the distinct byte runs and words it
contains and gets back their log-probabilities and counts, then adds them up per document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import Lookup, chunks, hashed_words
from tillroll.llm.shared import lower_ascii, settled

ORDER = 5
EDGE = b"\xff"  # never a byte of UTF-8: stands before a text's first byte and after its last
DISCOUNT = 0.5
BLOCK_BYTES = 32 << 20
END_WORD = 0    # the key of the end token
BYTES, WORDS = 0, 1
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def packed_runs(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of every text, and its end, packed with the ``order`` bytes before it.

    Returns the packed runs and each text's first and one-past-last index in them.
    """
    joined = np.frombuffer(b"".join(EDGE * order + t + EDGE for t in texts), np.uint8)
    runs = joined[order:].astype(np.int64)
    for k in range(1, order + 1):
        runs |= joined[order - k : len(joined) - k].astype(np.int64) << (8 * k)
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths + order + 1) - lengths - order - 1
    return runs, starts, starts + lengths + 1


def _slices(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(values) + 1, np.int8)
    inside[starts] += 1
    inside[stops] -= 1
    return values[np.cumsum(inside[:-1], dtype=np.int8) > 0]


def _counted(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted parts with their summed counts, from [values, counts, ...]."""
    values, counts = np.concatenate(parts[::2]), np.concatenate(parts[1::2])
    order = np.argsort(values, kind="stable")  # merges parts that are sorted already
    values = values[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[first], np.add.reduceat(counts[order], first)


def _requests(table: pa.Table, order: int) -> pa.Table:
    """Distinct byte runs and words of a block, with their counts in its training documents."""
    found: dict[int, list[np.ndarray]] = {BYTES: [], WORDS: []}
    for chunk in chunks(table):
        held = np.array(chunk.column("held_out").to_pylist(), bool)
        texts = chunk.column("text").cast(pa.binary()).to_pylist()
        for training in (True, False):
            own = [t for t, h in zip(texts, held) if h != training]
            if own:
                words = np.append(hashed_words(own)[0].view(np.int64), np.full(len(own), END_WORD))
                for kind, values in ((BYTES, _slices(*packed_runs(own, order))), (WORDS, words)):
                    distinct, counts = np.unique(values, return_counts=True)
                    found[kind] = list(_counted([*found[kind], distinct, counts * training]))
    block = table.column("block")[0].as_py()
    parts = []
    for kind, (keys, counts) in found.items():
        parts.append(pa.table({
            "block": pa.array(np.full(len(keys), block)), "kind": pa.array(np.full(len(keys), kind, np.int32)),
            "key": keys, "n": counts,
        }))
    return pa.concat_tables(parts)


def _scores(table: pa.Table, answers: pa.Table, order: int, smoothing: float) -> pa.Table:
    """Add up log-probabilities and word counts per document of a block."""
    kind, key, value = (answers.column(c).to_numpy() for c in ("kind", "key", "value"))
    known = {}
    for k in (BYTES, WORDS):
        own = kind == k
        known[k] = Lookup(key[own]), value[own]
    found = lambda k, keys: known[k][1][known[k][0](keys)]
    sums = lambda values, offsets: np.diff(np.concatenate([[0.0], np.cumsum(values)])[offsets])
    out = []
    for chunk in chunks(table):
        texts = chunk.column("text").cast(pa.binary()).to_pylist()
        runs, starts, stops = packed_runs(texts, order)
        lengths = stops - starts
        logs = found(BYTES, _slices(runs, starts, stops))
        hashes, offsets = hashed_words(texts)
        counts = found(WORDS, hashes.view(np.int64))
        end = found(WORDS, np.array([END_WORD]))[0]
        out.append(pa.table({
            "doc_id": chunk.column("doc_id"), "held_out": chunk.column("held_out"),
            "n_tokens": np.diff(offsets) + 1,
            "n_known": (sums(counts > 0, offsets) + (end > 0)).astype(np.int64),
            "base_score": sums(np.log10(counts + 1), offsets) + np.log10(end + 1) - (np.diff(offsets) + 1) * smoothing,
            "score": sums(logs, np.concatenate([[0], np.cumsum(lengths)])),
        }))
    return pa.concat_tables(out)


@dataclass
class Level:
    """The trie's contexts of one length: a row per byte run (sorted), with its count, the count and number
    of distinct bytes of its context, and a byte's log10 probability once its context has been left."""

    keys: np.ndarray
    n: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    escaped: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        return _log_share(self.n, self.total, self.distinct, self.escaped)


def _log_share(n, total, distinct, escaped) -> np.ndarray:
    """log10 of a byte's share of its context: its count less the discount, or the escape's share
    and what follows the escape. A context without followers is left at no cost."""
    seen = np.log10(np.maximum(n - DISCOUNT, DISCOUNT) / np.maximum(total, 1))
    escape = np.where(distinct > 0, np.log10(np.maximum(distinct, 1) * DISCOUNT / np.maximum(total, 1)), 0.0)
    return np.where(n > 0, seen, escape + escaped)


def next_level(keys: np.ndarray, n: np.ndarray, shorter: Level | None, length: int) -> Level:
    """Contexts of ``length`` bytes, given the level of the next shorter ones."""
    context = np.unique(keys >> 8, return_inverse=True)[1]
    over = lambda values: np.bincount(context, values)[context]
    seen = n > 0
    total, distinct = over(n), over(seen)
    if shorter is None:  # below the empty context every byte not seen at all is equally likely
        escaped = -np.log10(np.maximum(256 - distinct, 1))
    else:
        at = np.searchsorted(shorter.keys, keys & ((1 << 8 * length) - 1))
        left = shorter.total[at] - over(np.where(seen, shorter.n[at], 0))
        escaped = _log_share(shorter.n[at], left, shorter.distinct[at] - distinct, shorter.escaped[at])
    return Level(keys, n, total, distinct, np.where(seen, 0.0, escaped))


def _branch(table: pa.Table, shorter: Level, order: int) -> pa.Table:
    """Values of all runs that share the two bytes before the last, from the trie's level of one-byte contexts."""
    keys = table.column("key").to_numpy()
    sort = np.argsort(keys)
    levels = [(keys[sort], table.column("n").to_numpy()[sort])]
    for length in range(order - 1, 1, -1):
        suffixes, which = np.unique(levels[-1][0] & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
        levels.append((suffixes, np.bincount(which, levels[-1][1] > 0)))
    for length, (keys, n) in enumerate(reversed(levels), 2):
        shorter = next_level(keys, n, shorter, length)
    return pa.table({"key": shorter.keys, "value": shorter.log_probabilities()})


def run_log_probabilities(runs: DataFrame, order: int = ORDER) -> DataFrame:
    """The trie's log10 probability of the last byte of each packed run given those before it.

    ``runs`` has one row (key, n) per distinct run of ``order`` + 1 bytes (``order`` is 2 or more), n its
    training count, 0 for runs to score that never occur there. The levels of no and of one context
    byte have at most 256 and 65,536 rows and are sent to all tasks; longer contexts are whole within
    the branch of their last two bytes.
    """
    pairs = (
        runs.where("n > 0").select(F.col("key").bitwiseAND(F.lit(0xFFFFFF)).alias("run")).distinct()
        .groupBy(F.col("run").bitwiseAND(F.lit(0xFFFF)).alias("key")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    )
    one = np.bincount(pairs["key"].to_numpy(np.int64), pairs["n"].to_numpy(), 1 << 16)
    none = (one.reshape(256, 256) > 0).sum(axis=0)
    root = next_level(np.arange(1 << 16), one, next_level(np.arange(256), none, None, 0), 1)
    branch = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    return runs.groupBy(branch).applyInArrow(lambda table: _branch(table, root, order), "key long, value double")


def score_texts(docs: DataFrame, held_out: Column, ident: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Score every text with models learned from the rows where ``held_out`` is not true.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word frequencies) and ``score`` (of the whole text, layout included, and its end
    under the byte-context model). A-Z are lower-cased for both. A null text counts as empty: its score is that of an end at once. Without training
    rows every byte is equally likely. Repeated rows are scored, and counted, once each.
    """
    source = docs.select(
        F.col(ident).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        lower_ascii(F.col(text)).alias("text"),
    )
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    dealt = source.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))
    requests = settled(
        dealt.groupBy("block").applyInArrow(lambda table: _requests(table, order), "block long, kind int, key long, n long"), "trie-requests"
    )
    counts = settled(requests.groupBy("kind", "key").agg(F.sum("n").alias("n")), "trie-counts")
    words = counts.where(F.col("kind") == WORDS)
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = run_log_probabilities(counts.where(F.col("kind") == BYTES).select("key", "n"), order).select(F.lit(BYTES).alias("kind"), "key", "value")
    values = values.unionByName(words.select("kind", "key", F.col("n").cast("double").alias("value")))
    answers = requests.select("block", "kind", "key").join(values, ["kind", "key"])
    smoothing = float(np.log10(train_tokens + distinct + 1))
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda table, found: _scores(table, found, order, smoothing), SCORE_SCHEMA
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
