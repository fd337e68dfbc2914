"""Text quality as a generalised additive model with pairwise interactions.

A text is described by a few shape features. Each feature is cut into bins, and the model is one
table of scores per feature plus tables for a few pairs of features. The tables are learned by
cyclic boosting: in turn, each feature gets a small step from a shallow tree fitted to what the
others leave unexplained. Scoring a text is adding up the table entries of its bins, so every
score can be read as a sum of named contributions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import chunks
from tillroll.llm.shared import sampled

FEATURES = (
    "log_words", "mean_word_bytes", "distinct_words", "symbol_share", "capital_share", "digit_share",
    "marked_words", "words_per_line", "repeated_lines", "top_word_share",
)
SAMPLE_ROWS = 10000  # texts per label, at most, that the model is fitted on
BINS = 32
PAIR_BINS = 8
PAIRS = 3
ROUNDS = 150
STEP = 0.1
LETTERS_AND_SPACE = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace())
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))


def features(text: str | None) -> list[float]:
    """The shape of a text; all 0 for one without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    size = len(data)
    distinct = set(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    marked = sum(word[-1:] not in b".,;:" and not word[-1:].isalnum() and word[-1] < 128 for word in words)
    return [
        float(np.log1p(len(words))), sum(map(len, words)) / len(words), len(distinct) / len(words),
        len(data.translate(None, LETTERS_AND_SPACE)) / size, 1 - len(data.translate(None, CAPITALS)) / size,
        1 - len(data.translate(None, DIGITS)) / size, marked / len(words), len(words) / len(lines),
        1 - len(set(lines)) / len(lines), max(counts.values()) / len(words),
    ]


@dataclass
class AdditiveModel:
    """Score tables per feature and per pair of features, and the bin edges they refer to."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label for each row of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (i, j), table in self.pairs.items():
            total += table[_coarse(bins[:, i]), _coarse(bins[:, j])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _leaf(gradient: float, weight: float) -> float:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A shallow regression tree over ordered bins, as one value per bin."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(gradient) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + 1) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), _leaf(g[-1], w[-1]))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's grid into four quadrants: its gain and one value per cell."""
    best = 0.0, np.zeros_like(gradient)
    for i in range(1, PAIR_BINS):
        for j in range(1, PAIR_BINS):
            gain, values = 0.0, np.zeros_like(gradient)
            for part in ((slice(0, i), slice(0, j)), (slice(0, i), slice(j, None)), (slice(i, None), slice(0, j)), (slice(i, None), slice(j, None))):
                g, w = gradient[part].sum(), weight[part].sum()
                gain += g * g / (w + 1)
                values[part] = _leaf(g, w)
            if gain > best[0]:
                best = gain, values
    return best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from feature rows and 0/1 labels."""
    model = AdditiveModel([np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) for k in range(x.shape[1])])
    share = np.clip(y.mean(), 0.01, 0.99)
    model.base = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins = model.bins(x)
    total = np.full(len(y), model.base)

    def residuals(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            step = STEP * _tree(*residuals(bins[:, k], BINS), depth=2)
            table += step
            total += step[bins[:, k]]
    grid = (PAIR_BINS, PAIR_BINS)
    cells = {(i, j): _coarse(bins[:, i]) * PAIR_BINS + _coarse(bins[:, j]) for i, j in combinations(range(x.shape[1]), 2)}
    on_grid = lambda pair: (r.reshape(grid) for r in residuals(cells[pair], PAIR_BINS**2))
    chosen = sorted(cells, key=lambda pair: -_pair_tree(*on_grid(pair))[0])[:PAIRS]
    model.pairs = {pair: np.zeros(grid) for pair in chosen}
    for _ in range(ROUNDS // 5):
        for pair, table in model.pairs.items():
            step = STEP * _pair_tree(*on_grid(pair))[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def _described(batches):
    for batch in batches:
        for chunk in chunks(batch):
            described = [features(t) for t in chunk.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([chunk.column("label"), pa.array(described, pa.list_(pa.float64()))], ["label", "features"])


def learn(
    docs: DataFrame, labels: DataFrame, held_out: Column, ident: str = "doc_id", text: str = "text", label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> AdditiveModel | None:
    """Fit the model on labelled texts where ``held_out`` (over the id column) is not true; None without any.

    ``labels`` has the id and a 0/1 label; null labels teach nothing. At most ``sample_rows``
    texts per label, chosen by a hash of their ids, are used.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(ident).isNotNull() & ~F.coalesce(held_out, F.lit(False)))
    known = known.select(F.col(ident).cast("long").alias("doc_id"), F.col(label).cast("double").alias("label")).distinct()
    chosen = sampled(known, sample_rows, "doc_id", "label").select("doc_id", "label")
    texts = docs.select(F.col(ident).cast("long").alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = texts.select("label", "text").mapInArrow(_described, "label double, features array<double>").toPandas()
    if sample.empty:
        return None
    order = np.lexsort([*np.stack(sample["features"]).T, sample["label"]])
    return fit(np.stack(sample["features"])[order], sample["label"].to_numpy()[order])


def score(text: Column, model: AdditiveModel | None) -> Column:
    """The model's score of a text, from 0 to 1; 0.5 for every text without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return scores(text)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, ident: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Score every text with a model learned from labelled rows where ``held_out`` is not true.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``
    (1 from a score of 0.5). Null and empty texts are scored as texts without words; repeated rows get
    equal scores. ``options`` are those of ``learn``.
    """
    model = learn(docs, labels, held_out, ident, text, **options)
    return docs.select(
        F.col(ident).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), score(F.col(text), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
