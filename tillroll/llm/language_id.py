"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the next letter given the three before it. Counts come from a
bounded sample of labelled texts; shorter contexts count in how many longer ones a letter
follows them. The models are sorted arrays of character-run hashes with one probability column
per language, so a text is scored by looking up its distinct runs and adding columns. The language
with the lowest cross-entropy per letter wins. A temperature, fitted on sample texts that the models
have not seen, turns the entropies into a probability, and each language's limit of entropy
there says when a text is not credible in it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import MIX, chunks, mixed
from tillroll.llm.shared import sampled

RUN = 4                 # letters in the longest run
SAMPLE_ROWS = 1500      # labelled texts per language, at most, that the models are fitted on
DISCOUNT = 0.75
CREDIBLE = 0.995        # share of unseen sample texts of a language that its limit accepts
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
PREDICTED = "doc_id long, held_out boolean, lang_pred string, score double, credible boolean"


def letters(text: str | None) -> str:
    """A text's letters in lower case, with one space for anything else; empty without letters."""
    found = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return found if any(map(str.isalpha, found)) else ""  # fractions and raised digits are no letters


def _hashes(window: np.ndarray) -> np.ndarray:
    """Hash of each row of character codes."""
    out = np.full(len(window), window.shape[1], np.uint64)
    for k in range(window.shape[1]):
        out = out * MIX + window[:, k]
    return mixed(out)


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``RUN`` characters as codes, the run of every position, and each text's offsets."""
    padded = [" " * (RUN - 1) + t + " " if t else "" for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([max(0, len(p) - RUN + 1) for p in padded], np.int64)
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    packed = np.zeros(len(positions), np.uint64)
    for k in range(RUN):
        packed = packed * MIX + codes[positions + k]
    which, distinct = pd.factorize(packed)
    first = np.empty(len(distinct), np.int64)
    first[which[::-1]] = positions[::-1]
    return codes[first[:, None] + np.arange(RUN)], which, offsets


@dataclass
class Models:
    """Per run length: sorted hashes, the probability of the last letter (a column per
    language) and what a context leaves to the next shorter one."""

    languages: list[str]
    runs: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    temperature: float = 1.0
    limits: np.ndarray | None = None

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
        hashes, values = table
        at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
        return np.where((hashes[at] == keys)[:, None], values[at], missing)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """log of each run's last letter given the ones before it, per language."""
        result = np.full((len(windows), len(self.languages)), 1e-5)
        for length in range(1, RUN + 1):
            window = windows[:, RUN - length :]
            own = self._find(self.runs[length], _hashes(window), 0.0)
            result = own + result * self._find(self.contexts[length], _hashes(window[:, :-1]), 1.0)
        return np.log(result)

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per letter of each text (rows) in each language."""
        windows, which, offsets = letter_runs(texts)
        if not len(which):
            return np.zeros((len(texts), len(self.languages)))
        logs = self.log_probabilities(windows)
        lengths = np.maximum(np.diff(offsets), 1)
        columns = [np.concatenate([[0.0], np.cumsum(logs[:, k][which])]) for k in range(logs.shape[1])]
        return np.stack([-(c[offsets[1:]] - c[offsets[:-1]]) / lengths for c in columns], axis=1)


def fit_models(counts: pd.DataFrame) -> Models:
    """Interpolated Kneser-Ney models from rows (lang, run, n), ``run`` a string of ``RUN`` letters."""
    languages = sorted(counts["lang"].unique())
    level = counts.assign(column=counts["lang"].map({name: k for k, name in enumerate(languages)}))
    runs, contexts = {}, {}
    for length in range(RUN, 0, -1):
        level = level.assign(context=level["run"].str[:-1])
        stats = level.groupby(["column", "context"])["n"].agg(["sum", "size"])
        total = stats["sum"].reindex(pd.MultiIndex.from_frame(level[["column", "context"]])).to_numpy()
        for store, keys, columns, values, empty in (
            (runs, level["run"], level["column"], (level["n"].to_numpy() - DISCOUNT) / total, 0.0),
            (contexts, stats.index.get_level_values(1), stats.index.get_level_values(0), (DISCOUNT * stats["size"] / stats["sum"]).to_numpy(), 1.0),
        ):
            which, distinct = pd.factorize(np.asarray(keys, object))
            table = np.full((len(distinct), len(languages)), empty)
            table[which, np.asarray(columns)] = values
            width = len(distinct[0])
            codes = np.frombuffer("".join(distinct).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
            hashes = _hashes(codes.reshape(len(distinct), width))
            order = np.argsort(hashes)
            store[length] = hashes[order], table[order]
        level = level.assign(run=level["run"].str[1:]).groupby(["column", "run"], as_index=False).size().rename(columns={"size": "n"})
    return Models(languages, runs, contexts)


def _count_runs(batches):
    for batch in batches:
        for chunk in chunks(batch):
            frame = chunk.to_pandas()
            for language, own in frame.groupby("lang"):
                windows, which, _ = letter_runs([letters(t) for t in own["text"]])
                text = windows.astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
                runs = [text[i : i + RUN] for i in range(0, len(text), RUN)]
                yield pa.RecordBatch.from_pydict({"lang": [language] * len(runs), "run": runs, "n": np.bincount(which, minlength=len(runs))})


def _measure(batches, models: Models):
    for batch in batches:
        for chunk in chunks(batch):
            texts = [letters(t) for t in chunk.column("text").to_pylist()]
            keep = [k for k, t in enumerate(texts) if t]
            entropies = models.entropies([texts[k] for k in keep])
            languages = chunk.column("lang").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([languages[k] for k in keep], pa.string()), pa.array(list(entropies), pa.list_(pa.float64()))], ["lang", "entropies"]
            )


def _calibrated(models: Models, measured: pd.DataFrame) -> Models:
    """Fit the temperature and each language's entropy limit on texts the models have not seen."""
    models.limits = np.full(len(models.languages), np.inf)
    measured = measured[measured["lang"].isin(models.languages)]
    if len(measured):
        entropies = np.stack(measured["entropies"])
        right = measured["lang"].map(models.languages.index).to_numpy()
        loss = lambda t: -np.log(_softmax(-entropies * t)[np.arange(len(right)), right] + 1e-12).mean()
        models.temperature = min((2.0**k for k in range(-2, 8)), key=loss)
        for k in set(right):
            models.limits[k] = np.quantile(entropies[right == k, k], CREDIBLE)
    return models


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _predict(batches, models: Models):
    for batch in batches:
        for chunk in chunks(batch):
            texts = [letters(t) for t in chunk.column("text").to_pylist()]
            entropies = models.entropies(texts)
            best = entropies.argmin(axis=1)
            rows = np.arange(len(texts))
            sure = _softmax(-entropies * models.temperature)[rows, best]
            known = np.array([bool(t) for t in texts])
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), chunk.column("held_out"),
                 pa.array([models.languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, sure, 0.0)), pa.array(known & (entropies[rows, best] <= models.limits[best]))],
                ["doc_id", "held_out", "lang_pred", "score", "credible"],
            )


def identify_languages(
    docs: DataFrame, held_out: Column, ident: str = "doc_id", text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Predict the language of every text from models learned where ``held_out`` is not true.

    Returns one row per input row: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (0 to 1)
    and ``credible`` (whether the text's entropy is usual for that language). A text that is
    null or has no letter is ``und`` with score 0, as is every text when no row has a language to
    learn. At most ``sample_rows`` texts per language, in the order of a hash of their ids, are
    used for learning: four of five for the models, one for calibration. Ties go to the first
    language in order.
    """
    source = docs.select(
        F.col(ident).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text).alias("text"), F.col(lang).alias("lang"),
    )
    sample = sampled(source.where("not held_out and lang is not null and text is not null"), sample_rows, "doc_id", "lang")
    counts = (
        sample.where("turn % 5 != 0").select("lang", "text").mapInArrow(_count_runs, "lang string, run string, n long")
        .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    )
    if counts.empty:
        return source.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("credible"))
    models = fit_models(counts)
    measured = sample.where("turn % 5 = 0").select("lang", "text").mapInArrow(partial(_measure, models=models), "lang string, entropies array<double>")
    models = _calibrated(models, measured.toPandas())
    return source.select("doc_id", "held_out", "text").mapInArrow(partial(_predict, models=models), PREDICTED)
