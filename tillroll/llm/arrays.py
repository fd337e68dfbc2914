"""Texts as NumPy arrays: word hashes, shingles and packed byte contexts.

These run inside Spark tasks on one batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 4 << 20


def chunks(batch: pa.RecordBatch | pa.Table, text: str = "text", size: int = CHUNK_BYTES) -> Iterator:
    """Slices of a batch with about ``size`` bytes of text each; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and each text's first index (one more at the end).

    Words are what ``bytes.split`` finds, runs of anything but ASCII white space, after lower-casing A-Z.
    """
    words = [t.lower().split() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    flat = np.empty(offsets[-1], object)
    flat[:] = [w for ws in words for w in ws]
    return pd.util.hash_array(flat, categorize=True) if len(flat) else np.empty(0, np.uint64), offsets


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; of the whole sequence where it is shorter. No words, none."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = out * MIX + words[k : len(words) - n + 1 + k]
    return mixed(out + np.uint64(n))


class Lookup:
    """Finds the places of integers among ``keys``, which are distinct and hold every integer asked for.

    Each key has a slot in a hash table; keys whose slot is taken go to a further table with another
    hash. Most are found at the first try, many times as fast as by binary search.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables = keys, []
        left = np.arange(len(keys), dtype=np.int32)
        while len(left) or not self.tables:
            self.tables.append(np.zeros(2 << len(left).bit_length(), np.int32))
            slots = self._slots(keys[left], len(self.tables) - 1)
            self.tables[-1][slots] = left
            left = left[self.tables[-1][slots] != left]

    def _slots(self, keys: np.ndarray, table: int) -> np.ndarray:
        bits = len(self.tables[table]).bit_length() - 1
        spread = keys.view(np.uint64) * (MIX + np.uint64(2 * table))
        return (spread >> np.uint64(64 - bits)).view(np.int64)

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        places = self.tables[0][self._slots(wanted, 0)]
        left = np.flatnonzero(self.keys[places] != wanted) if len(wanted) else places
        for table in range(1, len(self.tables)):
            places[left] = self.tables[table][self._slots(wanted[left], table)]
            left = left[self.keys[places[left]] != wanted[left]]
        return places
