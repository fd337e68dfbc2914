"""An adaptive range coder for sequences of token ids.

A sequence is cut into blocks that are coded independently. Three predictions are mixed for
every id: the id that last followed the two before it (order 2), the one that last followed the id
before it (order 1), and how often each id occurs in the whole sequence (order 0). How much each
of them counts is learned within the block, apart for every level of confidence of the first two.

All blocks of a sequence advance together, one id at a time, so each step is a few NumPy
operations over as many elements as there are blocks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 1024
ID_LIMIT = 1 << 22          # ids are below this; so are the distinct ids of a sequence
ID_BITS = 20, 22            # resolution of the order-0 frequencies, for few and for many distinct ids
CHOICE_BITS = 10            # resolution of the mixing weights when used
CHANCE_BITS = 15            # and when learned
CHANCE_TOP = (1 << CHANCE_BITS) - 1
LEARNING = 4                # a chance moves by 1 / 2**LEARNING of the way to what came
TABLE_SLOTS = 1 << 10       # contexts remembered per block and order
NEXT_CONFIDENCE = np.array([1, 2, 3, 3, 1], np.int32)  # of a prediction that was right, by the one before; last, of a new one
MIXES = 32                  # sets of mixing weights per block
WORD = np.uint64(32)        # bits written or read at a time
LOW_WORD = np.uint64((1 << 32) - 1)


@dataclass
class Coded:
    """A coded sequence: its distinct ids with their frequencies, most frequent first, and its blocks."""

    ids: np.ndarray
    frequencies: np.ndarray
    blocks: list[bytes]
    checksums: list[int]
    length: int


class _Predictions:
    """What the blocks have seen so far. A symbol is the rank of an id by frequency."""

    def __init__(self, blocks: int):
        rows = np.arange(blocks)
        self.slots, self.mixes = rows * TABLE_SLOTS, rows * MIXES
        self.tables = [np.zeros(blocks * TABLE_SLOTS, np.int32) for _ in range(2)]  # symbol * 4 + confidence
        sure, mix = np.array([1, 16, 32, 48], np.int32) << CHANCE_BITS - 6, np.arange(MIXES)
        # The chance that order 2 is right and, below it, that order 1 is where order 2 is wrong.
        self.chances = np.tile(sure[mix >> 2 & 3] << CHANCE_BITS | np.where(mix < 16, sure[mix & 3], 1).astype(np.int32), blocks)
        self.last = self.earlier = np.zeros(blocks, np.int32)

    def look_up(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The order-2 and order-1 predictions and where the choices order 2 and order 1 end in the
        range of a choice; order 0 has the rest."""
        contexts = self.last * np.int32(40503) + self.earlier >> 4, self.last
        self.places = [(context & TABLE_SLOTS - 1).astype(np.int64) + self.slots for context in contexts]
        self.found = two, one = [table.take(places) for table, places in zip(self.tables, self.places)]
        second, first = two >> 2, one >> 2
        self.mix = ((two & 3) << 2 | one & 3 | (second == first).astype(np.int32) << 4).astype(np.int64) + self.mixes
        chances = self.chances.take(self.mix)
        self.by_two, self.by_one = chances >> CHANCE_BITS, chances & CHANCE_TOP
        end_two = (self.by_two * np.int32(1021) >> CHANCE_BITS) + 1
        return second, first, end_two.astype(np.uint64), (end_two + ((1022 - end_two) * self.by_one >> CHANCE_BITS) + 1).astype(np.uint64)

    def learn(self, symbols: np.ndarray, not_two: np.ndarray, by_none: np.ndarray) -> None:
        """Take in the symbols that came, whether order 2 was wrong and whether order 0 gave them."""
        not_two, by_one = not_two.astype(np.int32), (not_two ^ by_none).astype(np.int32)
        two = self.by_two + ((1 - not_two) * np.int32(CHANCE_TOP) - self.by_two >> LEARNING)
        one = self.by_one + (by_one * np.int32(CHANCE_TOP) - self.by_one >> LEARNING) * not_two
        self.chances[self.mix] = two << CHANCE_BITS | one
        fresh = symbols << 2
        for table, places, found in zip(self.tables, self.places, self.found):
            table[places] = fresh + NEXT_CONFIDENCE.take(np.minimum(found ^ fresh, 4))
        self.earlier, self.last = self.last * np.int32(30011), symbols


class _Intervals:
    """The three choices' parts of the blocks' intervals."""

    def __init__(self, blocks: int):
        self.ends = np.zeros((4, blocks), np.uint64)
        self.rows, self.blocks = np.arange(blocks), blocks

    def divide(self, width: np.ndarray, end_two: np.ndarray, end_one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = width >> np.uint64(CHOICE_BITS)
        self.ends[3] = width
        return np.multiply(unit, end_two, out=self.ends[1]), np.multiply(unit, end_one, out=self.ends[2])

    def part(self, not_two: np.ndarray, by_none: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the chosen part."""
        self.place = (not_two.astype(np.int64) + by_none.astype(np.int64)) * self.blocks + self.rows
        start = self.ends.take(self.place)
        return start, self.ends.take(self.place + self.blocks) - start

    def chosen(self, *given: np.ndarray) -> np.ndarray:
        """Of what each of the orders gives, that of the chosen one."""
        return np.concatenate(given).take(self.place)


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to a power of two, none below 1."""
    total = 1 << ID_BITS[len(counts) > 1 << ID_BITS[0] - 3]
    scaled = counts * (total - len(counts)) // counts.sum() + 1
    scaled[0] += total - scaled.sum()
    return scaled


def _order_none(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Start and size of each symbol's part, after them the whole for symbols given by other orders, and the bits of the whole."""
    total = frequencies.sum()
    return np.append(np.cumsum(frequencies) - frequencies, 0).astype(np.uint64), np.append(frequencies, total).astype(np.uint64), np.uint64(int(total).bit_length() - 1)


def encode(ids: np.ndarray) -> Coded:
    """Code a sequence of ids from 0 up to below ``ID_LIMIT``; it may be empty."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < ID_LIMIT:
        raise ValueError(f"ids must be at least 0 and below {ID_LIMIT}")
    if not len(ids):
        return Coded(np.zeros(0, np.int64), np.zeros(0, np.int64), [], [], 0)
    counts = np.bincount(ids)
    known = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    frequencies = _frequencies(counts[known])
    starts, sizes, bits = _order_none(frequencies)
    symbol_of = np.zeros(len(counts), np.int32)
    symbol_of[known] = np.arange(len(known))
    blocks = -(-len(ids) // BLOCK_IDS)
    symbols = np.zeros(blocks * BLOCK_IDS, np.int32)
    symbols[: len(ids)] = symbol_of[ids]
    seen, parts = _Predictions(blocks), _Intervals(blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, ~np.uint64(0))
    words = np.zeros((blocks, BLOCK_IDS + 2), np.uint32)
    written = np.zeros(blocks, np.int64)

    def add(more: np.ndarray) -> None:
        """Move the intervals up; what leaves the 64 bits is carried into the words before."""
        np.add(low, more, out=low)
        rows = np.flatnonzero(low < more)
        places = written[rows]
        while len(rows):
            places = places - 1
            words[rows, places] += np.uint32(1)
            still = words[rows, places] == 0
            rows, places = rows[still], places[still]

    for wanted in np.ascontiguousarray(symbols.reshape(-1, BLOCK_IDS).T)[: len(ids)]:
        second, first, end_two, end_one = seen.look_up()
        not_two = wanted != second
        by_none = not_two & (wanted != first)
        parts.divide(width, end_two, end_one)
        start, size = parts.part(not_two, by_none)
        unit = size >> bits
        symbol = np.maximum(wanted, ~by_none * np.int32(len(known))).astype(np.int64)
        add(start + unit * starts.take(symbol))
        width = unit * sizes.take(symbol)
        rows = np.flatnonzero(width <= LOW_WORD)
        words[rows, written[rows]] = low[rows] >> WORD
        written[rows] += 1
        low[rows] <<= WORD
        width[rows] <<= WORD
        seen.learn(wanted, not_two, by_none)
    add(np.full(blocks, LOW_WORD))  # the interval holds a number that ends in a word of zeros
    words[np.arange(blocks), written] = low >> WORD
    return Coded(
        known, frequencies, [row[: n + 1].astype("<u4").tobytes() for row, n in zip(words, written)],
        [zlib.crc32(ids[k : k + BLOCK_IDS].astype("<u4").tobytes()) for k in range(0, len(ids), BLOCK_IDS)], len(ids),
    )


def decode(coded: Coded) -> np.ndarray:
    """The ids of a coded sequence; a block that does not meet its checksum is an error."""
    if not coded.length:
        return np.zeros(0, np.int64)
    blocks = len(coded.blocks)
    starts, sizes, bits = _order_none(coded.frequencies)
    symbol_at = np.repeat(np.arange(len(coded.ids), dtype=np.int32), coded.frequencies)
    longest = max(map(len, coded.blocks)) // 4 + 2
    words = np.zeros((blocks, longest), np.uint32)
    for row, block in zip(words, coded.blocks):
        row[: len(block) // 4] = np.frombuffer(block, "<u4")
    code = words[:, 0].astype(np.uint64) << WORD | words[:, 1]
    width = np.full(blocks, ~np.uint64(0))
    read = np.full(blocks, 2)
    seen, parts = _Predictions(blocks), _Intervals(blocks)
    steps = np.zeros((BLOCK_IDS, blocks), np.int32)
    for step in steps[: coded.length]:
        second, first, end_two, end_one = seen.look_up()
        end_two, end_one = parts.divide(width, end_two, end_one)
        not_two, by_none = code >= end_two, code >= end_one
        start, size = parts.part(not_two, by_none)
        code -= start
        unit = size >> bits
        # A damaged block may point anywhere; its checksum tells.
        symbol = symbol_at.take((code // unit).view(np.int64), mode="clip")
        step[:] = parts.chosen(second, first, symbol)
        symbol = np.maximum(symbol, ~by_none * np.int32(len(coded.ids))).astype(np.int64)
        code -= unit * starts.take(symbol)
        width = unit * sizes.take(symbol)
        rows = np.flatnonzero(width <= LOW_WORD)
        code[rows] = code[rows] << WORD | words[rows, np.minimum(read[rows], longest - 1)]
        width[rows] <<= WORD
        read[rows] += 1
        seen.learn(step, not_two, by_none)
    ids = coded.ids[steps.T.ravel()[: coded.length]]
    for k, checksum in enumerate(coded.checksums):
        if zlib.crc32(ids[k * BLOCK_IDS : (k + 1) * BLOCK_IDS].astype("<u4").tobytes()) != checksum:
            raise ValueError(f"block {k} is damaged")
    return ids
