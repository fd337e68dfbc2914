"""Packing documents into training sequences of a fixed length.

Documents are tokenized and only those longer than a sequence are cut. The pieces are dealt at random
into blocks of some thousands, so that any number of them is packed by as many tasks as there are
blocks and each block still has pieces of every length. Within a block:

1. Pieces longer than a quarter of a sequence are sorted and divided into groups of equal size; every
   length counts as the longest of its group, which leaves few different lengths.
2. A linear program over *configurations*, the ways to fill one sequence with these lengths, finds how
   often to use each. Configurations are generated as the program asks for them.
3. Real pieces take the places: each place gets the longest piece that leaves the later places of its
   sequence their planned length. What whole configurations leave over, and all short pieces, longest
   first, go where they leave the least room.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import chunks
from tillroll.llm.shared import settled
from tillroll.llm.byte_tokens import ByteTokenizer

BLOCK_PIECES = 16_384
GROUPS = 48             # different lengths left by rounding up
SHORT = 4               # pieces of at most a quarter of a sequence fill what others leave
CONFIGURATIONS = 2_000  # configurations tried at most; stopping earlier costs room, never a piece
PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"


def _fullest(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size make the most valuable sequence."""
    worth, chosen = np.zeros(capacity + 1), []
    room = np.arange(capacity + 1)[:, None] - sizes
    fits, room = room >= 0, np.maximum(room, 0)
    for _ in range(capacity // int(sizes.min())):
        options = np.where(fits, worth[room] + values, 0.0)
        best = options.argmax(axis=1)
        grown = options[np.arange(capacity + 1), best]
        chosen.append(np.where(grown > worth + 1e-12, best, -1))
        worth = np.maximum(worth, grown)
    counts, left = np.zeros(len(sizes)), capacity
    for best in reversed(chosen):
        if best[left] >= 0:
            counts[best[left]] += 1
            left -= sizes[best[left]]
    return counts


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The configurations (one per column) that hold ``wanted`` pieces of each size in the fewest
    sequences, and how often, in fractions, each is used."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(CONFIGURATIONS):
        values = np.linalg.solve(basis.T, np.ones(len(sizes)))
        entering = _fullest(values, sizes, capacity)
        if values @ entering <= 1 + 1e-6:
            break
        used, change = np.linalg.solve(basis, np.column_stack([wanted, entering])).T
        ratios = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, ratios.argmin()] = entering
    return basis, np.maximum(np.linalg.solve(basis, wanted.astype(float)), 0)


class _ByLength:
    """Members, pieces or open sequences, by a length; bit n of ``present`` is set while there is one of length n."""

    def __init__(self, capacity: int):
        self.members: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.present = 0

    def put(self, member: int, length: int) -> None:
        self.members[length].append(member)
        self.present |= 1 << length

    def take(self, length: int) -> int:
        member = self.members[length].pop()
        if not self.members[length]:
            self.present ^= 1 << length
        return member

    def least_from(self, length: int) -> int:
        """The shortest length present that is at least ``length``, or -1."""
        enough = self.present >> length
        return length + (enough & -enough).bit_length() - 1 if enough else -1

    def most_up_to(self, length: int) -> int:
        """The longest length present that is at most ``length``, or -1."""
        return (self.present & (2 << length) - 1).bit_length() - 1


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its place there. Lengths are from 1 to ``capacity``."""
    sequence, offset, sequences = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    large = order[lengths[order] > capacity // SHORT]
    waiting, opened = _ByLength(capacity), _ByLength(capacity)
    for member in large[::-1].tolist():
        waiting.put(member, int(lengths[member]))
    if len(large):
        groups = np.array_split(large, min(GROUPS, len(large)))
        sizes = np.array([lengths[group[0]] for group in groups])
        found, used = configurations(sizes, np.array([len(group) for group in groups]), capacity)
        for configuration, times in zip(found.T.round().astype(int), np.floor(used + 1e-6).astype(int)):
            planned = np.repeat(sizes, configuration).tolist()
            for _ in range(times):
                end, later = 0, sum(planned)
                for size in planned:
                    later -= size
                    length = waiting.most_up_to(capacity - end - later)
                    if length >= 0:
                        member = waiting.take(length)
                        sequence[member], offset[member] = sequences, end
                        end += length
                if end:
                    opened.put(sequences, capacity - end)
                    sequences += 1
    rest = [member for members in reversed(waiting.members) for member in members]
    for member in [*rest, *order[len(large):].tolist()]:
        length = int(lengths[member])
        room = opened.least_from(length)
        if room < 0:
            room, own, sequences = capacity, sequences, sequences + 1
        else:
            own = opened.take(room)
        sequence[member], offset[member] = own, capacity - room
        opened.put(own, room - length)
    return sequence, offset


def _pieces(batches, tokenizer: str, end_id: int, capacity: int):
    """Tokenize every text and cut what is longer than a sequence; the first piece may be shorter."""
    encode, row = ByteTokenizer(tokenizer), TaskContext.get().partitionId() << 33
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for chunk in chunks(batch):
            rows = []
            for ident, text in zip(chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((row, ident, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
                    row += 1
            columns = zip(*rows)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["row", "doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, ident: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers), ``sequence_id``
    and ``offset`` (its place in the sequence; pieces follow each other without a gap from 0).

    A document is the ids of its text and ``end_id``; a null or empty text is its end id alone. Rows
    that share an id, or have none, are packed as documents of their own. No rows give no rows.
    ``tokenizer`` is a byte-level file of the tokenizers library that every executor can open.
    """
    source = docs.select(F.col(ident).cast("long").alias("doc_id"), F.col(text).alias("text"))
    cut = partial(_pieces, tokenizer=tokenizer, end_id=end_id, capacity=capacity)
    pieces = settled(source.mapInArrow(cut, PIECES), "pieces")
    blocks = max(1, round(pieces.count() / BLOCK_PIECES))

    def packed(block: pa.Table) -> pa.Table:
        block = block.sort_by("row")
        sequence, offset = pack(block.column("length").to_numpy(), capacity)
        return block.drop_columns(["row", "block"]).append_column(
            "sequence_id", pa.array(sequence + (block.column("block")[0].as_py() << 32))
        ).append_column("offset", pa.array(offset))

    result = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).groupBy("block").applyInArrow(packed, result)
