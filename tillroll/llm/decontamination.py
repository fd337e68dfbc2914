"""Documents that quote items of an evaluation set, exactly or with a few edits.

An item may differ from its quotation by a budget of edits. Split into one piece more than the
budget, at least one piece must appear unchanged, so an exact multi-pattern search for the pieces
finds every quotation. Around each hit the item is verified with Myers' bit-parallel edit
distance. Neighbouring pieces are verified first, with their share of the budget, which
rejects nearly all chance hits after a few characters.

Items are searched for in blocks of bounded size, each in one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.1          # edits per character of an item that a quotation may have
BLOCK_CHARS = 4_000_000   # characters of items searched for in one pass
FOUND = "doc_id long, item_id long, edits int, start long"


def plain(text: str | None) -> str:
    """Lower-case text with single spaces, so layout and case hide no quotation."""
    return " ".join((text or "").lower().split())


def edit_budget(length: int, rate: float = ERROR_RATE) -> int:
    """Edits allowed for an item: ``rate`` of its length, rounded down."""
    return int(length * rate + 1e-9)


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any substring of ``text``, and where that one ends.

    Myers' algorithm: one column of the distance matrix is a pair of bit vectors, and each
    character of the text updates it in a few operations on whole integers.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for k, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << k
    up, down, score = full, 0, size
    best = size, 0
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up) & full
        right_down = diagonal & up
        score += bool(right_up & top) - bool(right_down & top)
        right_up = right_up << 1 & full
        right_down = right_down << 1 & full
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
        if score < best[0]:
            best = score, end
    return best


@dataclass(frozen=True)
class Piece:
    """A piece of an item and the ever larger parts around it, as (start, stop, budget)."""

    item: int
    start: int
    parts: tuple[tuple[int, int, int], ...]


def pieces(item: int, text: str, budget: int) -> Iterator[tuple[str, Piece]]:
    """Split an item into budget + 1 pieces, by halves whose budgets add up to one less than their
    parent's: with no more edits than the parent may have, one half keeps within its own."""

    def split(start: int, stop: int, budget: int, around: tuple) -> Iterator[tuple[str, Piece]]:
        if budget == 0:
            yield text[start:stop], Piece(item, start, around)
            return
        left = (budget - 1) // 2
        middle = start + (stop - start) * (left + 1) // (budget + 1)
        for a, b, share in ((start, middle, left), (middle, stop, budget - 1 - left)):
            yield from split(a, b, share, ((start, stop, budget), *around))

    yield from split(0, len(text), budget, ())


def _search(batches, items: list[tuple[int, str]], rate: float):
    texts = dict(enumerate(text for _, text in items))
    patterns: dict[str, list[Piece]] = {}
    for k, text in texts.items():
        for piece, where in pieces(k, text, edit_budget(len(text), rate)):
            patterns.setdefault(piece, []).append(where)
    automaton = ahocorasick.Automaton()
    for piece, wheres in patterns.items():
        automaton.add_word(piece, (len(piece), wheres))
    automaton.make_automaton()
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            found: dict[int, tuple[int, int]] = {}
            text = plain(text)
            for last, (length, wheres) in automaton.iter(text):
                for where in wheres:
                    if found.get(where.item, (1,))[0] == 0:
                        continue
                    origin = last + 1 - length - where.start
                    edits = start = 0
                    for a, b, budget in where.parts:
                        left = max(0, origin + a - budget)
                        edits, end = best_match(texts[where.item][a:b], text[left : origin + b + budget])
                        if edits > budget:
                            break
                        start = max(0, left + end - (b - a))
                    else:
                        start = start if where.parts else origin
                        found[where.item] = min(found.get(where.item, (edits, start)), (edits, start))
            rows += [(doc, items[k][0], edits, start) for k, (edits, start) in found.items()]
        yield pa.RecordBatch.from_pydict(
            {c: [r[k] for r in rows] for k, c in enumerate(("doc_id", "item_id", "edits", "start"))},
            pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int64())]),
        )


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        text = plain(row.text)
        if text:
            block.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_quotations(
    docs: DataFrame, benchmark: DataFrame, ident: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
    rate: float = ERROR_RATE,
) -> DataFrame:
    """Evaluation items quoted in documents, within an edit budget of ``rate`` of their length.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``edits`` (the fewest found) and
    ``start`` (about where, in characters of the text with single spaces). Case and white space do
    not count. Null and empty texts or items match nothing; items with equal text are all reported.
    Repeated document rows report their matches once each.
    """
    source = docs.where(F.col(text).isNotNull()).select(F.col(ident).cast("long").alias("doc_id"), F.col(text).alias("text"))
    wanted = benchmark.select(F.col(item).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    found = [source.mapInArrow(partial(_search, items=block, rate=rate), FOUND) for block in _blocks(wanted)]
    return reduce(DataFrame.unionByName, found) if found else source.sparkSession.createDataFrame([], FOUND)
