"""Token ids in compressed, checksummed files.

Documents are tokenized in ascending order of their ids and written as a Parquet table of
segments. A segment holds whole documents, mostly four to eight million ids, as one sequence coded by
``range_coder``: blocks that are decoded, and checked against their CRC-32, without each other.
Spark writes and reads the files, so they may lie in any store that Spark reaches, and a task that
is run again replaces its own files only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays, range_coder
from tillroll.llm.byte_tokens import WordTokenizer

SEGMENT_IDS = 4 << 20
CHUNK_BYTES = 8 << 20  # of text, tokenized together
SEGMENTS = (
    "part int, segment int, n_ids long, doc_ids array<long>, lengths array<int>, ids array<int>, frequencies array<int>, "
    "checksums array<long>, blocks array<binary>"
)


@lru_cache(maxsize=1)
def _loaded(path: str, changed: int) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    try:
        return WordTokenizer(path).encode_all
    except ValueError:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)

        def encode_all(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = [np.array(library.encode(text, add_special_tokens=False).ids, np.uint32) for text in texts]
            return np.concatenate(ids), np.array([len(own) for own in ids])

        return encode_all


def tokenizer_of(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes texts with a tokenizer file, by the fast way where the file allows it: gives the ids of all
    texts in order and how many each text has. A process loads a file once, and again when it has changed."""
    return _loaded(path, os.stat(path).st_mtime_ns)


def _segments(batches, tokenizer: str, end_id: int):
    encode, part, segment = tokenizer_of(tokenizer), TaskContext.get().partitionId(), 0
    doc_ids: list[int | None] = []
    lengths: list[np.ndarray] = []
    parts: list[np.ndarray] = []

    def coded() -> pa.RecordBatch:
        packed = range_coder.encode(np.concatenate(parts))
        row = {
            "part": part, "segment": segment, "n_ids": packed.length, "doc_ids": doc_ids, "lengths": np.concatenate(lengths).astype(np.int32),
            "ids": packed.ids.astype(np.int32), "frequencies": packed.frequencies.astype(np.int32),
            "checksums": packed.checksums, "blocks": packed.blocks,
        }
        return pa.RecordBatch.from_pylist([row], SEGMENT_TYPES)

    for batch in batches:
        for chunk in arrays.chunks(batch, size=CHUNK_BYTES):
            ids, counts = encode([text or "" for text in chunk.column("text").to_pylist()])
            held = sum(map(len, parts))
            # A small rest joins the segment before it: coding takes as many steps for few ids as for many.
            if held >= 2 * SEGMENT_IDS or held >= SEGMENT_IDS and len(ids) > SEGMENT_IDS // 4:
                yield coded()
                doc_ids, lengths, parts, segment = [], [], [], segment + 1
            doc_ids += chunk.column("doc_id").to_pylist()
            lengths.append(counts + 1)
            parts.append(np.insert(ids, np.cumsum(counts), end_id))
    if parts:
        yield coded()


SEGMENT_TYPES = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int32())), ("ids", pa.list_(pa.int32())), ("frequencies", pa.list_(pa.int32())),
    ("checksums", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary())),
])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, ident: str = "doc_id", text: str = "text") -> None:
    """Tokenize every text, append ``end_id`` to each and write the ids under the new folder ``path``.

    Documents stand in ascending order of their ids, null first; rows that share an id are
    ordered by their texts. Null counts as an empty text, which is its end id alone. ``tokenizer``
    is a file of the tokenizers library that every executor can open.
    """
    ordered = docs.select(F.col(ident).cast("long").alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(partial(_segments, tokenizer=tokenizer, end_id=end_id), SEGMENTS).write.parquet(path)


def decoded(row: dict) -> list[np.ndarray]:
    """The ids of each document of a segment, its row as a dictionary."""
    packed = range_coder.Coded(np.asarray(row["ids"], "<u4"), np.asarray(row["frequencies"], np.int64), row["blocks"], row["checksums"], row["n_ids"])
    return np.split(range_coder.decode(packed), np.cumsum(row["lengths"])[:-1])


def _read(batches):
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            arrays_of = {name: row[name].values.to_numpy() for name in ("ids", "frequencies", "lengths")}
            documents = decoded({name: value.as_py() for name, value in row.items() if name not in arrays_of} | arrays_of)
            lengths = np.array([len(ids) for ids in documents], np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": row["doc_ids"].values.cast(pa.int64()), "start": np.cumsum(lengths) - lengths + row["start"].as_py(), "n_tokens": lengths,
                "ids_crc32": pa.array([zlib.crc32(ids) for ids in documents], pa.int64()),
            })


def read_token_index(spark, path: str) -> DataFrame:
    """Decode all files under ``path``: one row per document with ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("part_ids").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("before_part"))
    starts = segments.select("part", "segment", "n_ids").join(parts, "part").select(
        "part", "segment",
        (F.col("before_part") + F.coalesce(F.sum("n_ids").over(earlier(Window.partitionBy("part").orderBy("segment"))), F.lit(0))).alias("start"),
    )
    return segments.join(starts, ["part", "segment"]).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")
