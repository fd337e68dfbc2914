"""Packing, spelling variants and whitening against plain versions, on small rows made for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import packing, spelling, whitening
from tillroll.llm.byte_tokens import ByteTokenizer


def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {"length": F.lit("clash"), "word": F.lit(1), "n": F.lit(None).cast("int"), "block": F.lit(2)}
    )


# --- tokens -----------------------------------------------------------------------

def ids_of(text: str) -> bytes:
    """A text's ids by the tokenizers library itself."""
    return np.array(Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_ids_equal_those_of_the_tokenizers_library():
    encode, library = ByteTokenizer(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    parts = list(" \t\n\r\x0b\x1c\x85\xa0 　ab'st.,;!1½_é中́") + ["  ", "<|endoftext|>", "'ll", " I'm"]
    draw = random.Random(1)
    texts = ["", " " * 1_000_000 + "x", *("".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(5000))]
    texts += ["".join(draw.choices("etaoinshrdlucm", k=draw.randint(3, 14))) for _ in range(20_000)]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert encode(text) == np.array(expected.ids, "<u4").tobytes()


# --- packing ----------------------------------------------------------------------

def check_packed(lengths, sequence, offset, capacity):
    inside = defaultdict(list)
    for length, own, at in zip(lengths, sequence, offset):
        inside[own].append((at, at + length))
    for places in inside.values():
        places.sort()
        assert [a for a, _ in places] == [0, *(b for _, b in places[:-1])]
        assert places[-1][1] <= capacity
    return len(inside)


@pytest.mark.parametrize("least, most", [(1, 2048), (700, 1100), (1025, 2048), (513, 700), (1, 30)])
def test_packing_comes_near_the_fewest_sequences(least, most):
    lengths = np.random.default_rng(1).integers(least, most + 1, 6000)
    used = check_packed(lengths, *packing.pack(lengths, 2048), 2048)
    # No sequence holds two pieces of over half its length, nor more pieces than the shortest allow.
    bound = max(-(-lengths.sum() // 2048), (lengths > 1024).sum(), -(-len(lengths) // (2048 // least)))
    assert used <= 1.06 * bound + 1


def test_packing_finds_the_best_configurations():
    """Pairs of 1000 + 1048 and triples of 682 fill sequences exactly; longest-first packing does too few of either."""
    lengths = np.repeat([1000, 1048, 682], [300, 300, 900])
    assert check_packed(lengths, *packing.pack(lengths, 2048), 2048) == 600


def test_packing_few_and_equal_pieces():
    for lengths in ([], [5], [2048], [2048] * 3, [1024] * 5, [1, 2047]):
        lengths = np.array(lengths, np.int64)
        assert check_packed(lengths, *packing.pack(lengths, 2048), 2048) == -(-lengths.sum() // 2048)


def test_packed_documents_hold_all_tokens_once(spark):
    file = tokenizer_file()
    texts = [None, "", "same words", "same words", "long " * 5000, "<|endoftext|> and  spaces \n", *(f"text {k} " * k for k in range(300))]
    table = docs(spark, texts).unionByName(docs(spark, ["repeated id"])).unionByName(docs(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    rows = packing.pack_documents(table, file, 0).collect()
    check_packed(*zip(*((r.length, r.sequence_id, r.offset) for r in rows)), 2048)
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for ident, text in list(enumerate(texts))[1:]:
        ids = ids_of(text or "") + bytes(4)
        total = len(ids) // 4
        assert sum(length for _, _, length, _ in found[ident]) == total
        assert [piece for piece, *_ in found[ident]] == list(range(-(-total // 2048)))
        assert all(length == 2048 for _, _, length, _ in found[ident][1:])
        assert all(zlib.crc32(ids[4 * start : 4 * (start + length)]) == crc for _, start, length, crc in found[ident])
    assert len(found[0]) == 2 and len(found[None]) == 1
    assert packing.pack_documents(table.limit(0), file, 0).count() == 0


# --- spelling variants --------------------------------------------------------------

def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) == len(short) + 1 and any(long_[:k] + long_[k + 1 :] == short for k in range(len(long_)))


def expected_variants(counts: dict[str, int]):
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    around = {a: [b for b in words if near(a, b)] for a in words}
    forms = {}
    for word, others in around.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, form, root, words[word], len(around[word]), words.get(form)


def test_spelling_variants_equal_comparing_all_words(spark):
    draw = random.Random(2)
    counts = Counter({"".join(draw.choices("abé", k=draw.randint(4, 7))): draw.choice([2, 3, 4, 8, 17, 40]) for _ in range(700)})
    counts["x" * 3000], counts["x" * 2999] = 3, 6
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,)] * 9
    found = spelling.group_variants(spark.createDataFrame(rows, "word string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected_variants(counts))


def test_spelling_variants_of_documents(spark):
    texts = ["Colour colour, COLOUR colour! colour colour", "color color-color", None, "", "Émile 123 émile", "aaaaab aaaaab aaaaab aaaab aaaab aaaab"]
    found = {r.word: (r.form, r.root, r.n, r.n_near) for r in spelling.group_variants(spelling.words_of(docs(spark, texts))).collect()}
    assert found == {"colour": (None, "colour", 6, 1), "color": ("colour", "colour", 3, 1), "aaaaab": (None, "aaaaab", 3, 1), "aaaab": (None, "aaaab", 3, 1)}
    assert spelling.group_variants(spelling.words_of(docs(spark, texts).limit(0))).count() == 0


# --- whitening ----------------------------------------------------------------------

@pytest.mark.parametrize("dimensions, components", [(40, 5), (6, 16), (150, 8)])
def test_eigenpairs_equal_those_of_the_full_matrix(dimensions, components):
    draw = np.random.default_rng(3).standard_normal((500, dimensions))
    matrix = draw.T @ draw / 500
    values, vectors = whitening.largest_eigenpairs(matrix, dimensions, components)
    exact = np.linalg.eigvalsh(matrix)[::-1][:components]
    assert np.allclose(values, exact, rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_vectors_equal_a_dense_computation(spark):
    draw = np.random.default_rng(4).standard_normal((120, 12)) * np.arange(1, 13)
    rows = [(k, v.tolist()) for k, v in enumerate(draw)] + [(500 + k, draw[0].tolist()) for k in range(60)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0]), (905, []), (None, draw[1].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumns({"x": F.lit("clash"), "n": F.lit(0)})
    found = whitening.whiten(table.select("vec_id", whitening.quantised(F.col("embedding"), offset=10**6).alias("x")), 4).toPandas()
    x = np.floor(64 * draw).astype(np.int64) + 10**6
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(found) == 4 * 181 and set(found.n) == {120} and found.identity_error.max() < 1e-9
    deviation = ((120 * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    for component in range(4):
        own = found[found.component == component + 1].set_index("vec_id").sort_index().loc[0:119]
        sign = np.sign(own.whitened.iloc[0] * white[0, component])
        assert np.allclose(own.whitened * sign, white[:, component], atol=1e-9)
        assert np.allclose(own.explained, values[-1 - component] / values.sum())
        assert [int(v) for v in own.deviation] == list(deviation)


def test_whitening_nothing(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, x array<long>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
