"""Text scores and word-level tokenizing against plain Python, on small texts made up for these tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import scoring, token_files
from tillroll.llm.arrays import Lookup
from tillroll.llm.byte_tokens import WordTokenizer

TEXTS = ["x = 1\n\n\n\ty = 2", "x = 1 y = 2", None, "", " \t\n", "the cat", "The  cat\nsat", "ünï  code", "the cat", "z" * 5000, "new words only"]


def plain_scores(texts: list[str], held: list[bool], order: int) -> list[float]:
    """The byte-context model by its definition, with dictionaries of followers."""
    followers: dict[bytes, Counter] = {}
    edge = b"\xff"
    runs = [[(edge * order + t.encode() + edge)[k : k + order + 1] for k in range(len(t.encode()) + 1)] for t in texts]
    level = Counter(run for own, h in zip(runs, held) if not h for run in own)
    for length in range(order, -1, -1):
        for run, n in level.items():
            followers.setdefault(run[:-1], Counter())[run[-1]] = n
        level = Counter(run[1:] for run in level)

    def log_probability(context: bytes, byte: int) -> float:
        score, excluded = 0.0, set()
        while True:
            seen = {b: n for b, n in followers.get(context, {}).items() if b not in excluded}
            total = sum(seen.values())
            if byte in seen:
                return score + math.log10((seen[byte] - 0.5) / total)
            if seen:
                score += math.log10(len(seen) * 0.5 / total)
            excluded |= set(seen)
            if not context:
                return score - math.log10(256 - len(excluded))
            context = context[1:]

    return [sum(log_probability(run[:-1], run[-1]) for run in own) for own in runs]


def test_scores_are_those_of_the_plain_model(spark):
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(TEXTS)], "doc_id long, text string")
    rows = scoring.score_texts(docs, F.col("doc_id") % 4 == 1).orderBy("doc_id").collect()
    lower = [(text or "").lower() for text in TEXTS]
    held = [k % 4 == 1 for k in range(len(TEXTS))]
    tokens = [[*text.encode().split(), None] for text in lower]
    counts = Counter(token for own, h in zip(tokens, held) if not h for token in own)
    smoothing = math.log10(counts.total() + len(counts) + 1)
    for row, own, score in zip(rows, tokens, plain_scores(lower, held, scoring.ORDER), strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), counts.total())
        assert row.base_score == pytest.approx(sum(math.log10(counts[t] + 1) - smoothing for t in own))
        assert row.score == pytest.approx(score)
    assert rows[0].base_score == rows[1].base_score and rows[0].score != rows[1].score  # only the layout differs


@pytest.mark.parametrize("n", [0, 1, 2, 50_000])
def test_lookup_finds_every_key(n):
    keys = np.unique(np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n))
    wanted = np.random.default_rng(1).permutation(np.repeat(keys, 2))
    assert (keys[Lookup(keys)(wanted)] == wanted).all()


def test_word_tokenizer_gives_the_library_s_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    fast, library = WordTokenizer(path), Tokenizer.from_file(path)
    odd = ["", " \n ", "It's 'tis we'LL x.'s", "ΟΔΟΣ Σ", "İstanbul", "é ́", "a\x1cb", "a\0b", "x<|endoftext|>y", "½²Ⅷ①", "\U0001f600\U0001f468‍\U0001f469", "͸a", "a\u0085b c"]
    rng = random.Random(5)
    letters = "aaeeiinosstt'.,-09AZéßΣσ中́ \n\t\x1f<|>" + "\U0001f600"
    for text in [*odd, *("".join(rng.choices(letters, k=60)) for _ in range(3000))]:
        assert np.frombuffer(fast(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_of_many_texts_are_encoded_together_and_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, asked = WordTokenizer(path), []
    merges = tokenizer.encoding

    class Counting:
        """Notes what the merges are run on."""

        def encode_to_numpy(self, text):
            asked.append(text)
            return merges.encode_to_numpy(text)

    texts = ["The cat's mat, é", "", "the mat's \x1c cat", "mat mat 'll 42", "'S'RE're'd x''s"] * 20
    expected = [tokenizer.library.encode(text, add_special_tokens=False).ids for text in texts]
    tokenizer.encoding = Counting()
    ids, counts = tokenizer.encode_all(texts)
    assert counts.tolist() == [len(own) for own in expected] and ids.tolist() == [i for own in expected for i in own]
    assert len(asked) == 1 and asked[0].split("\0").count("mat") == 1


def test_a_tokenizer_file_is_loaded_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_files.tokenizer_of(path) is token_files.tokenizer_of(path)
