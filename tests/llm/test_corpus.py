"""Corpus operators over small texts made up for these tests, against plain Python."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (
    decontamination, exact_dedup, language_id, license_scan, mixing, near_dedup, personal_data, quality, range_coder, scoring, token_files,
)
from tillroll.llm.shared import run_folder

COLUMNS = "doc_id long, text string, source string, lang string, label string"


def words(seed: int, n: int, pool: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, an empty text, a long one and a column whose name operators use themselves."""
    text = words(1, 200)
    rows = [
        (0, text, "a", "en", "x"), (1, text.upper(), "a", "en", None), (2, text + " end", "b", None, None), (3, None, None, "en", None),
        (4, "", "b", "fr", None), (5, words(2, 30_000), "c", "fr", None), (6, words(3, 200), None, "fr", None), (7, "one", "a", None, None),
        (8, "one", "a", None, None),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_mix_meets_its_targets(docs):
    rows = mixing.mixture(docs).collect()
    assert len(rows) == 9 and all(r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_near_copies_form_one_group(docs):
    found = {r.doc_id: (r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, words=2).collect()}
    assert found == {0: (0, True), 1: (0, False), 2: (0, False), 3: (3, True), 4: (4, True), 5: (5, True), 6: (6, True), 7: (7, True), 8: (7, False)}


def test_copies_alike_only_through_their_original_form_one_group(spark):
    """Each copy is 85 per cent like the original; hardly any two copies are 80 per cent alike."""
    original = [f"w{k}" for k in range(200)]
    rows = [(1000, " ".join(original))]
    for copy in range(400):
        changed = set(random.Random(copy).sample(range(200), 16))
        rows.append((copy, " ".join(f"c{copy}x{k}" if k in changed else w for k, w in enumerate(original))))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()
    assert len(found) == 401 and {r.component_id for r in found} == {0}


def test_crowded_labels_miss_no_more_pairs(spark):
    """Pairs just over 80 per cent alike among thousands of texts that share half their words."""
    common = [f"w{k}" for k in range(100)]
    rows = []
    for k in range(2500):
        own = [f"d{k}x{n}" for n in range(60)]
        rows.append((2 * k, " ".join(common + own)))
        if k < 300:
            rows.append((2 * k + 1, " ".join(common + own[:-17] + [f"e{k}x{n}" for n in range(17)])))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()
    assert {r.doc_id for r in found if not r.kept} == {2 * k + 1 for k in range(300)}


def test_exact_copies_keep_the_largest_id(spark, docs):
    path = run_folder(spark, "texts")
    docs.write.parquet(path)
    state = run_folder(spark, "state")
    for _ in range(2):  # a second run finds no new files and the same groups
        rows = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_copies(spark, path, state).collect()}
        assert rows == {0: (1, 2), 1: (1, 2), 2: (2, 1), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (6, 1), 7: (8, 2), 8: (8, 2)}


def test_equal_digests_of_different_texts_are_told_apart(spark, docs):
    path = run_folder(spark, "texts")
    docs.write.parquet(path)
    rows = exact_dedup.exact_copies(spark, path, run_folder(spark, "state"), digest=lambda text: F.lit("same")).collect()
    assert {r.doc_id: r.kept for r in rows if r.doc_id in (0, 6, 7, 8)} == {0: True, 6: True, 7: False, 8: True}


def test_scores_are_probabilities(spark):
    """Over all one-byte texts, and the empty one, the chances of the model add up to less than 1."""
    training = [(k, "abab abba", True) for k in range(3)]
    asked = [(10 + k, chr(k), False) for k in range(33, 127) if not 65 <= k <= 90] + [(9, None, False)]
    rows = scoring.score_texts(spark.createDataFrame(training + asked, "doc_id long, text string, seen boolean"), ~F.col("seen")).collect()
    assert 0.1 < sum(10**r.score for r in rows if r.held_out) < 1
    assert {r.train_tokens for r in rows} == {9}


def test_languages(spark):
    sample = {"en": "the quick brown fox and the lazy dog were there with them", "fr": "le renard brun et les chiens sont avec elle dans une maison"}
    rows = [(k, " ".join(random.Random(k).sample(sample[lang].split(), 8)), lang) for k, lang in enumerate(["en", "fr"] * 40)]
    table = spark.createDataFrame([*rows, (80, None, "en"), (81, "12 34", "fr"), (82, "½ ² ①", "fr")], "doc_id long, text string, lang string")
    found = language_id.identify_languages(table, F.col("doc_id") % 5 == 0).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found if r.doc_id < 80)
    assert [r.lang_pred for r in found if r.doc_id >= 80] == ["und"] * 3


def test_quality_is_learned_from_labels(spark):
    rows = [(k, words(k, 80) if k % 2 else "### $$$ " * 40) for k in range(80)]
    table = spark.createDataFrame([*rows, (80, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)] + [(80, None)], "doc_id long, quality int")
    found = quality.score_quality(table, labels, F.col("doc_id") % 3 == 1).collect()
    assert len(found) == 81 and all(r.predicted == r.doc_id % 2 for r in found if r.doc_id < 80)
    assert {r.score for r in quality.score_quality(table, labels.limit(0), F.lit(False)).collect()} == {0.5}


def test_quotations_are_found_despite_edits(spark):
    item = words(9, 30)
    edited = item.replace("w1", "x1", 2).replace(" ", "  ", 3)
    table = spark.createDataFrame([(1, f"before {item} after"), (2, f"before {edited} after"), (3, words(4, 300)), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_quotations(table, items).collect()} == {(1, 7), (2, 7)}


def test_quotations_may_use_the_whole_edit_budget(spark):
    """Items of several lengths with a tenth of their characters replaced, and with two more than that."""
    rows, items = [], []
    for k, length in enumerate((81, 149, 226, 394)):
        item = words(70 + k, 150)[:length].strip().ljust(length, "z")
        items.append((k, item))
        for extra in (0, 2):
            edited = list(item)
            for place in random.Random(k).sample([n for n, c in enumerate(item) if c != " "], length // 10 + extra):
                edited[place] = "#"
            rows.append((10 * k + extra, f"before {''.join(edited)} after"))
    found = decontamination.find_quotations(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(10 * k, k, len(item) // 10) for k, item in items}


def test_edit_distance_to_the_best_substring():
    def plain(pattern, text):
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            row, before = [i], row
            for j, t in enumerate(text, 1):
                row.append(min(before[j - 1] + (p != t), before[j] + 1, row[j - 1] + 1))
        return min(row)

    rng = random.Random(0)
    for _ in range(200):
        pattern, text = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (9, 30))
        assert decontamination.best_match(pattern, text)[0] == plain(pattern, text)


def test_licenses(spark):
    table = spark.createDataFrame([(1, words(1, 50) + " Licensed under the Apache License, Version 2.0. " + words(2, 50)), (2, words(3, 90)), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in license_scan.find_licenses(table).collect()] == [(1, "Apache")]


def test_every_one_of_many_short_license_texts_is_found(spark):
    for name, notice in license_scan.NOTICES:
        table = spark.createDataFrame([(k, notice) for k in range(40)], "doc_id long, text string").coalesce(1)
        found = [r.doc_id for r in license_scan.find_licenses(table).where(F.col("license") == name).collect()]
        assert sorted(found) == list(range(40)), notice


def test_the_best_matching_license_of_a_place_counts(spark):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = {
        "GPL": header.format(""), "LGPL": header.format("Lesser "), "AGPL": header.format("Affero "),
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "Apache": "The ASF licenses this file to You under the Apache License, Version 2.0",
    }
    table = spark.createDataFrame([(k, f"{words(k, 40)} {text} {words(k + 9, 40)}") for k, text in enumerate(texts.values())], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in license_scan.find_licenses(table).collect()) == list(enumerate(texts))


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 30_000])
def test_range_coder_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % range_coder.ID_LIMIT
    assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_damaged_block_is_noticed():
    coded = range_coder.encode(np.arange(3000) % 50)
    coded.blocks[1] = bytes(len(coded.blocks[1]))
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(coded)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = run_folder(spark, "tokens")
    token_files.write_token_files(docs, path, file, 2)
    start = 0
    for row, doc in zip(token_files.read_token_index(spark, path).orderBy("start").collect(), docs.orderBy("doc_id").collect(), strict=True):
        ids = Tokenizer.from_file(file).encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_values_stand_where_plain_patterns_find_them(spark):
    """Random strings of the characters that matter; all addresses and numbers are made up."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("a1.@-+ (é😀", weights=[4, 9, 5, 3, 1, 1, 1, 1, 1, 1], k=60)) for _ in range(1500)]
    texts += ["1 " * 20_000, "a" * 100_000, "card 4111 1111 1111 1111, 10.0.0.255 and 10.0.0.256", None]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        spans = {(s.kind, s.start, s.end) for s in row.found}
        text = texts[row.doc_id] or ""
        for kind in ("email", "ip"):
            valid = lambda m: kind == "email" or all(int(p) < 256 for p in m[0].split("."))
            assert {s for s in spans if s[0] == kind} == {(kind, *m.span()) for m in re.finditer(PLAIN[kind], text) if valid(m)}
    card = next(r for r in found if r.doc_id == 1502)
    assert card.sanitised == "card [card], [ip] and 10.0.0.256"


def test_terms_that_give_an_owner_away_are_hidden(spark):
    rows = [(k, f"{words(k, 12)} zyx {words(50 + k, 2)} is reached at some{k % 2}one@mail.example.com {words(90 + k, 12)}") for k in range(8)]
    rows += [(100 + k, words(200 + k, 300) + " is reached at") for k in range(60)]
    rows = [(k, t.replace("zyx", "zyx" if k % 2 else "the")) for k, t in rows]
    found = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "zyx" not in found[1].sanitised and "[email]" in found[1].sanitised
    assert all(not found[k].found and found[k].sanitised is None for k in range(100, 160))


def test_edited_copies_of_one_text_are_grouped_as_by_comparing_all(spark):
    """500 copies of a text with up to a third of the words replaced, some of them edited from another copy."""
    draw = random.Random(11)
    texts = [[f"w{k}" for k in range(150)]]
    for copy in range(1, 500):
        text = list(draw.choice(texts) if copy % 4 == 0 else texts[0])
        for place in draw.sample(range(150), draw.randint(0, 50)):
            text[place] = f"c{copy}x{place}"
        texts.append(text)
    root = list(range(len(texts)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    sets = [set(text) for text in texts]
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    found = near_dedup.near_duplicates(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"), words=1)
    differ = [r.doc_id for r in found.collect() if r.component_id != top(r.doc_id)]
    assert len({top(k) for k in range(500)}) > 50 and not differ


def _barely_alike(words):
    """Made-up texts that share 160 shingles and have 21 of their own. Only the two texts of a pair share one more,
    which makes them just over 80 per cent alike; all others are just under."""
    common = " ".join(f"w{k}" for k in range(160 + words - 1))
    own = lambda k: " ".join(f"d{k}x{n}" for n in range(21 - words))
    return [(k, f"{common} {own(k)} {' '.join(f'p{k // 2}x{n}' for n in range(words))}") for k in range(200)]


def test_crowded_region_links_texts_that_share_a_single_difference(spark):
    found = near_dedup.near_duplicates(spark.createDataFrame(_barely_alike(2), "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k in range(200)}


def test_documents_of_a_crowded_region_are_told_apart_by_five_word_shingles(spark, scratch_dir):
    texts = spark.createDataFrame(_barely_alike(5), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.distinct_documents(spark, texts, scratch_dir).collect()} == set(range(0, 200, 2))


def test_copies_that_lack_the_same_words_are_not_all_compared(spark):
    """Made-up differences from a text of 100 words: 300 close copies and 300 far ones, all of which lack one of
    three words. Only the copies 1 and 300 are alike: they share 15 changes."""
    shared = list(range(1000, 1015))
    close = [(k, 0, 100, [k % 3, 10_000 + k] + (shared if k == 1 else [])) for k in range(1, 300)]
    far = [(k, 0, 100, [k % 3, *range(20_000 + 40 * k, 20_000 + 40 * k + 30 - (15 if k == 300 else 0))] + (shared if k == 300 else [])) for k in range(300, 600)]
    apart = spark.createDataFrame([(0, 0, 100, []), *close, *far], "doc_id long, region long, n_shingles long, changes array<long>")
    roots = spark.createDataFrame([(k, 0) for k in range(1, 300)], "member long, root long")
    pairs = near_dedup.sharing_differences(apart, roots, 80).persist()
    assert pairs.count() < 600
    assert [tuple(r) for r in near_dedup.alike_by_differences(pairs, apart, 80).collect()] == [(1, 300)]
