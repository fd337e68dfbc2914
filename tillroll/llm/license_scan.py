"""License notices quoted in documents.

Notices are templates of a few words to a few paragraphs. A document is cut into overlapping
windows as long as the templates of a size class and half as long again, so that any quotation lies
whole in some window. Windows run on over neighbouring documents, and what they hold counts for
each document by itself. A window and a template that share a MinHash value in any band become a
candidate. With 16 bands of one value each, a window that holds 80 per cent of a template is
missed with a probability below 0.002 per cent. Candidates are verified by the share of
the template's word shingles that the window holds; of several licenses that match the same words, the
best match counts.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import chunks, hashed_words, shingles

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 16
NOT_WORDS = re.compile(rb"[^0-9A-Za-z\x80-\xff]+")
MATCHED = "doc_id long, license string, containment double, first_word long, quotations long"

# Names of licenses and the wording that texts use to declare them.
NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache", "Licensed under the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("GPL", "This work is licensed under the GNU General Public License"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("CC BY-NC", "Licensed under CC BY-NC 4.0"),
    ("CC BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC BY", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Apache", "licenses this file to You under the Apache License, Version 2.0"),
    ("BSD", "Licensed under the BSD License"),
    ("BSD", "Redistribution and use in source and binary forms are permitted provided that the above copyright notice and this "
            "paragraph are duplicated in all such forms"),
    ("LGPL", "Licensed under the GNU Lesser General Public License"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation"),
    ("LGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation"),
    ("LGPL", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL", "Licensed under the GNU Affero General Public License"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
            "this software to the public domain worldwide"),
    ("CC0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("EPL", "made available under the terms of the Eclipse Public License"),
    ("EPL", "The accompanying program is provided under the terms of this Eclipse Public License"),
)


def _word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, punctuation aside, and each text's offsets."""
    return hashed_words([NOT_WORDS.sub(b" ", (t or "").encode()) for t in texts])


def _banded(values: np.ndarray) -> np.ndarray:
    """Each shingle's hash in every band (rows are bands)."""
    multipliers = np.random.default_rng(2).integers(1, 2**63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
    return values[None, :] * multipliers[:, None]


def _candidate_windows(values: np.ndarray, length: int, step: int, minima: np.ndarray) -> np.ndarray:
    """Which windows (row: first shingle) and templates (column of ``minima``) share a band's minimum."""
    starts = np.arange(0, max(1, len(values) - length + step), step)
    lowest = np.full((BANDS, len(starts)), np.iinfo(np.uint64).max, np.uint64)
    blocks = np.minimum.reduceat(_banded(values), starts, axis=1)
    for k in range(-(-length // step)):
        np.minimum(lowest[:, : len(starts) - k], blocks[:, k:], out=lowest[:, : len(starts) - k])
    hits = [
        np.stack([np.flatnonzero(lowest[band] == value), np.full((lowest[band] == value).sum(), column)], axis=1)
        for band in range(BANDS) for column, value in enumerate(minima[band])
        if value in lowest[band]
    ]
    return np.unique(np.concatenate(hits), axis=0) * [step, 1] if hits else np.empty((0, 2), np.int64)


def _best_licenses(matches: list, notices: list[tuple[str, str]], offsets: np.ndarray) -> dict[tuple[int, str], dict[int, float]]:
    """Shares by first word for each document and license, from matches (share, template size, notice,
    document, matching shingles). Where notices of several licenses match mostly the same words, the
    best match decides, and of equal ones the longest."""
    found: dict[tuple[int, str], dict[int, float]] = {}
    decided: dict[int, str] = {}
    for share, _, notice, doc, quoted in sorted(matches, key=lambda m: (-m[0], -m[1], m[2], m[3], m[4][0])):
        name, at = notices[notice][0], quoted.tolist()
        if 2 * sum(decided.get(k, name) != name for k in at) > len(at):
            continue
        for k in at:
            decided.setdefault(k, name)
        places = found.setdefault((doc, name), {})
        first = int(quoted[0] - offsets[doc])
        places[first] = max(share, places.get(first, 0.0))
    return found


def _scan(batches, notices: list[tuple[str, str]], containment: float):
    hashes, offsets = _word_hashes([text for _, text in notices])
    templates = [np.unique(shingles(hashes[a:b], SHINGLE_WORDS)) for a, b in zip(offsets, offsets[1:])]
    classes: dict[int, list[int]] = {}
    for k, template in enumerate(templates):
        if len(template):
            classes.setdefault(1 << (len(template) - 1).bit_length(), []).append(k)
    minima = {size: np.stack([_banded(templates[k]).min(axis=1) for k in own], axis=1) for size, own in classes.items()}
    for batch in batches:
        for chunk in chunks(batch):
            rows = []
            hashes, offsets = _word_hashes(chunk.column("text").to_pylist())
            values = shingles(hashes, SHINGLE_WORDS)
            matches = []
            for size, own in classes.items():
                step = max(1, size // 2)
                if not len(values):
                    continue
                for start, column in _candidate_windows(values, size + step, step, minima[size]):
                    template = templates[own[column]]
                    inside = np.flatnonzero(np.isin(values[start : start + size + step], template)) + start
                    holders = np.searchsorted(offsets, inside, "right") - 1
                    whole = inside + SHINGLE_WORDS <= offsets[holders + 1]
                    for doc in np.unique(holders[whole]).tolist():
                        quoted = inside[whole & (holders == doc)]
                        share = len(np.unique(values[quoted])) / len(template)
                        if share >= containment:
                            matches.append((share, len(template), own[column], doc, quoted))
            found = _best_licenses(matches, notices, offsets)
            ids = chunk.column("doc_id").to_pylist()
            rows = [(ids[doc], name, max(places.values()), min(places), len(places)) for (doc, name), places in found.items()]
            yield pa.RecordBatch.from_pydict(
                {c: [r[k] for r in rows] for k, c in enumerate(("doc_id", "license", "containment", "first_word", "quotations"))},
                pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("containment", pa.float64()), ("first_word", pa.int64()), ("quotations", pa.int64())]),
            )


def find_licenses(
    docs: DataFrame, ident: str = "doc_id", text: str = "text", notices=NOTICES, containment: float = CONTAINMENT,
) -> DataFrame:
    """License notices in every text, by at least ``containment`` of a notice's shingles of five words.

    Returns one row per document and license: ``doc_id``, ``license``, ``containment`` (the best),
    ``first_word`` (index of the first quoted word) and ``quotations`` (places found). Case and
    punctuation do not count. Null and empty texts and texts below five words have no notice.
    Repeated rows are reported once each. ``notices`` holds (license, wording) pairs of five words or more.
    """
    source = docs.where(F.col(text).isNotNull()).select(F.col(ident).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(partial(_scan, notices=list(notices), containment=containment), MATCHED)
