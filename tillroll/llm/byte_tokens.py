"""Byte-level tokenizing at the speed a whole corpus needs."""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# How byte-level tokenizer files split a text before they merge bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such a file: the printable characters of Latin-1 for
    themselves, then the letters from U+0100 on for all other bytes in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


class ByteTokenizer:
    """Gives the ids of a byte-level file of the tokenizers library, several times as fast.

    The library spends most of its time on the positions and strings of tokens, which are not needed
    here. The same merges are run by tiktoken, which returns ids alone.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        split = content["pre_tokenizer"] or {}
        if content["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex"):
            raise ValueError(f"{path} is not a byte-level tokenizer without a normalizer")
        letters = _byte_letters()
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
        self.path = path
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        try:
            ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for tiktoken's pattern matching
            from tokenizers import Tokenizer

            ids = np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()


# How word-level tokenizer files cut a text, after NFC and lower-casing; white space between is dropped.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_END = "</w>"
MARK = "\0"                            # stands for the end of a word
SPACE, LETTER, NUMBER, OTHER, UNUSUAL = range(5)
# The mark of a word's end, separators that not all take for white space, a capital whose small form is
# two characters, and characters newer than the installed Unicode tables.
LEFT_TO_LIBRARY = r"[\x00\x1c-\x1f\u0130\p{Cn}\p{Cs}]"


def _kinds() -> np.ndarray:
    """What each character is to ``PIECES``."""
    characters = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(characters), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (UNUSUAL, LEFT_TO_LIBRARY)):
        for run in regex.finditer(f"{pattern}+", characters):
            kinds[run.start() : run.end()] = kind
    return kinds


class WordTokenizer:
    """Gives the ids of a lower-casing word-level file of the tokenizers library, many times as fast.

    Texts are cut into words together, as arrays of characters, and each distinct word is encoded once.
    The merges are run by tiktoken, with a mark after each word that merges before all else.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        steps = [step["type"] for step in (content["normalizer"] or {}).get("normalizers", [])]
        cuts = (content["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps != NORMALIZERS or cuts[0].get("pattern") != {"Regex": PIECES} or content["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path} is not a lower-casing tokenizer of words")
        letters = _byte_letters()
        ranks = {}
        for token, rank in content["model"]["vocab"].items():
            word = token.removesuffix(WORD_END)
            ranks[bytes(letters[c] for c in word) + (b"\0" if word != token else b"")] = rank
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[rank for token, rank in ranks.items() if token.endswith(b"\0")]] = True
        self.special = [token["content"] for token in content["added_tokens"]]
        self.library = Tokenizer.from_file(path)
        self.encoding = tiktoken.Encoding(path, pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.kinds = _kinds()

    def _words(self, text: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The words of a text, the character at which each starts, and where unusual characters stand."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = self.kinds[codes]
        cut = np.ones(len(codes) + 1, bool)
        np.not_equal(kinds[1:], kinds[:-1], out=cut[1:-1])
        cut[:-1] |= kinds == NUMBER
        quotes = np.flatnonzero(codes[:-1] == ord("'"))
        quotes = quotes[cut[quotes] & (kinds[quotes + 1] == LETTER)]
        first, second = codes[quotes + 1] | 32, codes[np.minimum(quotes + 2, len(codes) - 1)] | 32
        short = np.isin(first, [ord(c) for c in "stmd"])
        long = (quotes + 2 < len(codes)) & np.isin(first * 256 + second, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (second < 256)
        cut[quotes[short | long] + 1] = False
        cut[quotes[short] + 2] = True
        cut[quotes[long] + 3] = True
        bounds = np.flatnonzero(cut)
        raw = text.encode("utf-8", "surrogatepass")
        places = bounds
        if len(raw) > len(codes):
            places = np.append(np.flatnonzero(np.frombuffer(raw, np.int8) >= -64)[bounds[:-1]], len(raw))
        pieces = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(raw)])
        kept = (kinds[bounds[:-1]] != SPACE) & (kinds[bounds[:-1]] != UNUSUAL)
        return pieces.filter(pa.array(kept)), bounds[:-1][kept], np.flatnonzero(kinds == UNUSUAL)

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each text has."""
        texts = [unicodedata.normalize("NFC", text) for text in texts]
        text = "\n".join([*texts, ""])
        ends = np.cumsum([len(t) + 1 for t in texts])
        words, starts, unusual = self._words(text)
        coded = words.dictionary_encode()
        # One letter at a time, a capital sigma has the same small form wherever it stands.
        distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), b"\0")[0].as_py().decode() + MARK * bool(len(words))
        distinct = distinct.replace("\u03a3", "\u03c3").lower()
        vocabulary = self.encoding.encode_to_numpy(distinct)
        stops = np.flatnonzero(self.ends_word[vocabulary]) + 1
        sizes = np.diff(stops, prepend=0)
        places = coded.indices.to_numpy()
        own = sizes[places]
        before = np.concatenate([[0], np.cumsum(own)])
        ids = vocabulary[np.repeat((stops - sizes)[places] - before[:-1], own) + np.arange(before[-1])]
        counts = np.diff(before[np.searchsorted(starts, ends)], prepend=0)
        left = set(np.searchsorted(ends, unusual, "right").tolist())
        if any(token in text for token in self.special):
            left |= {k for k, t in enumerate(texts) if any(token in t for token in self.special)}
        if left:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for k in left:
                parts[k] = np.array(self.library.encode(texts[k], add_special_tokens=False).ids, np.uint32)
            ids, counts = np.concatenate(parts), np.array([len(part) for part in parts])
        return ids, counts

    def __call__(self, text: str) -> bytes:
        """The ids of one text as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0].astype("<u4").tobytes()
