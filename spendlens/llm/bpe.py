"""Byte-pair encoding and decoding with a published word tokenizer.

The tokenizer file (JSON, as the `tokenizers` library writes it) is read once
by the caller and broadcast; its size is fixed. Executors need no copy of it.

Encoding normalises a text, cuts it at white space and looks every chunk up
in a bounded cache. A chunk that is not there is split into words by the
tokenizer's pattern, and each word is merged over a contiguous rank array: the
parts between the word's boundaries and the merge rank at every boundary are
kept side by side; the lowest rank is found by a scan, its boundary deleted,
and the ranks at the two neighbouring boundaries refreshed. Scanning is quadratic, so words
longer than `SHORT_WORD` take a heap over linked parts instead, with the same
result.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.llm.frames import bound_batches, held

SHORT_WORD = 300
CACHED_CHUNKS = 400_000
WORD_END = "</w>"
NO_MERGE = 1 << 60

# Characters that the tokenizer treats as white space.
SPACES = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN = regex.compile(f"[{SPACES}]+")
# str.split() also cuts at these four, which the tokenizer treats as symbols.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 characters stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {b: chr(b) for b in plain}
    rest = (b for b in range(256) if b not in symbols)
    symbols.update({b: chr(256 + n) for n, b in enumerate(rest)})
    return [symbols[b] for b in range(256)]


def merge_short(parts: list[int], ranks: dict, made: list[int]) -> list[int]:
    """Merge the adjacent `parts` of a word, scanning for the lowest rank each time."""
    pairs = [ranks.get(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
    while pairs:
        low = min(pairs)
        if low == NO_MERGE:
            break
        at = pairs.index(low)
        del pairs[at], parts[at + 1]
        parts[at] = made[low]
        if at:
            pairs[at - 1] = ranks.get((parts[at - 1], parts[at]), NO_MERGE)
        if at < len(pairs):
            pairs[at] = ranks.get((parts[at], parts[at + 1]), NO_MERGE)
    return parts


def merge_long(parts: list[int], ranks: dict, made: list[int]) -> list[int]:
    """The same merges with a heap: n log n steps for a word of n parts."""
    size = len(parts)
    before, after = list(range(-1, size - 1)), [*range(1, size), -1]
    heap: list[tuple[int, int, int, int]] = []

    def push(left: int) -> None:
        right = after[left] if left >= 0 else -1
        if right >= 0 and (rank := ranks.get((parts[left], parts[right]))) is not None:
            heapq.heappush(heap, (rank, left, parts[left], parts[right]))

    for left in range(size - 1):
        push(left)
    while heap:
        rank, left, a, b = heapq.heappop(heap)
        right = after[left]
        if right < 0 or (parts[left], parts[right]) != (a, b):
            continue  # one side was merged meanwhile
        parts[left], parts[right], after[left] = made[rank], -1, after[right]
        if after[left] >= 0:
            before[after[left]] = left
        push(before[left])
        push(left)
    return [p for p in parts if p >= 0]


class ChunkCache(dict):
    """Ids of each chunk as bytes; emptied when it is full, so memory stays bounded."""

    def __init__(self, encode, limit: int = CACHED_CHUNKS):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self.encode(chunk)
        if len(chunk) <= SHORT_WORD:
            self[chunk] = ids
        return ids


class WordTokenizer:
    """Encodes and decodes as the `tokenizers` library does with the same file.

    Only letters that Unicode added after that library's tables may be split
    differently; every assigned character of Unicode 15.1 agrees.
    """

    def __init__(self, spec: str):
        rules = json.loads(spec)
        if rules["decoder"] is not None or rules["model"]["end_of_word_suffix"] != WORD_END:
            raise ValueError("the file is not a byte-level word tokenizer without a decoder")
        self.vocab = rules["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in rules["model"]["merges"])
        names = [tuple(pair) for pair in pairs]
        self.ranks = {(self.vocab[a], self.vocab[b]): n for n, (a, b) in enumerate(names)}
        self.made = [self.vocab[a + b] for a, b in names]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.names = {n: t for t, n in [*self.vocab.items(), *self.special.items()]}
        self.pattern = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        symbols = byte_symbols()
        self.inner = [self.vocab[s] for s in symbols]
        self.last = [self.vocab[s + WORD_END] for s in symbols]
        self.words = ChunkCache(self._word)
        self.chunks = ChunkCache(self._chunk)

    def _word(self, piece: str) -> bytes:
        coded = piece.encode()
        parts = [*map(self.inner.__getitem__, coded[:-1]), self.last[coded[-1]]]
        merge = merge_short if len(parts) <= SHORT_WORD else merge_long
        return np.array(merge(parts, self.ranks, self.made), np.int32).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isalpha():
            return self.words[chunk]
        return b"".join(map(self.words.__getitem__, self.pattern.findall(chunk)))

    def _plain(self, text: str) -> bytes:
        # Each capital becomes its own small letter, whatever stands beside it.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        chunks = filter(None, _SPACE_RUN.split(text)) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.chunks.__getitem__, chunks))

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if "<|" not in text:
            return np.frombuffer(self._plain(text), np.int32)
        parts = self.special_pattern.split(text)
        ids = [np.int32(self.special[p]).tobytes() if n % 2 else self._plain(p) for n, p in enumerate(parts)]
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids) -> str:
        """Token strings joined by one space; ids outside the vocabulary are left out."""
        return " ".join(t for t in map(self.names.get, ids) if t is not None)


def _loaded(shared) -> WordTokenizer:
    spec = shared.value
    key, loaded = hash(spec), held("tokenizer")
    if key not in loaded:
        loaded.clear()
        loaded[key] = WordTokenizer(spec)
    return loaded[key]


def tokenizer_spec(spark: SparkSession, path: str | None = None):
    """Broadcast a tokenizer file of a few megabytes; `path` defaults to the word
    tokenizer in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(text: Column, shared) -> Column:
    """Token ids (array of int) of each whole text; a null or empty text has none."""
    bound_batches(SparkSession.active())

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        tokenizer = _loaded(shared)
        return pd.Series([tokenizer.encode(t) for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column, shared) -> Column:
    """The text that each array of token ids stands for; a null array gives an empty text."""
    bound_batches(SparkSession.active())

    @F.pandas_udf(T.StringType())
    def decode(arrays: pd.Series) -> pd.Series:
        tokenizer = _loaded(shared)
        return pd.Series(["" if a is None else tokenizer.decode(a.tolist()) for a in arrays], dtype=object)

    return decode(ids)
