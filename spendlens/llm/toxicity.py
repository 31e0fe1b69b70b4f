"""Toxicity by compression distance.

Two zstandard dictionaries are built, one from words and word beginnings typical
of toxic documents and one from the words of ordinary ones. Every window of a text is
compressed with both: where the toxic dictionary makes it much shorter, the
window sounds like toxic text. A window is one word, each letter written as a
four-byte code of the word up to there, so that even short words exceed the
shortest match that the compressor can use; equal windows are compressed once. A logistic curve, fitted
on labelled documents, turns the number of such windows into a probability.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.frames import bound_batches
from spendlens.llm.training import fit_logistic, labelled_sample

TYPICAL_WORDS = 2000
ORDINARY_WORDS = 2000
# A typical word occurs in so many toxic texts, and so many times as often as in ordinary ones. The count is no share
# of all toxic texts, since a rarer language has its own words.
MIN_TEXTS, MIN_RATIO = 4, 20.0
# Letters of the word beginnings that are learned too: inflected and compound words often share only these.
BEGINNINGS = (5, 6, 7)
CACHED_WORDS = 400_000
_EDGE = b".,;:!?|*$%&#<>()[]\"'-"


def words(text: str | None) -> list[bytes]:
    return [w for w in (part.strip(_EDGE) for part in (text or "").lower().encode().split()) if w]


def beginnings(found: set[bytes]) -> set[bytes]:
    """The beginnings of all longer words."""
    letters = [w.decode() for w in found]
    return {w[:n].encode() for w in letters for n in BEGINNINGS if len(w) > n}


def spelled(word: bytes) -> bytes:
    """Four bytes for every beginning of the word, the whole word with its end last."""
    so_far, codes = xxhash.xxh32(), []
    for letter in word + b" ":
        so_far.update(bytes((letter,)))
        codes.append(so_far.digest())
    return b"".join(codes)


class CompressionDistance(dict):
    """How much shorter the toxic dictionary makes a word, as a share of its length; caches what it has seen."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        super().__init__()
        self.tools = [self._tool(content) for content in (toxic, ordinary)]

    @staticmethod
    def _tool(content: list[bytes]) -> zstandard.ZstdCompressor:
        # A dictionary needs eight bytes at least.
        raw = b"".join(map(spelled, content)) or bytes(8)
        data = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False)

    def __missing__(self, word: bytes) -> bool:
        if len(self) >= CACHED_WORDS:
            self.clear()
        window = spelled(word)
        toxic, ordinary = (len(tool.compress(window)) for tool in self.tools)
        near = self[word] = (ordinary - toxic) / len(window) >= NEAR
        return near


# Share of a window that the toxic dictionary must save over the ordinary one.
NEAR = 0.4


def features(text: str | None, distance: CompressionDistance) -> tuple[float, float]:
    found = words(text)
    near = sum(map(distance.__getitem__, found))
    return math.log1p(near), near / math.sqrt(len(found) + 1)


def fit(texts: list[str], y: np.ndarray, weights: np.ndarray) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """Both dictionaries' words and the calibration curve."""
    counts, plain = [Counter(), Counter()], Counter()
    for text, label in zip(texts, y):
        found = set(words(text))
        counts[label].update(found | beginnings(found))
        if not label:
            plain.update(found)
    sizes = np.maximum(np.bincount(y, minlength=2), 1)
    ratio = {w: (n / sizes[1]) / ((counts[0][w] + 0.5) / sizes[0]) for w, n in counts[1].items() if n >= MIN_TEXTS}
    toxic = sorted((w for w in ratio if ratio[w] >= MIN_RATIO), key=lambda w: (-ratio[w], w))[:TYPICAL_WORDS]
    typical = set(toxic)
    ordinary = [w for w, _ in sorted(plain.items(), key=lambda item: (-item[1], item[0])) if w not in typical][:ORDINARY_WORDS]
    distance = CompressionDistance(toxic, ordinary)
    x = np.array([features(t, distance) for t in texts]).reshape(-1, 2)
    return toxic, ordinary, fit_logistic(x, y, weights)


def toxicity(documents: DataFrame, labels: DataFrame, unseen: Column) -> Column:
    """A column expression with the toxicity (0 to 1) of each whole `text`.

    It is fitted on a bounded sample of `labels` (doc_id, toxic) without the
    rows in `unseen`. Null and empty texts get the score of a text without any
    suspicious window; without labelled rows every score is one half.
    """
    bound_batches(documents.sparkSession)
    toxic, ordinary, curve = fit(*labelled_sample(documents, labels, "toxic", unseen))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        distance = _distance(tuple(toxic), tuple(ordinary))
        x = np.array([features(t, distance) for t in texts]).reshape(-1, 2)
        return pd.Series(1 / (1 + np.exp(-(x @ curve[:-1] + curve[-1]))))

    return score(F.col("text"))


_BUILT: dict[tuple, CompressionDistance] = {}


def _distance(toxic: tuple, ordinary: tuple) -> CompressionDistance:
    if (toxic, ordinary) not in _BUILT:
        _BUILT.clear()
        _BUILT[toxic, ordinary] = CompressionDistance(list(toxic), list(ordinary))
    return _BUILT[toxic, ordinary]
