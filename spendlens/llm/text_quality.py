"""Text quality from random-indexing word vectors and a small neural network.

Every word piece has a fixed sparse random index vector, derived from its hash.
A piece's own vector is the sum of the index vectors of its neighbours in the
sample texts, added to its own index vector, so pieces used alike lie close
together and an unknown piece still has a place. A document is the mean of its
pieces' vectors. A network with two layers, trained with numpy, judges it, and
a temperature fitted on texts it was not trained on calibrates the result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendlens.llm.frames import bound_batches
from spendlens.llm.training import labelled_sample

DIMENSIONS, NONZERO, BUCKETS = 96, 6, 1 << 14
VOCABULARY = 20_000
HIDDEN, EPOCHS, BATCH = 32, 60, 64
# Words, runs of equal signs, and words in capitals count as different pieces.
PIECE = regex.compile(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")


def pieces(text: str | None) -> list[str]:
    return PIECE.findall(text or "")


def index_vectors() -> np.ndarray:
    """One sparse random vector per hash bucket."""
    rng = np.random.default_rng(11)
    table = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    at = rng.integers(0, DIMENSIONS, (BUCKETS, NONZERO))
    np.put_along_axis(table, at, rng.choice([-1.0, 1.0], (BUCKETS, NONZERO)).astype(np.float32), 1)
    return table / np.sqrt(NONZERO)


class WordVectors:
    def __init__(self, texts: list[str]):
        self.index = index_vectors()
        found = [pieces(t) for t in texts]
        common = Counter(p for row in found for p in row).most_common(VOCABULARY)
        self.rows = {p: n for n, (p, _) in enumerate(common)}
        context = np.zeros((len(common) + 1, DIMENSIONS), np.float32)
        for row in found:
            ids = np.array([self.rows.get(p, len(common)) for p in row], np.int64)
            own = self.index[[bucket(p) for p in row]]
            for step in (1, 2):
                np.add.at(context, ids[step:], own[:-step])
                np.add.at(context, ids[:-step], own[step:])
        context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)
        own = self.index[[bucket(p) for p, _ in common]].reshape(-1, DIMENSIONS)
        self.table = np.concatenate([own + context[:-1], self.index])

    def document(self, text: str | None) -> np.ndarray:
        """Mean vector of all pieces, and the text's length on a log scale."""
        counts = Counter(pieces(text))
        if not counts:
            return np.zeros(DIMENSIONS + 1, np.float32)
        base = len(self.rows)
        at = [n if (n := self.rows.get(p)) is not None else base + bucket(p) for p in counts]
        n = np.fromiter(counts.values(), np.float32, len(counts))
        return np.append(n @ self.table[at] / n.sum() * 4, np.log1p(n.sum()) / 5).astype(np.float32)


def bucket(piece: str) -> int:
    # A word in capitals shares its bucket with all such words.
    if len(piece) > 1 and piece.isupper():
        return 0
    return xxh64_intdigest(piece) % (BUCKETS - 1) + 1


def train(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Two layers by stochastic gradients with momentum, then the temperature."""
    rng = np.random.default_rng(5)
    net = {"w1": rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), "b1": np.zeros(HIDDEN),
           "w2": rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), "b2": np.zeros(1)}
    speed = {k: np.zeros_like(v) for k, v in net.items()}
    order = rng.permutation(len(x))
    fit, check = order[len(x) // 5:], order[:len(x) // 5]
    for epoch in range(EPOCHS):
        for at in np.array_split(rng.permutation(fit), max(1, len(fit) // BATCH)):
            hidden = np.maximum(x[at] @ net["w1"] + net["b1"], 0)
            wrong = weights[at] * (sigmoid(hidden @ net["w2"] + net["b2"]) - y[at]) / max(len(at), 1)
            back = np.outer(wrong, net["w2"]) * (hidden > 0)
            slopes = {"w1": x[at].T @ back + 1e-4 * net["w1"], "b1": back.sum(0), "w2": hidden.T @ wrong + 1e-4 * net["w2"], "b2": wrong.sum(keepdims=True)}
            for k in net:
                speed[k] = 0.9 * speed[k] - 0.1 / (1 + epoch / 20) * slopes[k]
                net[k] = net[k] + speed[k]
    logits = logit(net, x[check])
    heats = np.geomspace(0.25, 8, 60)
    losses = [np.sum(weights[check] * np.logaddexp(0, np.where(y[check] == 1, -1, 1) * logits / t)) for t in heats]
    return net | {"temperature": np.array([heats[int(np.argmin(losses))]])}


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def logit(net: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return np.maximum(x @ net["w1"] + net["b1"], 0) @ net["w2"] + net["b2"]


def quality(documents: DataFrame, labels: DataFrame, unseen: Column) -> Column:
    """A column expression with the quality (0 to 1) of each whole `text`.

    Vectors and network are fitted on a bounded sample of `labels` (doc_id,
    quality) without the rows in `unseen`, and broadcast (about ten megabytes).
    Null and empty texts are scored as a text without pieces; without labelled
    rows the network is untrained and its scores mean nothing.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    texts, y, weights = labelled_sample(documents, labels, "quality", unseen)
    vectors = WordVectors(texts)
    x = np.array([vectors.document(t) for t in texts], np.float32).reshape(-1, DIMENSIONS + 1)
    model = spark.sparkContext.broadcast((vectors, train(x, y, weights)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        vectors, net = model.value
        x = np.array([vectors.document(t) for t in texts], np.float32).reshape(-1, DIMENSIONS + 1)
        return pd.Series(sigmoid(logit(net, x) / net["temperature"]))

    return score(F.col("text"))
