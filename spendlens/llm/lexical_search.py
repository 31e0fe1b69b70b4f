"""Exact ranked search by words, with ball trees over sparse documents.

A document's score for a query is the inner product of two sparse vectors: the
weights of the query's terms and the document's impacts, which grow with a
term's count and fall with the document's length. All numbers are whole, so the
ranking is the same on every run and machine.

*Index.* Documents are stored in the order of ball trees: a set of documents is
split between its two most distant regions until leaves of 32 are left, so that
neighbours share words. The order is all that is stored.

*Search.* Each task reads a run of neighbours as a tree and takes the part of
it that the queries can see, their terms. There every ball has a centroid, a
radius, and a radius for each term. For a query q and centroid c, no document of
the ball scores more than q.c + |q| * radius, nor more than q.c plus the term
radii weighted by q; the smaller bound counts, rounded up. Balls are opened best
first until the best bound left is below the last of the top scores. Documents
in leaves are scored exactly in 64-bit integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendlens.llm.frames import bound_batches, stored

LEAF, FAN = 32, 16
# A tree has at most this many documents and term entries, and a search at most
# this many bounds (balls times query terms) at a time.
TREE_ROWS, TREE_TERMS, TREE_BOUNDS = 8192, 1 << 21, 1 << 22
# Terms of the queries that are sent to all tasks together.
QUERY_TERMS = 20_000

_DIGITS, _UPPER, _LOWER = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_PLAIN = bytes(b if b > 127 or b in _DIGITS + _LOWER else b + 32 if b in _UPPER else 32 for b in range(256))


def term_counts(text: str | None) -> Counter:
    """Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z."""
    return Counter((text or "").encode().translate(_PLAIN).split())


def _hashes(terms) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, terms), np.uint64, len(terms)).view(np.int64)


# --- index ------------------------------------------------------------------

def _entries(starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places of the entries of `rows`, one row after the other."""
    n = sizes[rows]
    return np.repeat(starts[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())


def tree_order(sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The order of documents (none empty) in a ball tree whose nodes are aligned runs."""
    starts = np.cumsum(sizes) - sizes
    _, terms = np.unique(terms, return_inverse=True)
    values = np.sqrt(counts).astype(np.float32)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), sizes)
    space = np.zeros(int(terms.max()) + 1, np.float32)
    order, waiting = [], [np.arange(len(sizes))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF:
            order.append(rows)
            continue
        at = _entries(starts, sizes, rows)
        firsts = np.cumsum(sizes[rows]) - sizes[rows]
        own, weight = terms[at], values[at]

        def likeness(n: int) -> np.ndarray:
            part = slice(firsts[n], firsts[n] + sizes[rows[n]])
            space[own[part]] = weight[part]
            found = np.add.reduceat(weight * space[own], firsts)
            space[own[part]] = 0
            return found

        far = likeness(int(np.argmin(likeness(0))))
        side = likeness(int(np.argmin(far))) - far
        ranked = rows[np.argsort(side, kind="stable")]
        half = LEAF << ((len(rows) - 1) // LEAF).bit_length() - 1
        waiting += [ranked[half:], ranked[:half]]
    return np.concatenate(order)


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows: list[tuple] = []
    entries = 0

    def tree() -> pd.DataFrame:
        sizes = np.array([len(r[2]) for r in rows])
        order = tree_order(sizes, np.concatenate([r[2] for r in rows]), np.concatenate([r[3] for r in rows]))
        return pd.DataFrame([rows[n] for n in order], columns=["id", "length", "terms", "counts"])

    for batch in batches:
        for id, text in zip(batch["id"], batch["text"]):
            found = term_counts(text)
            if not found:
                continue
            counts = np.fromiter(found.values(), np.int32, len(found))
            rows.append((id, int(counts.sum()), _hashes(found), counts))
            entries += len(found)
            if len(rows) >= TREE_ROWS or entries >= TREE_TERMS:
                yield tree()
                rows, entries = [], 0
    if rows:
        yield tree()


def indexed(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, length, terms, counts): the documents that have terms, in tree order.

    Terms are 64-bit hashes. Whole texts of any length are read; null and empty
    texts and rows without an id are left out. Other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return stored(rows.filter("id is not null and text is not null").mapInPandas(
        _indexed, "id long, length long, terms array<long>, counts array<int>"))


# --- search -----------------------------------------------------------------

class _Query:
    def __init__(self, item: int, terms: np.ndarray, weights: np.ndarray, top: int):
        self.item, self.terms, self.weights, self.top = item, terms, weights, top
        self.norm = sqrt(float(np.sum(weights.astype(np.float64) ** 2)))
        self.best: list[tuple[int, int]] = []  # (score, -document), the last of the top first

    def floor(self) -> int:
        """The least score that can still enter the top."""
        return self.best[0][0] if len(self.best) == self.top else 1

    def offer(self, score: int, document: int) -> None:
        if len(self.best) < self.top:
            heappush(self.best, (score, -document))
        else:
            heappushpop(self.best, (score, -document))


class _Tree:
    """Consecutive documents of the index, seen through the terms of the queries."""

    def __init__(self, rows: pd.DataFrame, vocabulary: np.ndarray, documents: int, words: int):
        self.ids = rows["id"].to_numpy()
        sizes = rows["terms"].str.len().to_numpy()
        terms = np.concatenate(rows["terms"].to_numpy())
        row = np.repeat(np.arange(len(rows)), sizes)
        place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        seen = vocabulary[place] == terms
        self.terms, row = place[seen], row[seen]
        counts = np.concatenate(rows["counts"].to_numpy())[seen].astype(np.int64)
        # Python's integers cannot overflow here, and a document has one length.
        lengths = np.array([10 + 90 * int(n) * documents // words for n in rows["length"]], np.int64)
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 8 * lengths[row])
        self.starts = np.searchsorted(row, np.arange(len(rows) + 1))
        self.levels = self._balls(row, len(vocabulary))

    def _balls(self, row: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(centroids, term peaks, radii) of each level, leaves first; a peak is centroid plus term radius."""
        values = self.impacts.astype(np.float64)
        norms = np.bincount(row, values * values, len(self.ids))
        nodes = -(-len(self.ids) // LEAF)
        peaks, sums = np.zeros(nodes * width, np.int64), np.zeros(nodes * width)
        np.maximum.at(peaks, row // LEAF * width + self.terms, self.impacts)
        np.add.at(sums, row // LEAF * width + self.terms, values)
        peaks, sums = peaks.reshape(nodes, width), sums.reshape(nodes, width)
        levels, span = [], LEAF
        while True:
            held = np.diff(np.append(np.arange(0, len(self.ids), span), len(self.ids)))
            centres = sums / held[:, None]
            node = np.arange(len(self.ids)) // span
            common = np.bincount(row, values * centres[row // span, self.terms], len(self.ids))
            squares = norms - 2 * common + np.sum(centres * centres, axis=1)[node]
            # Rounding errors are far below the part in a million that is added.
            slack = 1e-6 * (norms + np.sum(centres * centres, axis=1)[node]) + 1e-6
            radii = np.sqrt(np.maximum.reduceat(np.maximum(squares, 0) + slack, np.arange(0, len(self.ids), span)))
            levels.append((centres, peaks, radii))
            if len(peaks) == 1:
                return levels
            parents = np.arange(0, len(peaks), FAN)
            peaks, sums, span = np.maximum.reduceat(peaks, parents), np.add.reduceat(sums, parents), span * FAN

    def _bounds(self, query: _Query, level: int, first: int, last: int) -> np.ndarray:
        centres, peaks, radii = self.levels[level]
        by_term = peaks[first:last, query.terms] @ query.weights
        by_ball = centres[first:last, query.terms] @ query.weights + query.norm * radii[first:last]
        return np.minimum(by_term, np.ceil(by_ball * (1 + 1e-9)).astype(np.int64) + 1)

    def search(self, query: _Query, space: np.ndarray) -> int:
        """Offer the query every document that can enter its top; returns the number of leaves opened."""
        top = len(self.levels) - 1
        waiting = [(-int(self._bounds(query, top, 0, 1)[0]), top, 0)]
        space[query.terms] = query.weights
        opened = 0
        while waiting and -waiting[0][0] >= query.floor():
            _, level, node = heappop(waiting)
            if level:
                first, last = node * FAN, min((node + 1) * FAN, len(self.levels[level - 1][2]))
                bounds = self._bounds(query, level - 1, first, last)
                for n in np.flatnonzero(bounds >= query.floor()).tolist():
                    heappush(waiting, (-int(bounds[n]), level - 1, first + n))
                continue
            opened += 1
            edges = self.starts[node * LEAF:(node + 1) * LEAF + 1]
            part = slice(edges[0], edges[-1])
            sums = np.concatenate([[0], np.cumsum(space[self.terms[part]] * self.impacts[part])])[edges - edges[0]]
            scores = np.diff(sums)
            for n in np.flatnonzero(scores >= query.floor()).tolist():
                query.offer(int(scores[n]), int(self.ids[node * LEAF + n]))
        space[query.terms] = 0
        return opened


def _runs(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Consecutive rows, as many as make one tree."""
    waiting, rows, entries = [], 0, 0
    for batch in batches:
        for at in range(0, len(batch), LEAF):
            part = batch.iloc[at:at + LEAF]
            waiting.append(part)
            rows += len(part)
            entries += int(part["terms"].str.len().sum())
            if rows >= most or entries >= TREE_TERMS:
                yield pd.concat(waiting)
                waiting, rows, entries = [], 0, 0
    if waiting:
        yield pd.concat(waiting)


def _searcher(shared, top: int, documents: int, words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, terms, weights = shared.value
        vocabulary, place = np.unique(terms, return_inverse=True)
        edges = np.flatnonzero(np.diff(items, prepend=-1, append=-1))
        queries = [_Query(int(items[a]), place[a:b], weights[a:b], top) for a, b in zip(edges[:-1], edges[1:])]
        space = np.zeros(len(vocabulary), np.int64)
        most = max(1, min(TREE_ROWS // LEAF, TREE_BOUNDS // len(vocabulary))) * LEAF
        for rows in _runs(batches, most):
            tree = _Tree(rows, vocabulary, documents, words)
            for query in queries:
                tree.search(query, space)
        found = [(q.item, -d, score) for q in queries for score, d in q.best]
        if found:
            yield pd.DataFrame(found, columns=["number", "document", "score"])

    return run


def _query_terms(text: Column) -> Column:
    @F.pandas_udf("array<long>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([_hashes(term_counts(t)) for t in texts], dtype=object)

    return found(text)


def ranked(index: DataFrame, queries: DataFrame, top: int = 10, id: str = "item_id", text: str = "text",
           document: str = "doc_id", query_terms: int = QUERY_TERMS) -> DataFrame:
    """(id, rank, document, score): the `top` documents of an index for each query.

    Only scores above 0 count; equal scores go by the smaller document id. A
    query's terms count once each. Rows of `queries` that share an id are one
    query with the terms of all; null texts have no terms. A query without any
    document gives no rows. Repeated rows of the index are ranked each.

    Queries are dealt into groups of about `query_terms` terms, which are sent to
    the tasks and searched one group after the other, so that neither the
    driver nor a task holds all queries. A single query is never split.
    """
    spark = index.sparkSession
    size = index.agg(F.count("*").alias("documents"), F.sum("length").alias("words")).first()
    terms = queries.select(F.col(id).alias("item"), F.explode(_query_terms(F.col(text))).alias("term")).distinct()
    held = index.select(F.explode("terms").alias("term")).join(terms.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.log((2 * F.lit(size["documents"]) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = stored(terms.join(held.groupBy("term").agg(F.count("*").alias("df")), "term").select("item", "term", weight.alias("weight")))
    groups = 1 + weighted.count() // query_terms
    names = stored(weighted.select("item").distinct().withColumn("number", F.monotonically_increasing_id()))
    numbered = weighted.join(names, weighted["item"].eqNullSafe(names["item"])).select(
        "number", "term", "weight", F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group"))
    numbered = stored(numbered)
    found = None
    for group in range(groups):
        block = numbered.filter(F.col("group") == group).toPandas().sort_values(["number", "term"])
        if not len(block):
            continue
        shared = spark.sparkContext.broadcast(tuple(block[c].to_numpy() for c in ("number", "term", "weight")))
        hits = index.mapInPandas(_searcher(shared, top, size["documents"], size["words"]), "number long, document long, score long")
        hits = stored(hits)
        shared.destroy()
        found = hits if found is None else found.union(hits)
    if found is None:
        found = spark.createDataFrame([], "number long, document long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "document")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(names, "number").select(F.col("item").alias(id), "rank", F.col("document").alias(document), "score")
