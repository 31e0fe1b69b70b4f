"""Repeated passages of a fixed least length, found exactly and without pairs.

A document is a sequence of units (words or bytes). The question is which
windows of `size` units also start somewhere else. Hashing every window would
make one row per unit, so the work is laid out from anchors:

1. *Seed.* Every window has an anchor, its smallest run of `seed` units by
   hash (winnowing). Equal windows have equal anchors at equal places.
   Neighbouring windows share an anchor and form a block.
2. *Extend.* Blocks of one anchor are compared as wholes, out to both ends. A
   block that occurs twice settles all its windows at once, and an anchor that
   occurs once settles that none of its windows repeats.
3. *Resolve.* What is left lies at the ends of repeats. There the windows
   themselves are hashed, once for every different block, and the result holds
   for each copy of the block.

Groups of equal anchors, blocks and windows are only ever counted, with partial
sums before the shuffle, so their size does not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.frames import bound_batches, discard, held, stored
from spendlens.llm.shingles import mixed

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, up to `n` at least."""
    while len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            step = np.uint64(pow(base, len(_powers[k]), 1 << 64))
            _powers[k] = np.concatenate([_powers[k], _powers[k] * step])
    return _powers


class Hashed:
    """Hashes of any run of units in constant time, from running sums."""

    def __init__(self, units: np.ndarray):
        self.up, down = _power(len(units))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(units * down[:len(units)], dtype=np.uint64)])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.up[start] + (end - start).astype(np.uint64))

    def all(self, size: int) -> np.ndarray:
        count = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:count]) * self.up[:count] + np.uint64(size))


def blocks(units: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Rows seed, block, at, n: every block of a document, its first window and their number."""
    if len(units) < size:
        return np.empty((4, 0), np.int64)
    hashed = Hashed(units)
    runs = hashed.all(seed)
    # The place in the lowest bits makes the leftmost of equal runs the smallest.
    bits = np.uint64(len(runs).bit_length())
    order = (runs >> bits << bits) | np.arange(len(runs), dtype=np.uint64)
    width, have = size - seed + 1, 1
    while have < width:
        step = min(have, width - have)
        order = np.minimum(order[:-step], order[step:])
        have += step
    anchor = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    n = np.diff(np.append(first, len(anchor)))
    # The place of the anchor in the block belongs to the block's identity.
    content = hashed.runs(first, first + n - 1 + size) ^ mixed((anchor[first] - first).astype(np.uint64))
    return np.stack([runs[anchor[first]].view(np.int64), content.view(np.int64), first, n])


def _since_first(block: np.ndarray, at: np.ndarray, sizes: list[int]) -> np.ndarray:
    """How far each block lies behind its first copy in its document; `sizes` counts the blocks of each document."""
    document = mixed(np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes))
    _, first, which = np.unique(block.view(np.uint64) ^ document, return_index=True, return_inverse=True)
    return at - at[first][which] if len(at) else at


def repeated_windows(texts: DataFrame, units: Callable[[str], np.ndarray], size: int, seed: int, earlier: bool) -> DataFrame:
    """(id, ranges): per document the windows that repeat, as ranges of starts (at, n).

    `texts` has id and text, neither null. With `earlier`, only windows that
    also start in a document with a smaller id count; otherwise any second
    start counts, in the same document too. Documents without repeats have no row.
    """
    bound_batches(texts.sparkSession)

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held("repeats")
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.iloc[start:start + 100]
                found = [blocks(units(t), size, seed) for t in part["text"]]
                sizes = [f.shape[1] for f in found]
                anchor, block, at, n = np.concatenate(found, axis=1)
                rows = {"id": np.repeat(part["id"].to_numpy(np.int64), sizes), "seed": anchor, "block": block, "at": at, "n": n}
                yield pd.DataFrame(rows | ({"back": _since_first(block, at, sizes)} if earlier else {}))

    every = stored(texts.mapInPandas(seeds, "id long, seed long, block long, at long, n long" + ", back long" * earlier))
    # Counts are written first: Spark then knows their size, and can split the join of a very common anchor.
    shared = stored(every.groupBy("seed").agg(F.count("*").alias("total")).filter("total > 1"))
    found = stored(every.join(shared, "seed"))
    discard(every)
    discard(shared)
    place = F.struct("id", "at", "n")
    different = stored(found.groupBy("seed", "block").agg(
        F.count("*").alias("copies"), F.min(place).alias("first"), F.first("total").alias("total")))
    # Blocks that repeat as wholes.
    whole = found.join(different.filter("copies > 1").select("seed", "block", F.col("first.id").alias("first_id")), ["seed", "block"])
    whole = whole.filter("id > first_id") if earlier else whole
    # One copy of every other block whose anchor has further company.
    rest = different.filter("copies < total").select("first.*", (F.col("copies") > 1).alias("settled"))
    rest = rest.groupBy("id").agg(F.collect_list(F.struct("at", "n", "settled")).alias("blocks"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                part, found = batch.iloc[start:start + 100], []
                for id, text, parts in zip(part["id"], part["text"], part["blocks"]):
                    n = np.array([p["n"] for p in parts])
                    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    at = np.repeat([p["at"] for p in parts], n) + place
                    found.append(np.stack([np.full(len(at), id), at, place, Hashed(units(text)).runs(at, at + size).view(np.int64)]))
                yield pd.DataFrame(dict(zip(("id", "at", "place", "window"), np.concatenate(found, axis=1))))

    single = stored(texts.join(rest, "id").mapInPandas(windows, "id long, at long, place long, window long"))
    known = stored(single.groupBy("window").agg(F.count("*").alias("copies"), F.min("id").alias("first_id")).filter("copies > 1"))
    single = single.join(known, "window")
    if earlier:
        # Further copies of a block in its first document repeat the same windows; no other step looks at them.
        copies = found.filter("back > 0").groupBy("id", (F.col("at") - F.col("back")).alias("block_at")).agg(F.collect_list("back").alias("backs"))
        single = single.filter("id > first_id").withColumn("block_at", F.col("at") - F.col("place")).join(copies, ["id", "block_at"], "left")
        backs = F.concat(F.array(F.lit(0).cast("long")), F.coalesce("backs", F.array().cast("array<long>")))
        single = single.select("id", "at", F.explode(backs).alias("back")).select("id", (F.col("at") + F.col("back")).alias("at"))
    ranges = whole.select("id", "at", "n").union(single.select("id", "at", F.lit(1).cast("long").alias("n")))
    return ranges.groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("ranges"))


def covered(length: int, ranges, size: int) -> np.ndarray:
    """Which units of a document lie in a window that starts in one of `ranges`."""
    edge = np.zeros(length + 1, np.int64)
    if ranges is not None and len(ranges):
        at = np.array([r["at"] for r in ranges])
        end = at + np.array([r["n"] for r in ranges]) - 1 + size
        np.add.at(edge, np.minimum(at, length), 1)
        np.add.at(edge, np.minimum(end, length), -1)
    return np.cumsum(edge[:-1]) > 0
