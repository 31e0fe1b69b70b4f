"""Near-duplicate documents by a chosen-path similarity join.

Two documents are linked when their sets of five-word shingles overlap by at
least 75 percent. Documents with equal sets are joined first and take part as
one. The others are compared along random trees:

* a tree puts documents that agree in one minwise token into one node;
* within a node, sketches of 128 bytes tell which documents may be connected.
  The search spreads from document to document and only looks at those not yet
  reached, so a thousand near copies cost little more than one comparison each;
* what may be connected is searched once more in the same way on the full
  shingle sets. A node of n documents gives at most n - 1 links, all exact;
* a node too large for one task is compared with one of its documents, the
  pivot. What that connects is one group. If little else is left, it meets the
  group's documents block by block; otherwise the node branches, and further
  minwise tokens deal all its documents into new nodes.

A pair right at the threshold agrees in a token in three cases of four, so
`TREES` independent trees find practically every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from spendlens.llm.components import components
from spendlens.llm.frames import bound_batches, discard, stored
from spendlens.llm.shingles import overlap, shingle_set

SIMILAR_PERCENT = 75
# Minwise tokens that make up a sketch, and how many of them trees may choose.
SKETCHED = 256
TOKENS = 64
TREES = 12
# Documents of a node that one task compares.
NODE_ROWS = 20_000
# Sketch agreement below which a pair cannot reach the threshold (4.6 standard deviations).
MAYBE = 0.62

_FACTORS = np.random.default_rng(20240501).integers(0, 2**63, SKETCHED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of `SKETCHED` random orders, the upper half of the smallest hash."""
    lowest = np.full(SKETCHED, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(lowest, (shingles[start:start + 1024, None] * _FACTORS).min(axis=0), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketch(tokens: np.ndarray) -> bytes:
    """Four bits of every token, two tokens to a byte."""
    mixed = (tokens.view(np.uint32) * np.uint32(2654435761)) >> np.uint32(28)
    return (mixed[::2] | (mixed[1::2] << np.uint32(4))).astype(np.uint8).tobytes()


def agreement(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated similarity of one sketch and each of many."""
    differ = one ^ many
    equal = np.count_nonzero(differ & 15 == 0, axis=-1) + np.count_nonzero(differ & 240 == 0, axis=-1)
    return (equal / SKETCHED - 1 / 16) * 16 / 15


def described(text: Column) -> Column:
    """A struct with a text's shingle count, the identity of its set, its tokens and sketch."""

    @F.pandas_udf("n_shingles long, set_key binary, tokens array<int>, sketch binary")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text)
            tokens = minwise_tokens(shingles)
            rows.append((len(shingles), xxh3_128_digest(shingles.tobytes()), tokens[:TOKENS], sketch(tokens)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "tokens", "sketch"])

    return run(text)


def reached(count: int, close: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Connected parts of `count` documents: the part of each, and the links that connect them.

    `close(n, rest)` tells which documents of `rest` are close to n.
    """
    part, links, rest = np.full(count, -1), [], np.arange(count)
    while len(rest):
        start, rest = int(rest[0]), rest[1:]
        part[start], waiting = start, [start]
        while waiting and len(rest):
            n = waiting.pop()
            hit = close(n, rest)
            if hit.any():
                new = rest[hit].tolist()
                part[new] = start
                links += [(n, m) for m in new]
                waiting += new
                rest = rest[~hit]
    return part, links


def _by_key(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by `key`; a group may span batches."""
    open_rows: list[pd.DataFrame] = []
    for batch in chain(batches, [None]):
        if batch is not None and not len(batch):
            continue
        keys = None if batch is None else batch[key].to_numpy()
        if open_rows and (batch is None or keys[0] != open_rows[0][key].iat[0]):
            yield pd.concat(open_rows) if len(open_rows) > 1 else open_rows[0]
            open_rows = []
        if batch is None:
            return
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for a, b in zip(edges[:-2], edges[1:-1]):
            yield pd.concat([*open_rows, batch.iloc[a:b]]) if open_rows else batch.iloc[a:b]
            open_rows = []
        open_rows.append(batch.iloc[edges[-2]:])


def _suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(part, id): the documents of each node that sketches connect. Equal parts of different trees get one name."""
    found: list[tuple[int, np.ndarray]] = []
    for node in _by_key(batches, "node"):
        if len(node) > 1:
            node = node.sort_values("id")
            ids, sizes = node["id"].to_numpy(), node["n_shingles"].to_numpy()
            sketches = np.frombuffer(b"".join(node["sketch"]), np.uint8).reshape(len(node), -1)

            def close(n: int, rest: np.ndarray) -> np.ndarray:
                fit = 100 * np.minimum(sizes[rest], sizes[n]) >= SIMILAR_PERCENT * np.maximum(sizes[rest], sizes[n])
                fit[fit] = agreement(sketches[n], sketches[rest[fit]]) >= MAYBE
                return fit

            part, links = reached(len(ids), close)
            for start in {int(part[n]) for n, _ in links}:
                members = ids[part == start]
                found.append((xxh64_intdigest(members.tobytes()) - (1 << 63), members))
        if sum(len(m) for _, m in found[-100:]) > 10_000 or len(found) > 10_000:
            yield _part_rows(found)
            found = []
    yield _part_rows(found)


def _part_rows(found: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    sizes = [len(m) for _, m in found]
    return pd.DataFrame({"part": np.repeat(np.array([k for k, _ in found], np.int64), sizes),
                         "id": np.concatenate([m for _, m in found]) if found else np.empty(0, np.int64)})


def _confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the documents of each part, found on their full shingle sets."""
    for rows in _by_key(batches, "part"):
        ids = rows["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        mark = np.zeros(int(codes.max()) + 1, np.int64)
        # The shingles of the documents not yet reached, kept until these change.
        held = {"rest": np.arange(len(ids)), "codes": codes}

        def close(n: int, rest: np.ndarray) -> np.ndarray:
            if len(rest) != len(held["rest"]):
                stay = np.isin(held["rest"], rest, assume_unique=True)
                held["codes"] = held["codes"][np.repeat(stay, sizes[held["rest"]])]
                held["rest"] = rest
            own = codes[starts[n]:starts[n] + sizes[n]]
            mark[own] = 1
            common = np.add.reduceat(mark[held["codes"]], np.cumsum(sizes[rest]) - sizes[rest])
            mark[own] = 0
            return 100 * common >= SIMILAR_PERCENT * (sizes[rest] + sizes[n] - common)

        links = reached(len(ids), close)[1]
        if links:
            yield pd.DataFrame(ids[np.array(links)], columns=["a", "b"])


def shingles_of(text: Column) -> Column:
    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t).tobytes() for t in texts], dtype=object)

    return run(text)


def _agreement(one: Column, other: Column) -> Column:
    """Estimated similarity of two sketches."""

    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        left = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)
        right = np.frombuffer(b"".join(b), np.uint8).reshape(len(b), -1)
        return pd.Series(agreement(left, right))

    return run(one, other)


def _grouped(rows: DataFrame, groups: DataFrame, id: str = "id", group: str = "group") -> DataFrame:
    """Add the group of each document; one without links is its own group."""
    known = groups.toDF(id, "known")
    return rows.join(known, id, "left").withColumn(group, F.coalesce("known", id)).drop("known")


def linked_groups(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, component_id) for every document that has a link.

    `sets` has id, n_shingles, tokens and sketch, `texts` has id and text.
    """
    roots = F.explode(F.array(*(F.xxhash64(F.lit(t), F.col("tokens")[t]) for t in range(TREES))))
    columns = ["node", "id", "n_shingles", "sketch"]
    level = sets.select(roots.alias("node"), *columns[1:])
    links = None
    for depth in count():
        large = stored(level.groupBy("node").agg(F.count("*").alias("size")).filter(F.col("size") > NODE_ROWS))
        small = level.join(large, "node", "left_anti").repartition("node").sortWithinPartitions("node")
        suspects = stored(small.mapInPandas(_suspects, "part long, id long").distinct())
        # Written first: Spark then knows how few they are, and need not shuffle all texts to find theirs.
        wanted = stored(suspects.select("id").distinct())
        full = texts.join(wanted, "id").select("id", shingles_of(F.col("text")).alias("shingles"))
        parts = suspects.join(full, "id").repartition("part").sortWithinPartitions("part")
        more = stored(parts.mapInPandas(_confirmed, "a long, b long"))
        links = more if links is None else links.union(more)
        if large.isEmpty():
            return components(links)
        rows = level.join(large, "node")
        pivot = F.min_by(F.struct("id", "n_shingles", "sketch"), F.xxhash64("node", "id")).alias("pivot")
        rows = stored(rows.join(rows.groupBy("node").agg(pivot), "node"))
        fit = 100 * F.least("n_shingles", "pivot.n_shingles") >= SIMILAR_PERCENT * F.greatest("n_shingles", "pivot.n_shingles")
        near = rows.filter(fit & (F.col("id") != F.col("pivot.id"))).filter(_agreement(F.col("sketch"), F.col("pivot.sketch")) >= MAYBE)
        pairs = near.select(F.col("id").alias("a"), F.col("pivot.id").alias("b")).distinct()
        sides = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        links = links.union(stored(sides.filter(_similar(F.col("text_a"), F.col("text_b"))).select("a", "b")))
        level = stored(_next_level(rows, stored(components(links)), sets, depth).select(*columns))
        discard(rows)


def _next_level(rows: DataFrame, groups: DataFrame, sets: DataFrame, depth: int) -> DataFrame:
    """New nodes for the documents of large ones, whose pivots have gathered their groups."""
    half = NODE_ROWS // 2
    rows = _grouped(rows.withColumn("pivot_id", F.col("pivot.id")), groups)
    rows = _grouped(rows, groups, "pivot_id", "pivot_group").withColumn("with_pivot", F.col("group") == F.col("pivot_group"))
    counts = rows.groupBy("node").agg(F.count_if("with_pivot").alias("gathered"), F.count_if(~F.col("with_pivot")).alias("others"))
    rows = rows.join(counts.filter("others > 0"), "node")
    # Few others: each meets the whole group, which is split into blocks.
    blocks = F.ceil(F.col("gathered") / half).cast("int")
    block = F.when(F.col("with_pivot"), F.array(F.pmod(F.xxhash64("id"), blocks).cast("int"))).otherwise(F.sequence(F.lit(0), blocks - 1))
    met = rows.filter(F.col("others") <= half).withColumn("block", F.explode(block)).withColumn("node", F.xxhash64("node", F.lit("block"), "block"))
    # Many: two pairs of further tokens deal all documents into new nodes.
    chosen = F.explode(F.array(*(F.pmod(F.xxhash64("node", F.lit(depth), F.lit(n)), F.lit(TOKENS)).cast("int") for n in range(2))))
    going = rows.filter(F.col("others") > half).withColumn("chosen", chosen).join(sets.select("id", "tokens"), "id")
    tokens = [F.element_at("tokens", (F.col("chosen") + n) % TOKENS + 1) for n in range(2)]
    going = going.withColumn("node", F.xxhash64("node", "chosen", *tokens))
    columns = ["node", "id", "n_shingles", "sketch"]
    return met.select(*columns).union(going.select(*columns))


def _similar(one: Column, other: Column) -> Column:
    """Whether two whole texts reach the threshold on their full shingle sets."""

    @F.pandas_udf("boolean")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        of = lru_cache(32)(shingle_set)
        counts = (overlap(of(x), of(y)) for x, y in zip(a, b))
        return pd.Series([100 * common >= SIMILAR_PERCENT * union for common, union in counts], dtype=bool)

    return run(one, other)


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `id`, n_shingles, component_id and kept.

    `component_id` is the smallest id that links reach; the document with that
    id is the one to keep. Texts without words (or null) have no shingles and
    are linked with nothing. Rows that share an id stand or fall together; rows
    without an id are never linked and always kept. Other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    facts = stored(rows.withColumn("of", described(F.col("text"))).select("id", "of.*"))
    usable = facts.filter("n_shingles > 0 and id is not null")
    sets = stored(usable.groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")))
    groups = linked_groups(sets, rows.filter("id is not null"))
    # Copies count as linked with the first of their set.
    first = _grouped(sets.select("set_key", "id"), groups, group="component_id").drop("id")
    linked = usable.select("id", "n_shingles", "set_key").join(first, "set_key", "left").drop("set_key")
    alone = facts.filter("not (n_shingles > 0 and id is not null)").select("id", "n_shingles", F.col("id").alias("component_id"))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    return linked.union(alone).select(F.col("id").alias(id), "n_shingles", "component_id", kept)
