"""How filters for a text corpus overlap, and what each removes in any order.

Five filters are tried on every whole text: too short (A), too few different
words (B), too many capitals (C), control symbols (D), and a text that a
document with a smaller id has already (E). The first four look at one text.
For the fifth, copies are found with compressed tries whose terminals hold the
smallest id of their text:

1. each batch goes through a trie of its own, so of the copies in a batch only
   one travels on with its text; a text that fills the table is thinned out
   before anything is shuffled;
2. the others are range-partitioned by the beginning of their text. Spark takes
   the bounds from the data; texts that begin alike are told apart by a hash,
   so a common beginning is spread as well. Each range is read in order, and a
   trie is dropped once the texts in it cannot occur again.

A document's failures form a string such as ``BE``. The rest only counts those
strings, so the cost of all 120 orders does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.frames import bound_batches, stored

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
CONTROL_SYMBOLS = b"#$%&*|"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Characters of a text that place it in a range, and of the texts held in one trie.
HEAD_CHARS = 64
TRIE_CHARS = 1 << 25


def text_failures(text: str) -> str:
    """The letters of the filters A to D that `text` fails."""
    content = text.encode()
    words = content.split()
    capitals = len(content) - len(content.translate(None, _CAPITALS))
    failed = (len(words) < MIN_WORDS,
              100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITALS_PERCENT * len(text),
              len(content.translate(None, CONTROL_SYMBOLS)) < len(content))
    return "".join(letter for letter, bad in zip(FILTERS, failed) if bad)


class _Node:
    __slots__ = ("edges", "least")

    def __init__(self, least: float = inf):
        self.edges: dict[str, tuple[str, _Node]] = {}
        self.least = least


def _shared(label: str, text: str, at: int) -> int:
    """How many characters of `label` stand in `text` at `at`."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Compressed trie of whole texts; the node where a text ends has its smallest id."""

    def __init__(self):
        self.root = _Node()

    def insert(self, text: str, id: float) -> _Node:
        node, at = self.root, 0
        while at < len(text):
            label, child = node.edges.get(text[at], (None, None))
            if label is None:
                child = _Node()
                node.edges[text[at]] = text[at:], child
                at = len(text)
            elif text.startswith(label, at):
                at += len(label)
            else:
                common = _shared(label, text, at)
                upper = _Node()
                upper.edges[label[common]] = label[common:], child
                node.edges[text[at]] = label[:common], upper
                child, at = upper, at + common
            node = child
        node.least = min(node.least, id)
        return node


def later_copies(texts: list[str], ids: list[float]) -> list[bool]:
    """Whether each text also comes with a smaller id; a missing id (NaN) is neither smaller nor larger."""
    trie = TextTrie()
    ends = [trie.insert(text, inf if id != id else id) for text, id in zip(texts, ids)]
    return [id > end.least for id, end in zip(ids, ends)]


def _numbers(ids: pd.Series) -> list[float]:
    # Whole numbers stay exact; only a batch with missing ids needs this detour.
    return [float("nan") if pd.isna(i) else int(i) for i in ids] if ids.isna().any() else ids.tolist()


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        again = later_copies(texts, _numbers(batch["id"]))
        known: dict[str, str] = {}
        for text in texts:
            if text not in known:
                known[text] = text_failures(text)
        yield batch.assign(failed=[known[t] + "E" * a for t, a in zip(texts, again)],
                           text=[None if a else t for t, a in zip(texts, again)])


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Flag copies in rows sorted by (head, tail)."""
    waiting: list[pd.DataFrame] = []
    held, last = 0, None

    def flagged() -> pd.DataFrame:
        rows = pd.concat(waiting)
        again = later_copies(rows["text"].tolist(), _numbers(rows["id"]))
        return rows.assign(failed=[f + "E" * a for f, a in zip(rows["failed"], again)])[["id", "part", "failed"]]

    for batch in batches:
        if not len(batch):
            continue
        if held > TRIE_CHARS:
            # Copies have equal keys, so a text can only recur before the key changes.
            open_rows = (batch["head"] == last[0]) & (batch["tail"] == last[1])
            waiting.append(batch[open_rows])
            batch = batch[~open_rows]
            if len(batch):
                yield flagged()
                waiting, held = [], 0
        if len(batch):
            waiting.append(batch)
            held += int(batch["text"].str.len().sum())
            last = batch["head"].iloc[-1], batch["tail"].iloc[-1]
    if waiting:
        yield flagged()


def failed_filters(documents: DataFrame, part: str = "lang", id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, part, failed) for every row, `failed` holding the letters of the filters it fails.

    Null texts count as empty and a null part as ''. Rows that share an id are
    never copies of each other, and rows without an id neither are copies nor
    make others copies. Texts of any length are compared whole. Other columns
    are ignored, whatever their names.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            F.coalesce(text, F.lit("")).alias("text"))
    measured = stored(rows.mapInPandas(_measured, "id long, part string, text string, failed string"))
    copies = measured.filter("text is null").select("id", "part", "failed")
    placed = measured.filter("text is not null").withColumn("head", F.left("text", F.lit(HEAD_CHARS)))
    placed = placed.withColumn("tail", F.xxhash64("text")).repartitionByRange("head", "tail").sortWithinPartitions("head", "tail")
    return copies.union(placed.mapInPandas(_compared, "id long, part string, failed string"))


def interaction_audit(documents: DataFrame, labels: DataFrame, part: str = "lang", id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per part, order of the filters and step, with what the step does.

    `kept` and `removed` count documents after and in the step, `redundant`
    those that its filter fails but an earlier one had removed, `unique_fails`
    those that only its filter fails, `good_lost` and `toxic_lost` removed
    documents labelled quality 1 or toxic 1. `shapley` adds up what the filter
    removes over all orders. Documents without a label count as neither;
    repeated labels of one document count once, the larger value winning. An
    empty table gives no rows.
    """
    judged = labels.groupBy(F.col(id).cast("long").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = failed_filters(documents, part, id, text).join(judged, "id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = (counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("before", F.expr("left(filter_order, step - 1)")))
    fails = F.contains("failed", "letter")
    gone = F.expr("translate(failed, before, '') <> failed")
    here = fails & ~gone

    def total(value, condition):
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    # Of the orders, one in as many as a document has failures puts a given one of them first.
    share = F.expr("n * 120 div greatest(length(failed), 1)")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("n"), ~fails & ~gone).alias("kept"), total(F.col("n"), here).alias("removed"),
        total(F.col("n"), fails & gone).alias("redundant"), total(F.col("n"), F.col("failed") == F.col("letter")).alias("unique_fails"),
        total(F.col("good"), here).alias("good_lost"), total(F.col("toxic"), here).alias("toxic_lost"),
        total(share, fails).alias("shapley"))
