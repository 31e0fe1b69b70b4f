"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.frames import discard, stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest id around each node.

    Edges run from a larger id `a` to a smaller id `b`. The large star moves a
    node's larger neighbours, the small star its smaller ones and itself.
    """
    pairs = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        pairs = pairs.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    hung = pairs.join(lowest, "u")
    moved = hung.filter("v > u").select("v", "low") if large else hung.select("v", "low").union(hung.select("u", "low"))
    return moved.toDF("a", "b").filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id that occurs in `links` (columns a, b).

    The component is the smallest id that can be reached. Large and small stars
    alternate until the edges no longer change, which takes a number of turns
    that grows with the logarithm of the graph; each turn is written to the
    shared work folder, so the plan stays short.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges, done = stored(_star(_star(edges, True), False)), edges
        discard(done)
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.toDF("id", "component_id").union(roots)
