"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows taken of each class, and the bytes that their whole texts may have together.
SAMPLE_PER_CLASS = 2000
SAMPLE_BYTES = 32 << 20


def held_out(id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no fit may see."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, unseen: Column) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Whole texts, labels and weights of at most `SAMPLE_PER_CLASS` distinct texts of each class.

    Rows are picked by a hash of their id, so the sample depends neither on
    their order nor on the table's layout. A text that does not fit into what
    is left of `SAMPLE_BYTES` is passed over, never cut. Weights restore the share that each
    class has among all labelled rows. Rows in `unseen` never take part.
    """
    usable = labels.filter(~unseen & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    counts = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = None
    for value in (0, 1):
        rows = usable.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        picked = rows if picked is None else picked.union(rows)
    texts = documents.select("doc_id", "text").filter("text <> ''")
    sizes = texts.select("doc_id", F.octet_length("text").alias("size")).join(F.broadcast(picked), "doc_id")
    chosen, room = [], [SAMPLE_BYTES, SAMPLE_BYTES]
    for row in sizes.orderBy(F.xxhash64("doc_id"), "doc_id", "size", "label").collect():
        if row["size"] <= room[row["label"]]:
            room[row["label"]] -= row["size"]
            chosen.append((row["doc_id"], row["label"], row["size"]))
    # Rows that share an id may differ in size; only those that were counted take part.
    chosen = documents.sparkSession.createDataFrame(chosen, sizes.select("doc_id", "label", "size").schema).distinct()
    rows = texts.withColumn("size", F.octet_length("text")).join(F.broadcast(chosen), ["doc_id", "size"])
    rows = rows.groupBy("text").agg(F.max("label").alias("label"))
    found = sorted((r["text"], r["label"]) for r in rows.collect())
    y = np.array([value for _, value in found], np.int64)
    share = np.array([counts.get(0, 0), counts.get(1, 0)]) / np.maximum(np.bincount(y, minlength=2), 1)
    weights = share[y] / max(share[y].mean(), 1e-9) if len(y) else np.empty(0)
    return [text for text, _ in found], y, weights


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression (last one: intercept) by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (y - p)) - ridge * beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta
