"""A stored neighbour model that judges cells it was not fitted on.

Per account, the local outlier factor of new cells is taken among the known
ones: both are standardized with the known cells' means and deviations, and a
new cell's neighbours are known cells only. So new cells change neither the
model nor each other's scores. A model is one row of numbers; scoring needs
nothing else.

An account's cells are its months times its categories, however many expenses
it has. Distances are taken for some hundred cells at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.operators.anomaly import FEATURES
from spendlens.operators.grouped import map_groups
from spendlens.operators.panel import CELL, K

MODEL = ["means", "scales", "points", "kdist", "density", "offset"]
_NUMBERS = T.ArrayType(T.DoubleType())
MODEL_SCHEMA = T.StructType([T.StructField(K, T.LongType())]
                            + [T.StructField(n, _NUMBERS) for n in MODEL[:-1]] + [T.StructField("offset", T.DoubleType())])
# Distances held at a time.
CHUNK = 1 << 21


def neighbours(x: np.ndarray, known: np.ndarray, k: int, itself: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and distances of the k nearest `known` points of each point; the earlier of equally near ones first.

    With `itself`, `x` is `known`, and a point is not its own neighbour.
    """
    rows, found = max(1, CHUNK // len(known)), []
    for at in range(0, len(x), rows):
        part = x[at:at + rows]
        squares = np.zeros((len(part), len(known)))
        for n in range(x.shape[1]):
            squares += (part[:, n, None] - known[None, :, n]) ** 2
        if itself:
            squares[np.arange(len(part)), at + np.arange(len(part))] = np.inf
        distances = np.sqrt(squares)
        nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
        found.append((nearest, np.take_along_axis(distances, nearest, 1)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _density(nearest: np.ndarray, distances: np.ndarray, kdist: np.ndarray) -> np.ndarray:
    return 1 / (np.maximum(distances, kdist[nearest]).mean(axis=1) + 1e-10)


def _fit(features: list[str], k_max: int, contamination: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame | None:
        if len(pdf) < 2:
            return None
        x = pdf[features].to_numpy(np.float64)
        constant = x.min(axis=0) == x.max(axis=0)
        means, scales = np.where(constant, x[0], x.mean(axis=0)), np.where(constant, 1, x.std(axis=0))
        z = (x - means) / scales
        nearest, distances = neighbours(z, z, min(k_max, len(z) - 1), True)
        kdist = distances[:, -1]
        density = _density(nearest, distances, kdist)
        factors = density[nearest].mean(axis=1) / density
        return pd.DataFrame({K: [pdf[K].iat[0]], "means": [means], "scales": [scales], "points": [z.ravel()], "kdist": [kdist],
                             "density": [density], "offset": [np.percentile(-factors, contamination * 100)]})

    return run


def fit_neighbours(cells: DataFrame, features: list[str] = FEATURES, k_max: int = 20, contamination: float = 0.05) -> DataFrame:
    """One model per account with at least two cells."""
    return map_groups(cells.select(*CELL, *features), [K], _fit(features, k_max, contamination), MODEL_SCHEMA, order=["month", "category"])


def _score(features: list[str], k_max: int):
    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                means, kdist, density = np.asarray(row.means), np.asarray(row.kdist), np.asarray(row.density)
                known = np.asarray(row.points).reshape(-1, len(means))
                x = np.stack([np.asarray(c["x"], np.float64) for c in row.cells])
                nearest, distances = neighbours((x - means) / row.scales, known, min(k_max, len(known) - 1), False)
                factors = density[nearest].mean(axis=1) / _density(nearest, distances, kdist)
                yield pd.DataFrame({K: row[0], "month": [c["month"] for c in row.cells], "category": [c["category"] for c in row.cells],
                                    "lof_score": -factors - row.offset})

    return run


def score_new_cells(cells: DataFrame, models: DataFrame, features: list[str] = FEATURES, k_max: int = 20) -> DataFrame:
    """Adds `lof_score` (lower is stranger) and `lof_anomaly` (below 0) to cells that the models have not seen.

    Cells of accounts without a model get a null score and are no anomalies.
    """
    x = F.array(*[F.col(c).cast("double") for c in features]).alias("x")
    # One row per account, so that its model travels once.
    grouped = cells.groupBy(K).agg(F.collect_list(F.struct("month", "category", x)).alias("cells"))
    scored = models.select(K, *MODEL).join(grouped, K).mapInPandas(
        _score(features, k_max), f"{K} long, month date, category string, lof_score double")
    return cells.join(scored, CELL, "left").withColumn("lof_anomaly", F.coalesce(F.col("lof_score") < 0, F.lit(False)))
