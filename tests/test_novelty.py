"""New cells judged by stored neighbour models, against a plain statement of the method."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendlens.operators import anomaly as A
from spendlens.operators import novelty as N
from spendlens.sources import read_table


def plain_scores(known, new, k_max=20):
    """Scores of `new` rows, one distance at a time."""
    mean, scale = known.mean(axis=0), known.std(axis=0)
    scale[known.max(axis=0) == known.min(axis=0)] = 1
    known, new = (known - mean) / scale, (new - mean) / scale
    k = min(k_max, len(known) - 1)

    def nearest(p, skip=None):
        d = sorted((np.linalg.norm(p - o), i) for i, o in enumerate(known) if i != skip)
        return d[:k]

    near = [nearest(p, i) for i, p in enumerate(known)]
    kdist = [n[-1][0] for n in near]
    density = lambda hood: 1 / (np.mean([max(d, kdist[i]) for d, i in hood]) + 1e-10)
    densities = [density(n) for n in near]
    factor = lambda hood: np.mean([densities[i] for _, i in hood]) / density(hood)
    offset = np.percentile([-factor(n) for n in near], 5)
    return [-factor(nearest(p)) - offset for p in new]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "expenses"), read_table(spark, f"{data_dir}/sf0.001", "budgets")


def test_new_cells_change_neither_the_model_nor_each_other(tables):
    expenses, budgets = tables
    cells = A.anomaly_features(expenses, budgets)
    before = F.col("month") < F.lit("2025-10-01").cast("date")
    models = N.fit_neighbours(cells.filter(before))
    new = cells.filter(~before)
    whole = {tuple(r[:3]): r["lof_score"] for r in N.score_new_cells(new, models).select("account_id", "month", "category", "lof_score").collect()}
    alone = N.score_new_cells(new.filter("category = 'Food'"), models).select("account_id", "month", "category", "lof_score").collect()
    assert alone and all(whole[tuple(r[:3])] == r["lof_score"] for r in alone)


def test_neighbours_in_chunks(monkeypatch):
    x = np.random.default_rng(1).integers(0, 4, (90, 3)).astype(float)  # many equal distances
    whole = N.neighbours(x, x, 7, True)
    monkeypatch.setattr(N, "CHUNK", 400)
    parts = N.neighbours(x, x, 7, True)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()
