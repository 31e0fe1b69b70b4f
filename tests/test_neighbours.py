"""Nearest cells are those of a full sort, also where many cells are equally far."""

import numpy as np
import pytest

from spendlens.operators.anomaly import _neighbours


@pytest.mark.parametrize("k", [1, 5, 29])
def test_neighbours_equal_a_full_sort(k):
    x = np.random.default_rng(3).integers(0, 3, (30, 8)).astype(float)
    x[7] = x[20] = x[4]
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    expected = np.argsort(d, axis=1, kind="stable")[:, :k]
    nbr, far = _neighbours(x, k)
    assert (nbr == expected).all() and (far == np.take_along_axis(d, expected, 1)).all()
