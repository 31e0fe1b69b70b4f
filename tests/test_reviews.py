"""Forecasts reviewed after the month, and budget breaches with refunds. Amounts and texts are made up."""

import random
from datetime import date
from decimal import Decimal

import pytest

from spendlens.operators import budgets as B
from spendlens.sources import SCHEMAS


def ledger(spark, rows):
    return spark.createDataFrame([(n, a, d, Decimal(m), "x", c) for n, (a, d, m, c) in enumerate(rows, 1)], SCHEMAS["expenses"])


def test_breaches_with_refunds(spark):
    rng = random.Random(9)
    rows = [(1, date(2025, rng.randint(1, 3), rng.randint(1, 4)), rng.randint(-30, 40), "Food") for _ in range(300)]
    expenses = ledger(spark, rows)
    for budget in (-5, 0, 60, 300):
        expected = {}
        for n, (_, d, amount, _) in sorted(enumerate(rows, 1), key=lambda r: (r[1][1], r[0])):
            spent, found = expected.get(d.month, (0, None))
            expected[d.month] = spent + amount, found or ((n, spent, spent + amount) if spent + amount > budget else None)
        given = spark.createDataFrame([(1, "Food", Decimal(budget)), (1, "food", Decimal(1)), (2, "Food", None)], SCHEMAS["budgets"])
        got = {r["month"].month: r for r in B.breach_expenses(expenses, given).collect()}
        assert set(got) == {m for m, (_, found) in expected.items() if found}
        for month, row in got.items():
            assert (row["expense_id"], row["spent_before"], row["spent_after"]) == expected[month][1]
            assert row["month_spent"] == expected[month][0]
