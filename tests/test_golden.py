"""Hand-worked cases on a tiny ledger built here (the rows are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from spendlens.operators import budgets as B
from spendlens.operators import panel as P
from spendlens.sources.tables import SCHEMAS

LEDGER = [
    (1, 1, "2024-01-06", "100.00", "Lunch", "Food"),
    (2, 1, "2024-01-08", "200.00", "Milk", "Food"),
    (3, 1, "2024-01-31", "700.00", "Rent", "Housing"),
    (4, 1, "2024-02-04", "150.00", "Team dinner", "Food"),
    (5, 1, "2024-02-29", "50.00", "FASTag recharge", "Transportation"),
    (6, 1, "2024-04-01", "700.00", "Rent", "Housing"),
    (7, 1, "2024-04-13", "450.00", "Milk and snack", "Food"),
    (8, 1, "2024-04-30", "100.00", "Gift wrap", "Other"),
    (9, 2, "2024-02-10", "80.00", "Laptop bag", "Other"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(i, a, dt.date.fromisoformat(d), Decimal(m), s, c) for i, a, d, m, s, c in LEDGER]
    return spark.createDataFrame(rows, SCHEMAS["expenses"])


@pytest.fixture(scope="module")
def budgets(spark):
    rows = [(1, "Food", Decimal("250")), (1, "Housing", None), (1, "Other", Decimal("0")),
            (1, "Medical", Decimal("100"))]
    return spark.createDataFrame(rows, SCHEMAS["budgets"])


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_panel_features(ledger):
    feats = P.rolling_volatility(P.rate_of_change(P.timeseries_features(
        P.monthly_panel(ledger)).join(P.monthly_panel(ledger).select(*P.CELL, "weekend_ratio"), P.CELL)))
    got = by_key(feats, "account_id", "month", "category")
    food_feb = got[(1, dt.date(2024, 2, 1), "Food")]
    assert food_feb["amount"] == 150 and food_feb["weekend_ratio"] == 1.0
    assert food_feb["pct_share"] == pytest.approx(0.75)
    assert food_feb["lag_1"] == 300 and food_feb["rolling_mean_3m"] == 225
    assert food_feb["roc_prev"] == pytest.approx(-0.5)
    assert food_feb["volatility_3m"] == pytest.approx(106.066017, abs=1e-6)
    food_apr = got[(1, dt.date(2024, 4, 1), "Food")]
    assert (food_apr["lag_1"], food_apr["lag_2"], food_apr["rolling_mean_3m"]) == (150, 300, 300)
    assert food_apr["roc_prev"] == pytest.approx(2.0) and food_apr["volatility_3m"] == pytest.approx(150)
    assert food_apr["month_index"] == 3
    assert got[(1, dt.date(2024, 1, 1), "Food")]["weekend_ratio"] == 0.5


def test_budget_metrics(ledger, budgets):
    got = by_key(B.budget_metrics(P.monthly_panel(ledger, keep_exact=True), budgets), "account_id", "category")
    assert got[(1, "Food")]["budget_ratio"] == pytest.approx(1.2)
    assert got[(1, "Food")]["period_budget"] == 750
    assert got[(1, "Housing")]["monthly_budget"] == 0 and got[(1, "Housing")]["budget_ratio"] == 0
    assert got[(1, "Transportation")]["monthly_budget"] is None
    assert got[(2, "Other")]["budget_ratio"] == 0
    assert (1, "Medical") not in got
