"""Properties over small generated ledgers (all rows are made up by the generator)."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from spendlens.operators import panel as P
from spendlens.sources.tables import SCHEMAS

CATS = ["Food", "food", "Rent", "Other", "Travel"]

rows = st.lists(
    st.tuples(st.integers(1, 3),
              st.dates(dt.date(2024, 1, 1), dt.date(2024, 8, 31)),
              st.integers(1, 500000).map(lambda c: Decimal(c) / 100),
              st.sampled_from(CATS)),
    min_size=1, max_size=25)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def ledger(spark, items, partitions=2):
    data = [(i + 1, a, d, m, "x", c) for i, (a, d, m, c) in enumerate(items)]
    return spark.createDataFrame(data, SCHEMAS["expenses"]).repartition(partitions)


@SETTINGS
@given(items=rows)
def test_shares_sum_to_one(spark, items):
    panel = P.monthly_panel(ledger(spark, items))
    sums = panel.groupBy("account_id", "month").agg(F.sum("pct_share").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


@SETTINGS
@given(items=rows, other=rows)
def test_other_accounts_do_not_matter(spark, items, other):
    mine = [(1, d, m, c) for _, d, m, c in items]
    theirs = [(2, d, m, c) for _, d, m, c in other]
    alone = P.timeseries_features(P.monthly_panel(ledger(spark, mine)))
    mixed = P.timeseries_features(P.monthly_panel(ledger(spark, mine + theirs))).filter("account_id = 1")
    assert alone.exceptAll(mixed).count() == 0 and mixed.exceptAll(alone).count() == 0
