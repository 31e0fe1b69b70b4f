"""The stored chart datasets of the analysis report, and detector votes behind them."""

import pytest
from pyspark.sql import functions as F

from spendlens.operators import anomaly as A
from spendlens.plans import defaults as cfg
from spendlens.plans import ledger_jobs, report_jobs
from spendlens.sources import read_table


@pytest.fixture(scope="module")
def charts(spark, data_dir, tmp_path_factory):
    """The sample's ledger, cut to a few accounts, since every model is fitted."""
    root, path = f"{data_dir}/sf0.001", str(tmp_path_factory.mktemp("charts"))
    few = read_table(spark, root, "expenses").select("account_id").distinct().orderBy("account_id").limit(6)
    tables = [read_table(spark, root, t, accounts=few) for t in ("expenses", "budgets", "description_vectors")]
    store = report_jobs.store_charts(*tables, cfg.RANGE_FROM, cfg.RANGE_TO, f"{path}/out")
    return store, lambda chart: spark.read.parquet(f"{store.path}/{chart}"), [r[0] for r in few.collect()]


def test_every_chart_is_stored_and_counted(spark, data_dir, charts):
    store, read, accounts = charts
    assert len(store.charts) == 14 and all("account_id" in read(c).columns for c in [*store.charts, "cluster_distribution"])
    index = {(r["account_id"], r["chart"]): r["row_count"] for r in store.index(spark).collect()}
    for a in accounts:
        assert index.get((a, "predictions")) == index.get((a, "prediction_confidence")) == index.get((a, "model_performance"))
    totals = ledger_jobs.category_totals(spark, f"{data_dir}/sf0.001").filter(F.col("account_id").isin(accounts))
    assert totals.exceptAll(read("range_comparison")).count() == 0 and totals.count() == read("range_comparison").count()


def test_an_absent_detector_gives_no_vote(spark):
    cells = spark.createDataFrame([(1, "2025-01-01", "Food")], "account_id long, month string, category string")
    lof = cells.withColumn("lof_score", F.lit(-1.0)).withColumn("lof_anomaly", F.lit(True))
    row = A.combine_votes(lof, None, None, cells).first()
    assert (row["anomaly_votes"], row["is_anomaly"], row["ae_anomaly"]) == (1, True, False)
