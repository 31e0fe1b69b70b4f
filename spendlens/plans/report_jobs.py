"""The full analysis for all accounts and a date range, written per section.

Each section keeps the date scope the analysis defines: features and anomaly
scores are computed on full history and clipped to the range's whole months;
category totals, breakdowns and clusters use the exact days; drift uses whole
months up to the range end; budgets and forecasts use all history.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import anomaly as A
from spendlens.operators import budgets as B
from spendlens.operators import clustering as C
from spendlens.operators import drift as D
from spendlens.operators import forecast as R
from spendlens.operators import ledger as L
from spendlens.operators import panel as P
from spendlens.operators import summaries as S
from spendlens.plans import defaults as cfg
from spendlens.session import work_dir
from spendlens.sources import read_table


def analysis_sections(expenses: DataFrame, budgets: DataFrame, vectors: DataFrame,
                      from_date: str, to_date: str) -> dict[str, DataFrame]:
    panel = P.monthly_panel(expenses, keep_exact=True)
    in_range = L.expenses_in_range(expenses, from_date, to_date)
    feats = P.months_in_range(P.timeseries_features(panel), from_date, to_date)
    votes = A.detector_votes(A.standardized_features(expenses, budgets))
    scored = P.months_in_range(votes.join(panel.select(*P.CELL, "amount"), P.CELL), from_date, to_date)
    forecasts = R.with_history_mean(R.best_forecast(R.model_scores(R.fitted_predictions(panel, budgets))), panel)
    pairs = D.distribution_pairs(panel, to_date)
    pts = C.points_of(in_range, vectors)
    return {
        "features": feats.withColumn("month_label", P.month_label(F.col("month"))),
        "anomalies": scored,
        "anomaly_timeline": A.anomaly_timeline(scored),
        "budget_metrics": B.budget_metrics(panel, budgets),
        "forecasts": forecasts,
        "clusters": C.kmeans_clusters(pts),
        "concept_summary": C.cluster_summary(
            C.weak_members(pts).withColumn("cluster", F.when(F.col("weak"), F.lit("-1")).otherwise(F.col("label")))),
        "drift_summary": D.latest_month_drift(pairs),
        "drift_contributors": D.psi_contributors(pairs),
        "drift_history": D.drift_history(pairs),
        "category_totals": S.category_totals(in_range),
        "category_breakdown": S.category_breakdown(in_range),
        "monthly_trend": S.monthly_trend(expenses, from_date, to_date),
    }


def write_report(sections: dict[str, DataFrame], path: str, fmt: str = "parquet") -> DataFrame:
    """Write each section to its own folder; returns (section, path, rows, status).

    An empty section is still written (with its columns) and reported as
    'empty', so a reader can tell "nothing found" from "not run".
    """
    spark = next(iter(sections.values())).sparkSession
    rows = []
    for name, df in sections.items():
        target = f"{path}/{name}"
        df.write.mode("overwrite").format(fmt).save(target)
        n = spark.read.format(fmt).load(target).count()
        rows.append((name, target, n, "written" if n else "empty"))
    index = spark.createDataFrame(rows, "section string, path string, rows long, status string")
    index.coalesce(1).write.mode("overwrite").format(fmt).save(f"{path}/_index")
    return index


def spending_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    rid = hashlib.sha1(f"{root.rstrip('/')}|report".encode()).hexdigest()[:16]
    sections = analysis_sections(read_table(spark, root, "expenses"), read_table(spark, root, "budgets"),
                                 read_table(spark, root, "description_vectors"), cfg.RANGE_FROM, cfg.RANGE_TO)
    return write_report(sections, f"{work_dir(spark)}/reports/{rid}")


class ChartStore:
    """One folder per chart dataset, each row with its account."""

    def __init__(self, path: str):
        self.path, self.charts = path, []

    def add(self, chart: str, df: DataFrame) -> DataFrame:
        """Store a dataset and read it back, so that others can build on it without computing it again."""
        df.write.parquet(f"{self.path}/{chart}")
        self.charts.append(chart)
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.path}/{chart}")

    def index(self, spark: SparkSession) -> DataFrame:
        """(account_id, chart, row_count) of what is stored."""
        counts = [spark.read.parquet(f"{self.path}/{c}").groupBy("account_id").agg(F.count("*").alias("row_count"))
                  .select("account_id", F.lit(c).alias("chart"), "row_count") for c in self.charts]
        return reduce(DataFrame.unionByName, counts)


def store_charts(expenses: DataFrame, budgets: DataFrame, vectors: DataFrame, from_date: str, to_date: str, path: str) -> ChartStore:
    """Store the dataset behind every chart of the analysis report, for all accounts.

    Spending charts use the exact days of the range, anomaly charts its whole
    months, drift charts all months up to its last one, and budgets and
    forecasts all history. Anomalies are the votes of all three detectors.
    """
    store = ChartStore(path)
    panel = P.monthly_panel(expenses, keep_exact=True)
    in_range = L.expenses_in_range(expenses, from_date, to_date)
    store.add("range_comparison", S.category_totals(in_range))
    store.add("monthly_trends", S.monthly_trend(expenses, from_date, to_date))
    store.add("category_breakdown", S.category_breakdown(in_range))
    store.add("budget_vs_actual", B.budget_metrics(panel, budgets))

    votes = A.detector_votes(A.standardized_features(expenses, budgets))
    scored = store.add("anomaly_scatter", P.months_in_range(votes.join(panel.select(*P.CELL, "amount"), P.CELL), from_date, to_date))
    store.add("anomaly_timeline", A.anomaly_timeline(scored))
    store.add("anomaly_heatmap", A.anomaly_heatmap(scored))

    best = R.with_history_mean(R.best_forecast(R.model_scores(R.fitted_predictions(panel, budgets))), panel)
    best = store.add("predictions", best)
    store.add("prediction_confidence", best.select(*R.SERIES, "target_month", "predicted_amount", "confidence_low", "confidence_high"))
    store.add("model_performance", best.select(*R.SERIES, "model", "model_score"))

    points = C.points_of(in_range, vectors)
    places = C.project_embeddings(points).select("account_id", "description", "pc1", "pc2")
    clusters = C.kmeans_clusters(points).select("account_id", "description", "cluster_id").join(places, ["account_id", "description"])
    clusters = store.add("cluster_embeddings", clusters)
    clusters.groupBy("account_id", "cluster_id").agg(F.count("*").alias("points")).write.parquet(f"{path}/cluster_distribution")

    pairs = D.distribution_pairs(panel, to_date)
    store.add("drift_timeline", D.drift_history(pairs))
    store.add("drift_contributors", D.psi_contributors(pairs))
    store.add("category_distribution_shift", D.distribution_shift(pairs))
    return store


def report_chart_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Store the data of all charts in a new folder and return an index of it."""
    tables = (read_table(spark, root, name) for name in ("expenses", "budgets", "description_vectors"))
    return store_charts(*tables, cfg.RANGE_FROM, cfg.RANGE_TO, f"{work_dir(spark)}/charts/{uuid.uuid4().hex}").index(spark)


def model_store_rows(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """Fitted scalers, detectors and chosen regressors as rows keyed by
    (account_id, kind, category). `params` holds the numbers a later run needs
    to score without refitting; regressor rows keep their name, holdout score,
    features, [base, rate] and their trees (`operators.forecast.predict_from_store`)."""
    feats = A.anomaly_features(expenses, budgets).repartition("account_id")
    scaler = feats.groupBy("account_id").agg(
        F.array(*[F.avg(F.col(c).cast("double")) for c in A.FEATURES]).alias("_mean"),
        F.array(*[F.stddev_pop(F.col(c).cast("double")) for c in A.FEATURES]).alias("_sd"))
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    z_names = F.array(*[F.lit(c) for c in A.Z])
    no_trees = F.lit(None).cast(R.tree_type())
    scalers = scaler.select("account_id", F.lit("scaler").alias("kind"), none_s.alias("category"),
                            none_s.alias("model"), none_d.alias("score"),
                            F.array(*[F.lit(c) for c in A.FEATURES]).alias("features"),
                            F.concat("_mean", "_sd").alias("params"), no_trees.alias("trees"))
    points = A.standardize(feats).select(*P.CELL, *A.Z)
    detectors = A.ocsvm_models(points).unionByName(A.autoencoder_models(points))
    detectors = detectors.select("account_id", "kind", none_s.alias("category"), F.col("kind").alias("model"),
                                 none_d.alias("score"), z_names.alias("features"), "params", no_trees.alias("trees"))
    chosen = R.chosen_regressors(P.monthly_panel(expenses), budgets)
    regressors = chosen.select("account_id", F.lit("regressor").alias("kind"), "category", "model", "score",
                               F.array(*[F.lit(c) for c in R.FEATURES]).alias("features"),
                               F.array("base", "rate").alias("params"), "trees")
    return scalers.unionByName(detectors).unionByName(regressors)


def forecast_model_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the model rows as a snapshot under the work folder and read them back."""
    rid = hashlib.sha1(f"{root.rstrip('/')}|models".encode()).hexdigest()[:16]
    path = f"{work_dir(spark)}/models/{rid}"
    rows = model_store_rows(read_table(spark, root, "expenses"), read_table(spark, root, "budgets"))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
