"""Jobs over the ledger: panel, features, budgets, lookups and report aggregates.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import budgets as B
from spendlens.operators import drift as D
from spendlens.operators import ledger as L
from spendlens.operators import panel as P
from spendlens.operators import summaries as S
from spendlens.plans import defaults as cfg
from spendlens.sources import read_table


def _expenses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "expenses")


def monthly_category_panel(spark: SparkSession, root: str) -> DataFrame:
    return P.monthly_panel(_expenses(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    out = P.calendar_features(P.monthly_panel(_expenses(spark, root)))
    return out.select(*P.CELL, "amount", "month_index", "month_of_year", "days_in_month", "avg_daily_spend")


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    out = P.lag_features(P.monthly_panel(_expenses(spark, root)))
    return out.select(*P.CELL, "amount", "lag_1", "lag_2", "lag_3")


def rolling_mean_3m(spark: SparkSession, root: str) -> DataFrame:
    return P.rolling_mean(P.monthly_panel(_expenses(spark, root))).select(*P.CELL, "amount", "rolling_mean_3m")


def rate_of_change(spark: SparkSession, root: str) -> DataFrame:
    return P.rate_of_change(P.monthly_panel(_expenses(spark, root))).select(*P.CELL, "amount", "roc_prev")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    out = P.rolling_volatility(P.monthly_panel(_expenses(spark, root)))
    return out.select(*P.CELL, "amount", "volatility_3m")


def timeseries_features(spark: SparkSession, root: str) -> DataFrame:
    return P.timeseries_features(P.monthly_panel(_expenses(spark, root)))


def features_in_range(spark: SparkSession, root: str) -> DataFrame:
    """The report's feature section: computed on full history, then clipped to
    the whole months of the analysis range (never filtered at the scan)."""
    feats = P.timeseries_features(P.monthly_panel(_expenses(spark, root)))
    kept = P.months_in_range(feats, cfg.RANGE_FROM, cfg.RANGE_TO)
    cols = [c for c in kept.columns if c != "month"]
    return kept.select("account_id", "month", P.month_label(F.col("month")).alias("month_label"),
                       *[c for c in cols if c not in ("account_id",)])


def budget_metrics(spark: SparkSession, root: str) -> DataFrame:
    panel = P.monthly_panel(_expenses(spark, root), keep_exact=True)
    return B.budget_metrics(panel, read_table(spark, root, "budgets"))


def overspending_categories(spark: SparkSession, root: str) -> DataFrame:
    return B.overspending(budget_metrics(spark, root))


def budget_breach_expenses(spark: SparkSession, root: str) -> DataFrame:
    """The very expense that pushed a month's spending in a category over its budget."""
    return B.breach_expenses(_expenses(spark, root), read_table(spark, root, "budgets"))


def category_budget_variance(spark: SparkSession, root: str) -> DataFrame:
    """Each active month's spending minus the monthly budget, to show the months behind an overspend."""
    return B.budget_variance(P.monthly_cells(_expenses(spark, root)), read_table(spark, root, "budgets"))


def current_month_budget_status(spark: SparkSession, root: str) -> DataFrame:
    rows = L.current_month(_expenses(spark, root), cfg.AS_OF)
    spend = S.category_spend(rows).withColumnRenamed("total", "spent")
    return B.current_month_budget_status(spend, read_table(spark, root, "budgets"))


def current_month_expenses(spark: SparkSession, root: str) -> DataFrame:
    return L.current_month_expenses(_expenses(spark, root), cfg.AS_OF)


def expense_history(spark: SparkSession, root: str) -> DataFrame:
    return L.expense_history(_expenses(spark, root), cfg.HISTORY_BY, cfg.HISTORY_VALUE)


def expenses_in_range(spark: SparkSession, root: str) -> DataFrame:
    return L.expenses_in_range(_expenses(spark, root), cfg.RANGE_FROM, cfg.RANGE_TO)


def budget_details(spark: SparkSession, root: str) -> DataFrame:
    return L.budget_details(read_table(spark, root, "budgets"), read_table(spark, root, "accounts"))


def profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    return L.profile_lookup(read_table(spark, root, "accounts"), read_table(spark, root, "profiles"))


def verify_claim_matches(spark: SparkSession, root: str) -> DataFrame:
    return L.verify_claims(read_table(spark, root, "attempts"), read_table(spark, root, "profiles"))


def distinct_options(spark: SparkSession, root: str) -> DataFrame:
    return L.distinct_options(_expenses(spark, root), cfg.OPTIONS_BY)


def budget_categories(spark: SparkSession, root: str) -> DataFrame:
    return S.budget_categories(read_table(spark, root, "budgets"))


def budget_grid(spark: SparkSession, root: str) -> DataFrame:
    return S.budget_grid(read_table(spark, root, "budgets"))


def current_month_by_category(spark: SparkSession, root: str) -> DataFrame:
    return S.current_month_by_category(L.current_month(_expenses(spark, root), cfg.AS_OF))


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    return S.category_totals(L.expenses_in_range(_expenses(spark, root), cfg.RANGE_FROM, cfg.RANGE_TO))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return S.monthly_trend(_expenses(spark, root), cfg.RANGE_FROM, cfg.RANGE_TO)


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return S.category_breakdown(L.expenses_in_range(_expenses(spark, root), cfg.RANGE_FROM, cfg.RANGE_TO))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    # Later-dated rows are ignored at the scan; earlier months stay whole.
    rows = _expenses(spark, root).filter(F.col("date") <= F.lit(cfg.DRIFT_TO).cast("date"))
    return D.distribution_pairs(P.monthly_panel(rows))


def category_distribution_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root).select(*D.PAIR, "category", "p", "q")


def latest_month_drift(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_month_drift(_pairs(spark, root))


def long_term_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each account's latest mix has moved from the one twelve active months earlier."""
    rows = _expenses(spark, root).filter(F.col("date") <= F.lit(cfg.DRIFT_TO).cast("date"))
    return D.long_term_drift(P.monthly_panel(rows))


def psi_contributors(spark: SparkSession, root: str) -> DataFrame:
    return D.psi_contributors(_pairs(spark, root))


def drift_history(spark: SparkSession, root: str) -> DataFrame:
    return D.drift_history(_pairs(spark, root))


def distribution_shift(spark: SparkSession, root: str) -> DataFrame:
    return D.distribution_shift(_pairs(spark, root))


def excess_attempt_audit(spark: SparkSession, root: str) -> DataFrame:
    from spendlens.operators.attempts import audit_events

    return audit_events(read_table(spark, root, "attempts"))


def password_reset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Judge every password reset that went through: had its client verified the account's birth date?"""
    from spendlens.operators.attempts import password_resets

    return password_resets(*(read_table(spark, root, name) for name in ("attempts", "accounts", "profiles")))
