"""The monthly panel and its time-series features.

A *cell* is one (account, month, category) with spending; one category's
cells form a *series*. The panel is sparse: empty months are never filled, so
lags and rolling frames count cells, not calendar months.

Plan shape: the ledger is partially aggregated before the first shuffle
(map-side combine), so a hot account costs one row per cell after the
exchange. The cells are then hash-partitioned by account once; month, series
and account windows all reuse that partitioning without another exchange. They
hold a task's cells in memory, so a larger ledger is dealt to more tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = "account_id"
CELL = [K, "month", "category"]

# Stored bytes of the ledger whose cells one task takes.
TASK_BYTES = 4 << 20


def series_window() -> Window:
    return Window.partitionBy(K, "category").orderBy("month")


def prepare_transactions(expenses: DataFrame) -> DataFrame:
    """Ledger rows with their first-of-month `month` and a weekend flag."""
    return (expenses
            .withColumn("month", F.trunc("date", "MM"))
            .withColumn("is_weekend", (F.weekday("date") >= 5).cast("int")))


def monthly_cells(expenses: DataFrame) -> DataFrame:
    """Exact decimal sum, row count and weekend count per cell (no shares)."""
    tx = prepare_transactions(expenses.select(K, "date", "amount", "category"))
    return (tx.groupBy(K, "month", "category")
            .agg(F.sum("amount").alias("amount_exact"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum("is_weekend").alias("weekend_rows")))


def shares_from_cells(cells: DataFrame) -> DataFrame:
    """Panel columns from per-cell sums; expects rows clustered by account."""
    by_month = Window.partitionBy(K, "month")
    total_exact = F.sum("amount_exact").over(by_month)
    return (cells
            .withColumn("month_total", total_exact.cast("double"))
            .withColumn("amount", F.col("amount_exact").cast("double"))
            .withColumn("pct_share", F.coalesce(F.try_divide(F.col("amount"), F.col("month_total")),
                                                F.lit(0.0)))
            .withColumn("weekend_ratio", (F.col("weekend_rows") / F.col("rows")).cast("double")))


def stored_bytes(df: DataFrame) -> int:
    """Size of the stored tables behind a frame; what has no known size counts as nothing."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(size for size in sizes if size < 1 << 50)


def by_account(cells: DataFrame, expenses: DataFrame) -> DataFrame:
    """Cells dealt out by account, to the more tasks the larger their ledger is.

    Adaptive execution would merge them into as few tasks as there are cores."""
    tasks = stored_bytes(expenses) // TASK_BYTES
    if tasks <= cells.sparkSession.sparkContext.defaultParallelism:
        return cells.repartition(K)
    return cells.repartition(tasks, K)


def monthly_panel(expenses: DataFrame, keep_exact: bool = False) -> DataFrame:
    """One row per cell: amount, month_total, pct_share, weekend_ratio.

    The result is hash-partitioned by account so that any per-account,
    per-month or per-series window downstream adds no shuffle.
    """
    cells = by_account(monthly_cells(expenses), expenses)
    panel = shares_from_cells(cells)
    cols = CELL + ["amount", "month_total", "pct_share", "weekend_ratio"]
    if keep_exact:
        cols += ["amount_exact", "rows"]
    return panel.select(*cols)


def calendar_features(panel: DataFrame) -> DataFrame:
    first = F.min("month").over(Window.partitionBy(K))
    days = F.dayofmonth(F.last_day("month"))
    return (panel
            .withColumn("month_index", F.months_between("month", first).cast("int"))
            .withColumn("month_of_year", F.month("month"))
            .withColumn("days_in_month", days)
            .withColumn("avg_daily_spend", F.col("amount") / days))


def lag_features(panel: DataFrame, n_lags: int = 3) -> DataFrame:
    w = series_window()
    for i in range(1, n_lags + 1):
        panel = panel.withColumn(f"lag_{i}", F.lag("amount", i, 0.0).over(w))
    return panel


def rolling_mean(panel: DataFrame, n: int = 3) -> DataFrame:
    frame = series_window().rowsBetween(-(n - 1), 0)
    return panel.withColumn(f"rolling_mean_{n}m", F.avg("amount").over(frame))


def rate_of_change(panel: DataFrame) -> DataFrame:
    prev = F.lag("amount", 1).over(series_window())
    return panel.withColumn("roc_prev", F.coalesce(F.try_divide(F.col("amount"), prev) - 1, F.lit(0.0)))


def rolling_volatility(panel: DataFrame, n: int = 3) -> DataFrame:
    frame = series_window().rowsBetween(-(n - 1), 0)
    return panel.withColumn(f"volatility_{n}m", F.coalesce(F.stddev_samp("amount").over(frame), F.lit(0.0)))


def timeseries_features(panel: DataFrame) -> DataFrame:
    """Shares, calendar features, three lags and the three-cell rolling mean."""
    out = rolling_mean(lag_features(calendar_features(panel)))
    return out.select(*CELL, "amount", "month_total", "pct_share", "month_index", "month_of_year",
                      "days_in_month", "avg_daily_spend", "lag_1", "lag_2", "lag_3", "rolling_mean_3m")


def month_label(col: Column) -> Column:
    """'Mar-2025' style label of a month."""
    return F.date_format(col, "MMM-yyyy")


def months_in_range(df: DataFrame, from_date: str, to_date: str, col: str = "month") -> DataFrame:
    """Cells whose month lies within the whole months touched by the range."""
    lo = F.trunc(F.lit(from_date).cast("date"), "MM")
    hi = F.lit(to_date).cast("date")
    return df.filter((F.col(col) >= lo) & (F.col(col) <= hi))
