"""Budget comparisons: a budget is one monthly amount applied to all history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.panel import K


def distinct_budgets(budgets: DataFrame) -> DataFrame:
    """One row per (account, category); stored copies collapse into one."""
    return budgets.groupBy(K, "category").agg(F.max("amount").alias("amount"))


def budget_metrics(panel: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per category with spending: totals, the account's active months and the ratio.

    A null budget counts as 0 and an absent one stays null; both give ratio 0.
    Expects `panel` from `monthly_panel(..., keep_exact=True)`.
    """
    active_months = F.size(F.collect_set("month").over(Window.partitionBy(K)))
    per_cell = panel.withColumn("_months", active_months)
    spent = (per_cell.groupBy(K, "category")
             .agg(F.sum("amount_exact").alias("_total"), F.count(F.lit(1)).alias("_cells"),
                  F.first("_months").alias("_months")))
    b = distinct_budgets(budgets).select(K, "category", F.coalesce("amount", F.lit(0)).alias("_budget"))
    joined = spent.join(b, [K, "category"], "left")
    total = F.col("_total").cast("double")
    monthly = F.col("_budget").cast("double")
    period = monthly * F.col("_months")
    return joined.select(
        K, "category",
        total.alias("total_spent"),
        (total / F.col("_cells")).alias("avg_monthly_spent"),
        monthly.alias("monthly_budget"),
        period.alias("period_budget"),
        F.when(period > 0, total / period).otherwise(F.lit(0.0)).alias("budget_ratio"),
    )


def overspending(metrics: DataFrame) -> DataFrame:
    return (metrics.filter(F.col("budget_ratio") > 1)
            .select(K, "category", "total_spent", "period_budget", "budget_ratio"))


def current_month_budget_status(month_spend: DataFrame, budgets: DataFrame) -> DataFrame:
    """This month's spending per category against the monthly budget.

    `month_spend` has (account_id, category, spent) for the month.
    """
    b = distinct_budgets(budgets).filter(F.col("amount").isNotNull()).withColumnRenamed("amount", "budget")
    joined = month_spend.join(b, [K, "category"], "full_outer")
    spent = F.coalesce("spent", F.lit(0).cast("decimal(20,2)"))
    return joined.select(
        K, "category", spent.alias("spent"), F.col("budget"),
        (F.col("budget") - spent).alias("remaining"),
        F.coalesce(spent > F.col("budget"), F.lit(False)).alias("over"),
    )


def breach_expenses(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per account, category and month: the first expense at which the month's running sum exceeds the budget.

    Sums run in two levels, so that a busy series is split by day: day totals
    tell the sum before each day and on which day the budget can first break;
    only that day's expenses are then added up one by one, in order of id.
    """
    day = [K, "category", "date"]
    b = distinct_budgets(budgets).filter(F.col("amount").isNotNull()).withColumnRenamed("amount", "budget")
    money = "decimal(20,2)"
    days = (expenses.groupBy(*day)
            .agg(F.sum("amount").cast(money).alias("_day"), F.sum(F.greatest("amount", F.lit(0))).cast(money).alias("_gain"))
            .join(b, [K, "category"]).withColumn("month", F.trunc("date", "MM")))
    month = Window.partitionBy(K, "category", "month")
    upto = F.coalesce(F.sum("_day").over(month.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast(money)
    days = days.withColumn("_before", upto).withColumn("month_spent", F.sum("_day").over(month).cast(money))
    # A refund can hide a breach within the day, so days that end below the budget may count, too.
    over = F.min(F.when(F.col("_before") + F.col("_day") > F.col("budget"), F.col("date"))).over(month)
    days = days.withColumn("_over", over).filter(
        (F.col("_before") + F.col("_gain") > F.col("budget")) & (F.col("_over").isNull() | (F.col("date") <= F.col("_over"))))
    rows = expenses.select("id", *day, "amount").join(days.select(*day, "month", "budget", "_before", "month_spent"), day)
    running = F.sum("amount").over(Window.partitionBy(*day).orderBy("id").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("spent_after", (F.col("_before") + running).cast(money)).filter(F.col("spent_after") > F.col("budget"))
    first = F.min_by(F.struct("id", "date", "amount", "budget", "spent_after", "month_spent"), F.struct("date", "id"))
    found = rows.groupBy(K, "category", "month").agg(first.alias("f"))
    return found.select(K, "category", "month", F.col("f.id").alias("expense_id"), "f.date", "f.budget",
                        (F.col("f.spent_after") - F.col("f.amount")).cast(money).alias("spent_before"), "f.spent_after", "f.month_spent")


def budget_variance(cells: DataFrame, budgets: DataFrame) -> DataFrame:
    """Spending minus the monthly budget for every month in which the account spent anything.

    `cells` comes from `panel.monthly_cells`. Months without spending in a
    category count with 0; categories without a budget above 0 give no rows.
    """
    b = distinct_budgets(budgets).filter(F.col("amount") > 0).withColumnRenamed("amount", "monthly_budget")
    months = F.collect_set("month").over(Window.partitionBy(K))
    series = (cells.repartition(K).withColumn("_months", months).groupBy(K, "category")
              .agg(F.first("_months").alias("_months"), F.map_from_entries(F.collect_list(F.struct("month", "amount_exact"))).alias("_spent")))
    each = series.join(b, [K, "category"]).withColumn("month", F.explode("_months"))
    spent = F.coalesce(F.try_element_at("_spent", F.col("month")), F.lit(0)).cast("decimal(20,2)")
    return (each.withColumn("spent", spent)
            .select(K, "category", "month", "spent", "monthly_budget",
                    (F.col("spent") - F.col("monthly_budget")).cast("decimal(21,2)").alias("variance")))
