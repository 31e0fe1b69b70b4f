"""Ledger lookups: date filters, history filters and account enrichment.

Every filter is on raw columns (`date`, `category`, ...), never on a derived
month, so it reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parsing import iso_date
from spendlens.operators.panel import K
from spendlens.operators.ranking import number_rows

EXPENSE_COLS = ["id", K, "date", "amount", "description", "category"]
HISTORY_FILTERS = ("category", "description", "date")


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_bounds(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """First day of `as_of`'s month and first day of the next month."""
    d = _date(as_of)
    start = d.replace(day=1)
    nxt = (start.replace(year=start.year + 1, month=1) if start.month == 12
           else start.replace(month=start.month + 1))
    return start, nxt


def expenses_in_range(expenses: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Rows dated from `from_date` to `to_date`, both days included."""
    return expenses.filter(F.col("date").between(F.lit(_date(from_date)), F.lit(_date(to_date))))


def current_month(expenses: DataFrame, as_of: str) -> DataFrame:
    """Rows of `as_of`'s calendar month, days after `as_of` included."""
    start, nxt = month_bounds(as_of)
    return expenses.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(nxt)))


def newest_first(expenses: DataFrame) -> DataFrame:
    """Adds `position` within each account: newest date first, then by id."""
    ranked = number_rows(expenses.select(*EXPENSE_COLS), [K], [(F.col("date"), True)],
                         [F.col("date").desc(), F.col("id").asc()])
    return ranked.select(*EXPENSE_COLS, "position")


def current_month_expenses(expenses: DataFrame, as_of: str) -> DataFrame:
    return newest_first(current_month(expenses, as_of))


def expense_history(expenses: DataFrame, by: str = "all", value: str | None = None) -> DataFrame:
    """Rows whose `by` attribute equals `value` exactly; any other `by` keeps all rows."""
    if by in HISTORY_FILTERS and value is not None:
        target = F.lit(_date(value)) if by == "date" else F.lit(value)
        expenses = expenses.filter(F.col(by) == target)
    return newest_first(expenses)


def distinct_options(expenses: DataFrame, by: str) -> DataFrame:
    if by not in HISTORY_FILTERS:
        raise ValueError(f"unsupported attribute: {by!r}")
    return expenses.select(K, F.col(by).cast("string").alias("value")).distinct()


def registered(df: DataFrame, accounts: DataFrame) -> DataFrame:
    return df.join(accounts.select(K), K, "left_semi")


def orphans(df: DataFrame, accounts: DataFrame) -> DataFrame:
    return df.join(accounts.select(K), K, "left_anti")


def budget_details(budgets: DataFrame, accounts: DataFrame) -> DataFrame:
    return registered(budgets.select(K, "category", "amount"), accounts)


def profile_lookup(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    p = profiles.dropDuplicates([K]).withColumn("_found", F.lit(True))
    joined = accounts.select(K).join(p, K, "left")
    return joined.select(K, F.coalesce("_found", F.lit(False)).alias("found"),
                         "name", "gender", "date_of_birth")


def phone_digits(phone: Column) -> Column:
    return F.char_length(F.regexp_replace(phone.cast("string"), "-", ""))


def verify_claims(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Outcome of each identity-verification request (redeliveries count once)."""
    claims = (attempts.filter(F.col("route") == "verify")
              .select("event_id", "phone", "claimed_dob")
              .dropDuplicates(["event_id"]))
    dob_ok, dob = iso_date(F.col("claimed_dob"))
    valid = F.col("phone").isNotNull() & phone_digits(F.col("phone")).between(10, 15) & dob_ok
    claims = claims.withColumn("_valid", valid).withColumn("_dob", F.when(valid, dob))
    stored = (profiles.select(F.col(K).alias("_acc"), F.col("date_of_birth").alias("_stored"))
              .dropDuplicates(["_acc", "_stored"]).withColumn("_hit", F.lit(True)))
    joined = claims.join(stored, (claims.phone == stored._acc) & (claims._dob == stored._stored), "left")
    outcome = (F.when(~F.col("_valid"), "invalid")
               .when(F.col("_hit"), "matched").otherwise("no_match"))
    return joined.select("event_id", "phone", "claimed_dob", outcome.alias("outcome"))
