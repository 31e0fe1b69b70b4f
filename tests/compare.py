"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("accounts", "expenses", "expense_entries", "expense_changes", "budgets", "budget_entries",
          "profiles", "profile_entries", "signups", "attempts", "description_vectors")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date()
        return v
    return v


def rows_of(records, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in records]


def close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql, key=None, rel=1e-9, abs_=1e-9):
    """Return a list of problems (empty when the results agree)."""
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    exp_df = con.execute(sql).fetchdf()
    problems = []
    if list(exp_df.columns) != cols:
        problems.append(f"columns differ: {cols} vs {list(exp_df.columns)}")
        return problems
    exp = rows_of(exp_df.to_dict("records"), cols)
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    key = key or cols
    idx = [cols.index(k) for k in key]

    def sk(r):
        return tuple((x is None, x if x is not None else 0) for x in (r[i] for i in idx))

    got.sort(key=sk)
    exp.sort(key=sk)
    bad = 0
    for g, e in zip(got, exp):
        if not all(close(x, y, rel, abs_) for x, y in zip(g, e)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {g} vs {e}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
