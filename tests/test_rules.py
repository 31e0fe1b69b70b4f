"""Field rules for raw requests (the request texts are made up for the test)."""

from pyspark.sql import functions as F
from spendlens.functions.text import concept_of


def values(spark, rows, fn):
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    ok, v = fn(F.col("s"))
    return [(r["ok"], r["v"]) for r in df.select(ok.alias("ok"), v.alias("v")).collect()]


def test_concepts(spark):
    rows = ["Team dinner", "Milk and snack", "Buttermilk", "FASTag recharge", "Gift wrap", "Rent", "bike  service"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(concept_of(F.col("s"))).collect()]
    assert got == ["meal", "meal", "dairy", "toll", "gift", "rent", "bike  service"]
