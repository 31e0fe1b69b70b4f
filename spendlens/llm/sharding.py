"""A reproducible shuffle of rows into shards of equal row counts.

Rows get gapless global numbers from their content alone, a keyed permutation
maps each number to a place, and the place names shard and slot: place p of
`shards` shards lies in shard p mod `shards`, slot p div `shards`. Nothing is
sorted globally, and the shard and slot of any row number can be computed
without the data.

The permutation is a Feistel network on the rectangle a x b with a * b >= n:
each round moves one coordinate by a hash of the other, which can be undone
whatever the hash is. Places beyond n are walked on until they fall inside
(cycle walking). Fewer than a places lie outside, so the longest walk is
found beforehand by following just those.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

ROUNDS = 6
NUMBER_BUCKETS = 4096


def numbered(rows: DataFrame, buckets: int = NUMBER_BUCKETS) -> tuple[DataFrame, int]:
    """`rows` with a gapless `row_number` from 0, and how many there are.

    Numbers depend on the rows' content only. Equal rows are counted together
    before they are dealt out, so any number of copies stays one entry per
    task; they take consecutive numbers.
    """
    columns = [f"`{c}`" for c in rows.columns]
    entry = rows.groupBy(*columns).agg(F.count("*").alias("copies_"))
    entry = entry.withColumn("hash_", F.xxhash64(*columns))
    entry = entry.withColumn("bucket_", F.pmod(F.col("hash_"), F.lit(buckets)))
    # One number for each bucket reaches the driver.
    counts = {r["bucket_"]: r["n"] for r in entry.groupBy("bucket_").agg(F.sum("copies_").alias("n")).collect()}
    first, total = [], 0
    for bucket in range(buckets):
        first.append(total)
        total += counts.get(bucket, 0)
    offsets = F.broadcast(rows.sparkSession.createDataFrame(list(enumerate(first)), "bucket_ long, first_ long"))
    before = Window.partitionBy("bucket_").orderBy("hash_", *columns).rowsBetween(Window.unboundedPreceding, -1)
    entry = entry.withColumn("before_", F.coalesce(F.sum("copies_").over(before), F.lit(0))).join(offsets, "bucket_")
    start = F.col("first_") + F.col("before_")
    numbers = F.explode(F.sequence(start, start + F.col("copies_") - 1)).alias("row_number")
    return entry.select(*columns, numbers), total


def network(place: Column, a: int, b: int, seed: int) -> Column:
    """One pass of the Feistel network over place = left * b + right."""
    # Exact in double precision for fewer than 2**53 rows.
    left = ((place - place % b) / b).cast("long")
    start = F.struct(left.alias("left"), (place % b).alias("right"))

    def turn(state: Column, n: Column) -> Column:
        even = n % 2 == 0
        left = F.pmod(state["left"] + F.pmod(F.xxhash64(state["right"], n, F.lit(seed)), F.lit(a)), F.lit(a))
        right = F.pmod(state["right"] + F.pmod(F.xxhash64(state["left"], n, F.lit(seed)), F.lit(b)), F.lit(b))
        return F.struct(F.when(even, left).otherwise(state["left"]).alias("left"),
                        F.when(even, state["right"]).otherwise(right).alias("right"))

    turns = F.array(*map(F.lit, range(ROUNDS)))
    return F.aggregate(turns, start, turn, lambda state: state["left"] * b + state["right"])


def permuted(rows: DataFrame, total: int, seed: int, number: str = "row_number") -> DataFrame:
    """Add `place`: a permutation of the numbers 0 to total - 1, chosen by `seed`."""
    a = max(1, math.isqrt(max(total - 1, 0)) + 1)
    b = max(1, -(-total // a))
    # A row that leaves the range goes on from one of the places outside it, so
    # the longest walk among those bounds every walk.
    steps, outside = 0, rows.sparkSession.range(total, a * b if total else 0).toDF("at")
    while not outside.isEmpty():
        steps += 1
        outside = outside.select(network(F.col("at"), a, b, seed).alias("at")).filter(F.col("at") >= total)
    place = network(F.col(number), a, b, seed)
    if steps:
        place = F.aggregate(F.array_repeat(F.lit(0), steps), place,
                            lambda at, _: F.when(at < total, at).otherwise(network(at, a, b, seed)))
    return rows.withColumn("place", place)


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row with its `shard` and `slot`.

    Row counts of shards differ by one at most, and slots are gapless from 0.
    The same rows, shard count and seed give the same layout however the input
    is split. Nulls are ordinary values; copies of a row get places of their
    own. Existing columns named `shard` or `slot` are replaced; columns of map
    type are not supported, since copies are found by comparing whole rows.
    """
    rows = rows.drop("shard", "slot")
    entries, total = numbered(rows)
    placed = permuted(entries, total, seed)
    shard = F.pmod(F.col("place"), F.lit(shards))
    return placed.select(*(f"`{c}`" for c in rows.columns), shard.cast("int").alias("shard"),
                         ((F.col("place") - shard) / shards).cast("long").alias("slot"))
