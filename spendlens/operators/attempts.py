"""Audit of authentication attempts against per-route request limits.

A limiter counts a client's requests in windows that open at the client's
first request and last a fixed length; a request at or after the window's
end opens the next window at its own time. Requests beyond the limit are
flagged and still count. Window starts depend on earlier starts, so this is
an ordered scan per (client, limiter) rather than a clock-aligned window.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Request limits per limiter: (routes counted together, limit, window length).
DEFAULT_RULES: Mapping[str, tuple[tuple[str, ...], int, int]] = {
    "login": (("login",), 5, 15 * 60),
    "register": (("register",), 3, 60 * 60),
    "password_reset": (("verify", "resetPassword"), 3, 60 * 60),
}

# Length of the time chunks that split a busy key (at least every window's length).
CHUNK_SECONDS = 86400

AUDIT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("limiter", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("flagged", T.BooleanType()),
])


def limiter_of(route: Column, rules: Mapping = DEFAULT_RULES) -> Column:
    out = F.lit(None).cast("string")
    for name, (routes, _, _) in reversed(list(rules.items())):
        out = F.when(route.isin(*routes), F.lit(name)).otherwise(out)
    return out


class _WindowScanner:
    """Ordered scan over rows sorted by (client_ip, limiter, ts, event_id).

    Rows arrive in Arrow batches; the open window of the last key carries over
    from one batch to the next, so a client with any number of requests is
    processed in constant memory. Jumps from one window start to the next use
    a binary search, so the work per batch is per window, not per event.
    """

    def __init__(self, rules: Mapping):
        self.limits = {name: (limit, length * 1_000_000) for name, (_, limit, length) in rules.items()}
        self.key = None
        self.start = 0
        self.count = 0

    def batch(self, pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        ip = pdf["client_ip"].to_numpy()
        lim = pdf["limiter"].to_numpy()
        ts = pdf["ts"].to_numpy(dtype="datetime64[us]").astype(np.int64)
        change = np.ones(n, dtype=bool)
        change[1:] = (ip[1:] != ip[:-1]) | (lim[1:] != lim[:-1])
        seg_lo = np.flatnonzero(change)
        seg_hi = np.append(seg_lo[1:], n)
        starts = np.empty(n, dtype=np.int64)
        positions = np.empty(n, dtype=np.int64)
        for a, b in zip(seg_lo, seg_hi):
            key = (ip[a], lim[a])
            _, length = self.limits[lim[a]]
            i = a
            if key == self.key:
                j = a + int(np.searchsorted(ts[a:b], self.start + length, side="left"))
                starts[a:j] = self.start
                positions[a:j] = self.count + np.arange(1, j - a + 1)
                self.count += j - a
                i = j
            else:
                self.key, self.count = key, 0
            while i < b:
                j = i + int(np.searchsorted(ts[i:b], ts[i] + length, side="left"))
                starts[i:j] = ts[i]
                positions[i:j] = np.arange(1, j - i + 1)
                self.start, self.count = ts[i], j - i
                i = j
        limit_of = np.array([self.limits[x][0] for x in lim], dtype=np.int64) if n else np.zeros(0, np.int64)
        out = pdf[["event_id", "client_ip", "limiter", "ts"]].copy()
        out["window_start"] = starts.astype("datetime64[us]")
        out["position"] = positions.astype("int32")
        out["flagged"] = positions > limit_of
        return out


def _scan(rules: Mapping):
    def run(batches):
        scanner = _WindowScanner(rules)
        for pdf in batches:
            if len(pdf):
                yield scanner.batch(pdf)

    return run


KEY = ["client_ip", "limiter"]


def limited_events(attempts: DataFrame, rules: Mapping = DEFAULT_RULES) -> DataFrame:
    """Distinct events (redeliveries dropped) that fall under a limiter."""
    return (attempts.select("event_id", "ts", "client_ip", "route")
            .dropDuplicates(["event_id"])
            .withColumn("limiter", limiter_of(F.col("route"), rules))
            .filter(F.col("limiter").isNotNull())
            .select("event_id", "client_ip", "limiter", "ts"))


def scan_audit(events: DataFrame, rules: Mapping = DEFAULT_RULES) -> DataFrame:
    """Windows by one sorted, streaming pass per partition of (client, limiter) keys."""
    ordered = events.repartition(*KEY).sortWithinPartitions(*KEY, "ts", "event_id")
    return ordered.mapInPandas(_scan(rules), AUDIT_SCHEMA)


def audit_events(attempts: DataFrame, rules: Mapping = DEFAULT_RULES, hot_key_events: int = 1_000_000,
                 chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """One row per distinct event under a limiter, with its window and flag.

    Keys with at most `hot_key_events` events are scanned in one sorted pass
    per partition. Busier keys (a flooding client) are cut into time chunks
    that run in parallel (`split_audit`). The hot-key list comes from a
    partially aggregated count; it holds at most total events / threshold keys,
    which bounds what is broadcast.
    """
    events = limited_events(attempts, rules)
    counts = events.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_events"))
    hot = counts.filter(F.col("_events") > hot_key_events).select(*KEY)
    if hot.limit(1).count() == 0:
        return scan_audit(events, rules)
    hot_b = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    tagged = events.join(hot_b, KEY, "left")
    cold = tagged.filter(F.col("_hot").isNull()).drop("_hot")
    busy = tagged.filter(F.col("_hot")).drop("_hot")
    return scan_audit(cold, rules).unionByName(split_audit(busy, rules, chunk_seconds))


def password_resets(attempts: DataFrame, accounts: DataFrame, profiles: DataFrame, rules: Mapping = DEFAULT_RULES) -> DataFrame:
    """Every password reset that went through, and who had verified the account's birth date before.

    `status` is 'verified' when the same client did, 'other_client' when only
    others did, else 'unverified'; `verified_at` is the latest such time.
    Requests beyond the limits had no effect. Since limits hold for every
    client, what remains of a phone's requests is a short list.
    """
    from spendlens.operators.ledger import phone_digits, verify_claims

    effective = audit_events(attempts, rules).filter(~F.col("flagged")).select("event_id")
    events = (attempts.filter(F.col("route").isin("verify", "resetPassword") & F.col("phone").isNotNull())
              .select("event_id", "phone", "client_ip", "ts", "route").dropDuplicates(["event_id"]).join(effective, "event_id", "left_semi"))
    matched = verify_claims(attempts, profiles).filter(F.col("outcome") == "matched").select("event_id")
    checks = events.filter(F.col("route") == "verify").join(matched, "event_id", "left_semi")
    resets = (events.filter((F.col("route") == "resetPassword") & phone_digits(F.col("phone")).between(10, 15))
              .join(accounts.select(F.col("account_id").alias("phone")), "phone", "left_semi").select(*checks.columns))
    order = [F.col("ts"), F.col("event_id")]
    seen = F.when(F.col("route") == "verify", F.col("ts"))
    both = (checks.unionByName(resets)
            .withColumn("_own", F.max(seen).over(Window.partitionBy("phone", "client_ip").orderBy(*order)))
            .withColumn("_any", F.max(seen).over(Window.partitionBy("phone").orderBy(*order))))
    status = F.when(F.col("_own").isNotNull(), "verified").when(F.col("_any").isNotNull(), "other_client").otherwise("unverified")
    return both.filter(F.col("route") == "resetPassword").select(
        "event_id", "phone", "client_ip", "ts", status.alias("status"), F.coalesce("_own", "_any").alias("verified_at"))


# --- exact audit with hot clients split by time ----------------------------------
#
# A window opened at s covers [s, s + L). Cut each (client, limiter) timeline
# into chunks of C >= L. Whatever happened before a chunk, its effect on the
# chunk is only which event first opens a new window there: the first event at
# or after s + L, where s is the window open at the chunk's start. That event is
# one of the chunk's "heads" (events in its first L, plus the first one after).
# From a given head the rest of the chunk is fixed. So:
#   1. per chunk, in parallel: for every head, the window open at the chunk's end;
#   2. per client: walk the chunks in order, picking the head from the carried
#      window (a table about L/C the size of the events);
#   3. per chunk, in parallel: number the events from the chosen head.


_HEADS_SCHEMA = T.StructType([
    T.StructField("client_ip", T.StringType()), T.StructField("limiter", T.StringType()),
    T.StructField("chunk", T.LongType()), T.StructField("events", T.LongType()),
    T.StructField("head", T.LongType()), T.StructField("head_ts", T.LongType()),
    T.StructField("exit_start", T.LongType()), T.StructField("exit_count", T.LongType()),
])
_ENTRY_SCHEMA = T.StructType([
    T.StructField("client_ip", T.StringType()), T.StructField("limiter", T.StringType()),
    T.StructField("chunk", T.LongType()), T.StructField("entry_start", T.LongType()),
    T.StructField("entry_count", T.LongType()), T.StructField("head", T.LongType()),
])


def _chains(ts: np.ndarray, heads: np.ndarray, length: int):
    """For each head index, the start and size of the last window when windows
    are opened from that head to the end of `ts` (sorted)."""
    m = len(ts)
    cur = heads.copy()
    last_start = np.where(cur < m, ts[np.minimum(cur, m - 1)], -1)
    last_count = np.zeros(len(heads), dtype=np.int64)
    live = cur < m
    while live.any():
        nxt = np.searchsorted(ts, ts[cur[live]] + length, side="left")
        last_start[live] = ts[cur[live]]
        last_count[live] = nxt - cur[live]
        cur[live] = nxt
        live = cur < m
    return last_start, last_count


def _chunk_heads(rules, chunk_seconds):
    limits = {name: length * 1_000_000 for name, (_, _, length) in rules.items()}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        length = limits[pdf["limiter"].iat[0]]
        ts = pdf["ts"].to_numpy(dtype="datetime64[us]").astype(np.int64)
        start = int(pdf["chunk"].iat[0]) * chunk_seconds * 1_000_000
        inside = int(np.searchsorted(ts, start + length, side="left"))
        heads = np.arange(min(inside + 1, len(ts)))
        exit_start, exit_count = _chains(ts, heads, length)
        return pd.DataFrame({"client_ip": pdf["client_ip"].iat[0], "limiter": pdf["limiter"].iat[0],
                             "chunk": pdf["chunk"].iat[0], "events": len(ts), "head": heads,
                             "head_ts": ts[heads], "exit_start": exit_start, "exit_count": exit_count})

    return run


def _resolve(rules):
    limits = {name: length * 1_000_000 for name, (_, _, length) in rules.items()}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        length = limits[pdf["limiter"].iat[0]]
        rows = []
        start, count = None, 0
        for chunk, part in pdf.groupby("chunk", sort=True):
            head_ts = part["head_ts"].to_numpy()
            threshold = -np.inf if start is None else start + length
            pick = int(np.searchsorted(head_ts, threshold, side="left"))
            entry = (start if start is not None else -1, count)
            if pick >= len(part):
                head = int(part["events"].iat[0])  # every event joins the carried window
                count += head
            else:
                row = part.iloc[pick]
                head = int(row["head"])
                start, count = int(row["exit_start"]), int(row["exit_count"])
            rows.append((pdf["client_ip"].iat[0], pdf["limiter"].iat[0], chunk, entry[0], entry[1], head))
        return pd.DataFrame(rows, columns=[f.name for f in _ENTRY_SCHEMA.fields])

    return run


def _number_chunk(rules):
    limits = {name: (limit, length * 1_000_000) for name, (_, limit, length) in rules.items()}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        limit, length = limits[pdf["limiter"].iat[0]]
        ts = pdf["ts"].to_numpy(dtype="datetime64[us]").astype(np.int64)
        n = len(ts)
        head = int(pdf["head"].iat[0])
        starts = np.empty(n, dtype=np.int64)
        positions = np.empty(n, dtype=np.int64)
        starts[:head] = pdf["entry_start"].iat[0]
        positions[:head] = pdf["entry_count"].iat[0] + np.arange(1, head + 1)
        i = head
        while i < n:
            j = int(np.searchsorted(ts, ts[i] + length, side="left"))
            starts[i:j] = ts[i]
            positions[i:j] = np.arange(1, j - i + 1)
            i = j
        out = pdf[["event_id", "client_ip", "limiter", "ts"]].copy()
        out["window_start"] = starts.astype("datetime64[us]")
        out["position"] = positions.astype("int32")
        out["flagged"] = positions > limit
        return out

    return run


def audit_events_split(attempts: DataFrame, rules: Mapping = DEFAULT_RULES,
                       chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The audit with every key cut into time chunks (see `split_audit`)."""
    return split_audit(limited_events(attempts, rules), rules, chunk_seconds)


def split_audit(events: DataFrame, rules: Mapping = DEFAULT_RULES, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Same result as the scan, with each key's timeline cut into time chunks
    processed in parallel; only a small per-chunk summary is walked in order
    per key."""
    from spendlens.operators.grouped import map_groups

    if any(length > chunk_seconds for _, _, length in rules.values()):
        raise ValueError("chunks must be at least as long as every window")
    events = events.withColumn(
        "chunk", F.floor(F.unix_micros("ts") / F.lit(chunk_seconds * 1_000_000)).cast("long"))
    chunk_key = [*KEY, "chunk"]
    heads = map_groups(events, chunk_key, _chunk_heads(rules, chunk_seconds), _HEADS_SCHEMA,
                       order=["ts", "event_id"])
    entries = map_groups(heads, KEY, _resolve(rules), _ENTRY_SCHEMA, order=["chunk", "head"])
    joined = events.join(entries, chunk_key)
    return map_groups(joined, chunk_key, _number_chunk(rules), AUDIT_SCHEMA, order=["ts", "event_id"])
