"""Quality rules for documents, with the record of each document's host.

Every whole text is measured once. Each rule then looks at one ratio. How much
a rule's verdict on a single document is worth depends on the host that served
it: failures are counted per host and rule, the failure rates are shrunk
towards the rate of all hosts with a beta prior estimated from the hosts
themselves (so that a host with three documents is not judged on three
documents), and the host's verdict is joined back to its documents:

* a *trusted* host rarely fails the rule; a document there must exceed twice the
  limit to be dropped, since a lone failure is most likely a false alarm;
* on an *ordinary* host the limit holds as it stands;
* on a *condemned* host most documents fail, so half the limit is enough.

A document that passes every rule comfortably is kept wherever it was found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.frames import bound_batches, stored

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
REPEAT_WINDOW = 3
MAX_REPEATED_PERCENT = 50
TRUSTED_RATE, CONDEMNED_RATE = 0.02, 0.5
# Hosts whose verdicts are sent to every task; more hosts are joined by a shuffle.
BROADCAST_HOSTS = 200_000

# Rule: (measured ratio as SQL, limit).
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.25),
    "duplicate_lines": ("try_divide(n_dup_lines, n_lines)", 0.4),
    "word_length": ("abs(try_divide(word_chars, n_words) - 6) / 6", 1.0),
}

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words inside windows of `size` words that the text holds twice or more."""
    starts = len(words) - size + 1
    if starts < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    window = codes[:starts]
    for n in range(1, size):
        # Renumbering keeps the codes small enough to combine without overflow.
        window = np.unique(window, return_inverse=True)[1] if n > 1 else window
        window = window * len(ids) + codes[n:n + starts]
    _, which, counts = np.unique(window, return_inverse=True, return_counts=True)
    starts_at = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(words), bool)
    for n in range(size):
        covered[starts_at + n] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """Values of `MEASURES` for one whole text; a null text measures as an empty one."""
    coded = (text or "").encode()
    words = coded.split()
    # Bytes that continue a character do not count as characters.
    joined = b"".join(words)
    chars = int(np.count_nonzero(np.frombuffer(joined, np.uint8) & 0xC0 != 0x80))
    lines = [line for line in coded.split(b"\n") if line.strip()]
    symbols = len(coded) - len(coded.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated_words(words)


def measured(text: Column) -> Column:
    """A struct with the measures of each text."""
    bound_batches(SparkSession.active())

    @F.pandas_udf(MEASURES)
    def run(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return run(text)


def base_failed() -> Column:
    """Too short, or mostly made of repeated word windows."""
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeated


def ratio(rule: str) -> Column:
    return F.coalesce(F.expr(RULES[rule][0]), F.lit(0.0))


def beta_prior(hosts: DataFrame, failures: str, total: str) -> tuple[float, float]:
    """Parameters of the beta distribution that the hosts' failure rates suggest.

    The spread between hosts beyond what chance gives sets the prior's weight
    (moments of the beta-binomial). One row of sums reaches the driver.
    """
    n, f = F.col(total).cast("double"), F.col(failures).cast("double")
    row = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(f).alias("f"), F.sum(n * n).alias("nn"),
                    F.sum(f * f / n).alias("ff")).first()
    if not row["n"]:
        return 1.0, 1.0
    rate = min(max(row["f"] / row["n"], 1e-6), 1 - 1e-6)
    if row["hosts"] < 2 or row["n"] <= row["hosts"]:
        return rate, 1 - rate
    between = max(row["ff"] - row["n"] * rate * rate, 0.0) / (row["hosts"] - 1)
    within = max(row["f"] - row["ff"], 0.0) / (row["n"] - row["hosts"])
    size = (row["n"] - row["nn"] / row["n"]) / (row["hosts"] - 1)
    spread = between + (size - 1) * within
    alike = min(max((between - within) / spread if spread > 0 else 0.0, 1e-4), 0.99)
    weight = 1 / alike - 1
    return rate * weight, (1 - rate) * weight


def host_verdicts(documents: DataFrame, host: str) -> DataFrame:
    """One row per host: its shrunk failure rate for every rule."""
    failed = {rule: F.sum((ratio(rule) > limit).cast("long")).alias(rule) for rule, (_, limit) in RULES.items()}
    hosts = stored(documents.filter("n_words > 0").groupBy(host).agg(F.count("*").alias("n_documents"), *failed.values()))
    rates = []
    for rule in RULES:
        a, b = beta_prior(hosts, rule, "n_documents")
        rates.append(((F.col(rule) + a) / (F.col("n_documents") + a + b)).alias(f"{rule}_rate"))
    return hosts.select(host, "n_documents", *rates)


def judge(documents: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Add the measures, `base_failed` and `kept` to every row of `documents`.

    Rows without a host form one host of their own. A null, empty or blank text
    has no words and fails the base rules. Repeated rows are judged alike.
    Columns named like an added one are replaced.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]
    rows = documents.withColumn("measures", measured(F.col(text)))
    rows = rows.withColumns({name: F.col(f"measures.{name}") for name in names}).drop("measures")
    rows = rows.withColumn("base_failed", base_failed())
    verdicts = host_verdicts(rows, host).drop("n_documents").withColumnRenamed(host, "judged_host")
    if verdicts.count() <= BROADCAST_HOSTS:
        verdicts = F.broadcast(verdicts)
    rows = rows.join(verdicts, F.col(host).eqNullSafe(F.col("judged_host")), "left")
    dropped = F.lit(False)
    for rule, (_, limit) in RULES.items():
        rate = F.coalesce(F.col(f"{rule}_rate"), F.lit(TRUSTED_RATE))
        factor = F.when(rate < TRUSTED_RATE, 2.0).when(rate >= CONDEMNED_RATE, 0.5).otherwise(1.0)
        dropped = dropped | (ratio(rule) > limit * factor)
    rows = rows.withColumn("kept", ~F.col("base_failed") & ~dropped)
    return rows.drop("judged_host", *(f"{rule}_rate" for rule in RULES))
