"""Removal of word passages that an earlier document already holds.

Documents are joined on winnowed anchors. The text around a shared anchor is
compared by hashes of whole blocks, and of single windows where blocks differ.
Every repeat of at least thirteen words is cut out everywhere but in the
document with the smallest id. `spendlens.llm.repeats` does the search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.repeats import covered, repeated_windows
from spendlens.llm.shingles import word_hashes

LEAST_WORDS = 13
SEED_WORDS = 6


def _units(text: str) -> np.ndarray:
    return word_hashes(text.encode().split())


def without_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """One row per document: `id`, n_words, n_removed and kept_text.

    `kept_text` has the remaining words joined by one space. Null and empty
    texts have no words. Rows that share an id count as one document; rows
    without an id are left whole and never make others shorter. Other columns
    are ignored.
    """
    rows = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    found = repeated_windows(rows.filter("id is not null"), _units, least, SEED_WORDS, earlier=True)

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for whole, parts in zip(texts, ranges):
            words = whole.encode().split()
            gone = covered(len(words), parts, least)
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
            out.append((len(words), int(gone.sum()), kept.decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    joined = rows.join(found, "id", "left")
    return joined.select(F.col("id").alias(id), cut("text", "ranges").alias("of")).select(id, "of.*")
