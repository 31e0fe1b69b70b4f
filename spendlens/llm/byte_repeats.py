"""Removal of every byte string of 400 bytes that occurs more than once.

All copies go, the first one included, whether they lie in one document or in
several. `spendlens.llm.repeats` finds them without sorting suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.repeats import covered, repeated_windows

LEAST_BYTES = 400
SEED_BYTES = 256
_CODES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def _units(text: str) -> np.ndarray:
    return _CODES[np.frombuffer(text.encode(), np.uint8)]


def without_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", least: int = LEAST_BYTES,
                   keep: Sequence[str] = (), seed: int = SEED_BYTES, earlier: bool = False, spared: bytes = b"") -> DataFrame:
    """One row per document: `id`, n_bytes, n_removed, n_spans and kept (binary).

    With `keep`, those columns of `documents` come first instead of the id.
    With `earlier`, the copy in the document with the smallest id stays, and so
    do repeats within one document. Bytes in `spared` are never removed.

    `kept` joins the remaining bytes; a cut may fall inside a character. Null
    and empty texts have no bytes. Repeated rows are copies of each other. Rows
    without an id are left whole and not compared. Other columns are ignored.
    """
    rows = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    found = repeated_windows(rows.filter("id is not null"), _units, least, min(seed, least), earlier=earlier)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for whole, parts in zip(texts, ranges):
            content = np.frombuffer(whole.encode(), np.uint8)
            gone = covered(len(content), parts, least) & ~np.isin(content, np.frombuffer(spared, np.uint8))
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            out.append((len(content), int(gone.sum()), spans, content[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    keep = list(keep) or [id]
    texts = documents.select(*keep, F.col(id).cast("long").alias("id_"), F.coalesce(text, F.lit("")).alias("text_"))
    joined = texts.join(found.withColumnRenamed("id", "id_"), "id_", "left")
    return joined.select(*keep, cut("text_", "ranges").alias("of_")).select(*keep, "of_.*")
