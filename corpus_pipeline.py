"""Clean a document table for training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and
the folder that holds the other tables. Its result is written as Parquet and
read again as the next stage's input, so a lost executor never costs more than
the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import bpe, byte_repeats, decontamination, near_duplicates, quality_rules
from spendlens.llm.frames import stored
from spendlens.llm.jobs import corpus_table


# Repeated passages of at least this many bytes are cut, and the seeds they are found by.
PASSAGE_BYTES, PASSAGE_SEED = 200, 64


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns `used`, and all others in one, so that no name clashes with those an operator adds."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others).alias("others_")) if others else docs


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[c if c in docs.columns and c in ("doc_id", "text", "source") else F.col(f"others_.`{c}`") for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; texts without words are among them."""
    return _unpacked(quality_rules.judge(_packed(docs, "doc_id", "text", "source")).filter("kept"), docs.columns)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in `dropped`; a document without an id stays."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without(docs, stored(near_duplicates.near_duplicates(docs).filter("not kept")))


def cut_repeated_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that a document with a smaller id holds already.

    The first copy stays, and so do line breaks. A character that a cut splits
    goes as well. A text that was one long copy stays as a document without
    words, null texts stay null, and `n_chars` follows the text.
    """
    cut = byte_repeats.without_copies(_packed(docs, "doc_id", "text"), keep=["doc_id", "text", "others_"], least=PASSAGE_BYTES,
                                      seed=PASSAGE_SEED, earlier=True, spared=b"\n")
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    changed = F.col("n_removed") > 0
    columns = {"doc_id": F.col("doc_id"), "text": F.when(changed, text).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.length(text)).otherwise(F.col("others_.n_chars"))
    return cut.select(*[columns.get(c, F.col(f"others_.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark questions."""
    return without(docs, stored(decontamination.contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    shared = bpe.tokenizer_spec(spark)
    ids = docs.drop("text").columns
    return docs.select(*ids, bpe.encoded(F.col("text"), shared).alias("token_ids"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated bytes", cut_repeated_bytes),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
