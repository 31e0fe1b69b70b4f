"""Ready-made jobs over a folder of corpus tables.

Each job takes a session and the folder that holds `documents.parquet` and the
other tables, runs one operator over the whole table, and returns one row per
document or page. Texts are reported as SHA-256 digests, so results stay
small; the operators themselves return the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (bpe, byte_repeats, decontamination, filter_audit, html_text, lexical_search, near_duplicates,
                           quality_rules, sharding, substring_dedup, text_quality, toxicity)
from spendlens.llm.training import held_out
from spendlens.sources.tables import table_path

SHARDS = 24


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and report token counts and digests."""
    shared = bpe.tokenizer_spec(spark)
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    encoded = documents.select("doc_id", bpe.encoded(F.col("text"), shared).alias("ids"))
    # Without the expression between them, both steps would run in one Python
    # call and the texts would be encoded twice.
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    decoded = encoded.withColumn("decoded", bpe.decoded(ids, shared))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it together with its source's record."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text", "source")
    return quality_rules.judge(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    documents = corpus_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffled_shards(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(corpus_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that contain benchmark questions, changed parameters included."""
    return decontamination.contaminated(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def _scored(documents: DataFrame, unseen, score) -> DataFrame:
    scored = documents.select("doc_id", unseen.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels stays unseen."""
    documents, labels = (corpus_table(spark, folder, name) for name in ("documents", "labels"))
    unseen = held_out(F.col("doc_id"), 4, 2)
    return _scored(documents, unseen, toxicity.toxicity(documents, labels, unseen))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels stays unseen."""
    documents, labels = (corpus_table(spark, folder, name) for name in ("documents", "labels"))
    unseen = held_out(F.col("doc_id"), 5, 0)
    return _scored(documents, unseen, text_quality.quality(documents, labels, unseen))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the passages of 13 words or more that an earlier document holds."""
    kept = substring_dedup.without_repeats(corpus_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 400 bytes that occurs more than once."""
    kept = byte_repeats.without_copies(corpus_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = corpus_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten documents that share most with each benchmark item."""
    index = lexical_search.indexed(corpus_table(spark, folder, "documents"))
    return lexical_search.ranked(index, corpus_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare what five filters remove in every order, for each language."""
    return filter_audit.interaction_audit(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
