"""Ready-made corpus jobs over the text tables of one folder.

Each takes the session and the folder that holds documents.parquet,
benchmark.parquet, labels.parquet, pages.parquet or conversations.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm import chat_format, pii, quality_classifier
from adrank.llm.decontaminate import contamination
from adrank.llm.html_text import extract_text
from adrank.llm.jaccard_join import jaccard_join
from adrank.llm.license_scan import license_notices
from adrank.llm.line_dedup import delete_repeated_runs
from adrank.llm.packing import pack_documents
from adrank.llm.quality_rules import quality_verdicts
from adrank.llm.resampling import importance_sample

#: Documents with this remainder of the id's checksum are kept from training.
HELD_OUT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share 85 % of their four-word shingles with others?"""
    return jaccard_join(_table(spark, folder, "documents"), width=4, percent=85).drop("text_hash")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents quote benchmark items, by windows of 13 words?"""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where do documents hold e-mail addresses, IP addresses, card and phone numbers?"""
    found = pii.find_identifiers(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii.KINDS),
        F.sha2(pii.span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        pii.span_text(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 50 words and more that an earlier place already has."""
    return delete_repeated_runs(_table(spark, folder, "documents"), min_words=50).select(
        "doc_id", "text", F.col("deleted_lines").cast("long").alias("deleted_lines"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document lie in training sequences of 2,048 tokens?"""
    return pack_documents(_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), with_ids=False)


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and harmless."""
    return _table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules?"""
    return quality_verdicts(_table(spark, folder, "documents"), trusted_ids(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "log_ratio")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good is each document, judged by a model that never saw the held-out labels?"""
    good = _table(spark, folder, "labels").where((F.col("quality") == 1) & ~_held_out())
    scored = quality_classifier.score_quality(_table(spark, folder, "documents"), good.select("doc_id"))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and describe what their token ids decode to."""
    path = tokenizer("byte_bpe_50k.json")
    return chat_format.read_back(chat_format.format_turns(conversations, path), path)


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Which 5 % of the documents resemble the benchmark most, drawn at random by weight?"""
    return importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry licence notices, and where?"""
    return license_notices(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("base_starts").cast("long").alias("n_base"),
        F.array_min("base_starts").cast("long").alias("first_word"),
        F.array_max("base_starts").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
