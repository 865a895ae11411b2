"""Prepare a text corpus for training, stage by stage.

Each stage takes (spark, docs, folder), works on all documents that the one before it kept, and
returns the next table of documents; the last returns packed sequences.  The stages' results are
written to shared storage, so a stage never repeats the work of those before it.

A document is known by its id and text, so rows that share an id have separate fates, and equal rows
share theirs.  Rows without an id are judged like others.  Null and empty texts fail the quality rules.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm import jobs
from adrank.llm.common import join_by_key, materialize, text_hash
from adrank.llm.decontaminate import contamination
from adrank.llm.jaccard_join import jaccard_join
from adrank.llm.line_dedup import delete_repeated_runs
from adrank.llm.packing import pack_documents
from adrank.llm.quality_rules import quality_verdicts


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents with a (doc_id, text_hash) in ``rejected``."""
    keyed = docs.withColumn("_text_hash", text_hash(F.col("text")))
    marked = rejected.select("doc_id", F.col("text_hash").alias("_text_hash"), F.lit(True).alias("_rejected")).distinct()
    return join_by_key(keyed, marked, ["doc_id", "_text_hash"]).where("_rejected is null").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    verdicts = quality_verdicts(docs, jobs.trusted_ids(spark, folder))
    return _without(docs, verdicts.where("not kept"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of passages, and documents of which nothing is left."""
    shortened = delete_repeated_runs(docs)
    emptied = (F.col("deleted_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return shortened.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    groups = jaccard_join(docs)
    return _without(docs, groups.where("not doc_id <=> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    found = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from adrank.session import build_session

    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
