"""Rules that tell usable prose from junk, with a language-model score.

A document is scored by how much likelier its words are in trusted texts than in the whole corpus: log
ratios of two multinomials over hashed n-grams.  The n-grams of a text that trusted texts avoid, such as insults
or stray marks, also tell: their evidence adds up, so that none of them has to be frequent.  Both scores are
normalised by the length of the text, since long texts hold more n-grams that trusted ones lack by chance.
Every document gets a verdict by fixed thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.common import bind, broadcast_if_small, materialize, record, split_words, text_hash

WINDOW = 5
#: N-grams are counted in so many buckets, however large the corpus is.
BUCKETS = 1 << 18
#: Evidence is compared with what a text of this many n-grams may hold by chance; shorter ones count as such.
SHORT = 100


def quality_verdicts(docs: DataFrame, trusted_ids: DataFrame, min_words: int = 10,
                     max_repeat_percent: int = 20, width: int = 1, min_docs: int = 5, min_ratio: float = -0.3, avoided: float = -1.75,
                     min_avoided_ratio: float = -3.0) -> DataFrame:
    """Judge every document.

    ``trusted_ids`` (doc_id) names documents of known good quality.  For each bucket of n-grams of ``width``
    words, the documents that hold one are counted, over the trusted ones and over all of ``docs``; buckets in
    fewer than ``min_docs`` documents are left out and have a ratio of 0.
    Returns a row per row of ``docs``: doc_id, text_hash, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words, or too many in repeated five-word windows),
    log_ratio (the mean over the text's n-grams; 0 without any), avoided_ratio (the sum over its
    different buckets with a ratio below ``avoided``, divided by the length in hundreds of n-grams to the power of
    0.6 where it is longer than that) and kept.  A bucket falls below -1.75 when about five trusted documents should hold
    it and none does; two of them reject a text of 100 words, five one of 400 words.  A null text counts as empty, very
    long texts are read whole, repeated rows each get a verdict, and an empty table gives none.
    Other columns are ignored.  Without trusted texts nothing is rejected for its log ratios.
    """
    buckets = _buckets(split_words(F.col("text")), width)
    weights = broadcast_if_small(_weights(docs, trusted_ids, buckets, min_docs))  # at most BUCKETS rows
    # Equal buckets stand side by side, so that each counts once for what trusted texts avoid.
    marked = bind(F.sort_array(buckets), lambda b: F.transform(b, lambda bucket, k: record(
        bucket=bucket, first=~F.get(b, k - 1).eqNullSafe(bucket))))
    document = ["row", "doc_id", "text_hash", "m"]
    length = F.greatest(F.count("bucket"), F.lit(1))
    shunned = F.sum(F.when(F.col("first") & (F.col("weight") < avoided), F.col("weight")))
    judged = (docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text_hash(F.col("text")).alias("text_hash"),
        _measures(F.col("text")).alias("m"), marked.alias("marked"))
        .select(*document, F.explode_outer("marked").alias("b")).select(*document, "b.*").join(weights, "bucket", "left").groupBy(*document)
        .agg((F.coalesce(F.sum("weight"), F.lit(0.0)) / length).alias("log_ratio"),
             (F.coalesce(shunned, F.lit(0.0)) / F.pow(F.greatest(length / SHORT, F.lit(1.0)), F.lit(0.6)))
             .alias("avoided_ratio"))
        .select("doc_id", "text_hash", "m.*", "log_ratio", "avoided_ratio"))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_ratio)
                        & (F.col("avoided_ratio") >= min_avoided_ratio)))


def _buckets(words: Column, width: int) -> Column:
    """The bucket of every n-gram."""
    bucket = lambda *gram: F.pmod(F.xxhash64(*gram), F.lit(BUCKETS)).cast("int")
    if width == 1:
        return F.transform(words, lambda word: bucket(word))
    return bind(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - width + 1, F.lit(0))),
        lambda word, k: bucket(word, *[F.get(w, k + j) for j in range(1, width)])))


def _weights(docs: DataFrame, trusted_ids: DataFrame, buckets: Column, min_docs: int) -> DataFrame:
    """The log ratio of every bucket that is not left out: bucket, weight.  No rows without trusted texts."""
    trusted = broadcast_if_small(trusted_ids.select("doc_id", F.lit(1).alias("trusted")).distinct())
    counts = materialize(
        docs.select("doc_id", "text").join(trusted, "doc_id", "left")
        .select("trusted", F.explode(F.array_distinct(buckets)).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
        .where(F.col("raw") >= min_docs), "buckets")
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"), F.count("*").alias("used")).first()
    share = lambda name: (F.col(name) + 1) / ((total[name] or 0) + total["used"])
    return counts.where(F.lit(bool(total["target"]))).select(
        "bucket", F.log(share("target") / share("raw")).alias("weight"))


def _measures(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(split_words(text), lambda w: record(
        n_words=F.size(w).cast("long"),
        word_chars=F.length(F.array_join(w, "")).cast("long"),
        n_symbols=F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        n_dup_lines=bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        n_repeat_words=_repeated_words(w).cast("long")))


def _repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that the text holds twice or more."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))),
        lambda word, k: F.xxhash64(word, *[F.get(words, k + j) for j in range(1, WINDOW)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, k: record(h=h, k=k)))
        repeated = bind(placed, lambda p: F.filter(p, lambda x, k: (
            F.get(p, k - 1).h.eqNullSafe(x.h) | F.get(p, k + 1).h.eqNullSafe(x.h))))
        start = record(total=F.lit(0), reach=F.lit(0))
        return F.aggregate(F.sort_array(F.transform(repeated, lambda x: x.k)), start, lambda a, k: record(
            total=a.total + k + WINDOW - F.greatest(k, a.reach), reach=k + WINDOW),
            lambda a: a.total)

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
