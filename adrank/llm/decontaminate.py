"""Find benchmark passages in a training corpus with a positional inverted index.

Only the postings that the search reads are stored: those of each test
phrase's rarest terms.  Their positions, less the term's offset in the phrase,
give possible starts of the phrase; a start on which all lists agree is compared with
the text.  Lists that agree only nearly are proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adrank.llm.common import (ascii_lower, bind, broadcast_if_small, join_by_key, join_few, materialize,
                               record, split_words, text_hash)

#: What separates words: all of ASCII but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rarest terms of a phrase whose postings are intersected.
RAREST = 3
KEYS = ["doc_id", "_text_hash"]


def words(text: Column) -> Column:
    return split_words(ascii_lower(text), GAP)


def phrases(items: DataFrame, width: int) -> DataFrame:
    """(item_id, phrase_id, phrase): every run of ``width`` words, or a shorter item whole."""
    runs = bind(words(F.col("text")), lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - width + 1, F.lit(1))),
        lambda k: F.slice(w, k, width))))
    return (items.select("item_id", F.explode(runs).alias("phrase")).distinct()
            .select("item_id", F.xxhash64("phrase").alias("phrase_id"), "phrase"))


def phrase_matches(docs: DataFrame, items: DataFrame, width: int = 13, slop: int = 3) -> DataFrame:
    """Match documents against the phrases of test items.

    Returns a row per row of ``docs``: doc_id, text_hash, n_words, n_hit (words inside an
    exact occurrence of a phrase), item_ids (the items with such occurrences,
    as sorted strings) and near_item_ids (items with a phrase whose rarest
    terms stand within ``slop`` words of their places, exact ones included).
    Null and empty texts have no words and match nothing, nor do items without
    words.  Items without an id count in n_hit, but have nothing to add to the ids.  Rows equal in id and text get equal results.
    """
    docs = docs.select("doc_id", text_hash(F.col("text")).alias("_text_hash"), "text")
    wanted = materialize(phrases(items, width), "phrases")
    anchors = materialize(_rarest_terms(docs, wanted), "anchors")
    starts = materialize(_possible_starts(docs, anchors), "postings")

    aligned = (starts.groupBy(*KEYS, "phrase_id", "start", "terms")
               .agg(F.count_distinct("place").alias("agree")).where("agree = terms"))
    texts = wanted.select("phrase_id", "phrase").dropDuplicates(["phrase_id"])
    possible = (aligned.join(broadcast_if_small(texts), "phrase_id").groupBy(*KEYS)
                .agg(F.collect_list(F.struct("start", "phrase", "phrase_id")).alias("possible")))
    exact = bind(words(F.col("text")), lambda w: F.filter(
        "possible", lambda p: F.slice(w, p.start + 1, F.size(p.phrase)) == p.phrase))
    verified = materialize(
        join_few(docs, materialize(possible, "possible"), KEYS)
        .select(*KEYS, exact.alias("found")).where(F.size("found") > 0)
        .select(*KEYS, _covered("found").alias("n_hit"), F.explode("found.phrase_id").alias("phrase_id"))
        .distinct(), "verified")

    owners = broadcast_if_small(wanted.select("phrase_id", "item_id"))
    hits = (verified.join(owners, "phrase_id").groupBy(*KEYS)
            .agg(F.first("n_hit").alias("n_hit"), _ids().alias("item_ids")))
    around = Window.partitionBy(*KEYS, "phrase_id").orderBy("start").rangeBetween(-slop, slop)
    near = (starts.withColumn("agree", F.size(F.collect_set("place").over(around)))
            .where("agree = terms").select(*KEYS, "phrase_id").distinct()
            .join(owners, "phrase_id").groupBy(*KEYS).agg(_ids().alias("near_item_ids")))
    counted = docs.select(*KEYS, F.size(words(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return join_by_key(join_by_key(counted, hits, KEYS), near, KEYS).select(
        "doc_id", F.col("_text_hash").alias("text_hash"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"))


def contamination(docs: DataFrame, items: DataFrame, width: int = 13, percent: int = 5) -> DataFrame:
    """``phrase_matches`` with a verdict: contaminated if ``percent`` % of the words are hit."""
    bad = (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)
    return phrase_matches(docs, items, width).withColumn("contaminated", bad)


def _ids() -> Column:
    return F.sort_array(F.collect_set(F.col("item_id").cast("string")))


def _rarest_terms(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rarest terms of each phrase by their count in the corpus: term, offset, place.

    A phrase with a term that the corpus lacks cannot occur and is left out.
    """
    terms = wanted.select("phrase_id", "phrase").distinct().select(
        "phrase_id", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = broadcast_if_small(terms.select("term").distinct())
    frequency = (docs.select(F.explode(words(F.col("text"))).alias("term"))
                 .join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("postings")))
    by_phrase = Window.partitionBy("phrase_id")
    return (terms.join(frequency, "term", "left")
            .withColumns({"lacking": F.count_if(F.col("postings").isNull()).over(by_phrase),
                          "terms": F.least(F.count("*").over(by_phrase), F.lit(RAREST)),
                          "place": F.row_number().over(by_phrase.orderBy("postings", "offset"))})
            .where((F.col("lacking") == 0) & (F.col("place") <= RAREST))
            .select("term", "phrase_id", "offset", "place", "terms"))


def _possible_starts(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """The postings of the anchor terms, as the phrase starts that they imply."""
    return (docs.select(*KEYS, F.posexplode(words(F.col("text"))).alias("position", "term"))
            .join(broadcast_if_small(anchors), "term")
            .select(*KEYS, "phrase_id", "terms", "place",
                    (F.col("position") - F.col("offset")).alias("start"))
            .where("start >= 0"))


def _covered(found: str) -> Column:
    """How many words the found phrases cover, counting overlaps once."""
    spans = F.array_sort(F.transform(found, lambda p: record(
        start=p.start, end=p.start + F.size(p.phrase))))
    start = record(total=F.lit(0), reach=F.lit(0))
    return F.aggregate(spans, start, lambda a, s: record(
        total=a.total + F.greatest(s.end - F.greatest(s.start, a.reach), F.lit(0)),
        reach=F.greatest(a.reach, s.end)), lambda a: a.total)
