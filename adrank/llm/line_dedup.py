"""Delete passages, runs of whole lines, that repeat anywhere in the corpus.

The corpus is a set of sequences of line ids, and each line begins a suffix.  Prefix doubling ranks all
suffixes by their first 1, 2, 4, ... lines: a round sorts pairs of ranks, those of a suffix and of the one that
starts where its known prefix ends.  Suffixes of equal rank are neighbours in the suffix array and share
that prefix; a suffix without such a neighbour is dropped, since no longer run from there can repeat.

Two overlapping prefixes whose lengths are powers of two make up a run of any length, so their ranks
name its longest-common-prefix interval.  These names are looked up for the shortest run of enough words
from each line and up to each line; they cover every maximal repeated run.  The first copy in an interval
stays, the lines of later ones go.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adrank.llm.common import (bind, broadcast_if_small, join_by_key, materialize, number_rows, record, split_words,
                               text_hash)

KEYS = ["doc_id", "_text_hash"]
#: Where a suffix begins: its document and its place among the lines with words.
PLACE = [*KEYS, "at"]


def delete_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete later copies of line runs of at least ``min_words`` words.

    Returns the rows and columns of ``docs`` with ``text`` shortened and a
    column ``deleted_lines``.  Copies are ordered by doc_id (nulls first),
    then by place in the text.  Lines without a word are skipped when runs are
    compared and share the fate of the last line with words before them.  Null and empty texts stay as they are.
    Rows equal in id and text are treated alike: both stay or both go.
    """
    keyed = docs.withColumn("_text_hash", text_hash(F.col("text")))
    lines = materialize(keyed.select(*KEYS, F.posexplode(_lines(F.col("text"))).alias("at", "line"))
                        .select(*PLACE, "line.*"), "lines")
    ranks = _double(lines, min_words)
    place = F.struct(*KEYS, "first")
    runs = materialize(_named_runs(lines, ranks, min_words), "runs")
    copies = runs.groupBy("run").agg(F.min(place).alias("kept"), F.max(place).alias("other"))
    later = (runs.join(copies.where("not kept <=> other"), "run")
             .where(~place.eqNullSafe(F.col("kept")))
             .select(*KEYS, F.explode(F.sequence("first", "last")).alias("line")).distinct()
             .groupBy(*KEYS).agg(F.collect_list("line").alias("_later")))
    lines = F.split("text", "\n")
    kept = bind(lines, lambda x: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "_later"), lambda k: F.get(x, k)))
    marked = join_by_key(keyed, later, KEYS)
    return (marked.withColumn("text", F.when(F.col("_later").isNull(), F.col("text"))
                              .otherwise(F.array_join(kept, "\n")))
            .withColumn("deleted_lines", F.coalesce(F.size("_later"), F.lit(0)))
            .drop("_later", "_text_hash"))


def _lines(text: Column) -> Column:
    """The lines with words: id, words, number of the line and of the last one that shares its fate."""
    split = F.split(text, "\n")
    lines = F.filter(F.transform(split, lambda line, k: record(
        id=F.xxhash64(line), words=F.size(split_words(line)), first=k)), lambda x: x.words > 0)
    return bind(lines, lambda x: F.transform(x, lambda r, k: r.withField(
        "last", F.coalesce(F.get(x, k + 1).first, F.size(split)) - 1)))


def _double(lines: DataFrame, min_words: int) -> list[DataFrame]:
    """Ranks of the suffixes by their first 1, 2, 4, ... lines, as long as a run needs to have enough words."""
    # Equal rows give equal places, which must not pair with each other.
    ranks = [materialize(_rank(lines.select(*PLACE, "id"), ["id"]).dropDuplicates(PLACE), "ranks")]
    while (size := 1 << len(ranks)) <= min_words and not ranks[-1].isEmpty():
        after = ranks[-1].select(*KEYS, (F.col("at") - size // 2).alias("at"), F.col("rank").alias("next"))
        ranks.append(materialize(_rank(join_by_key(ranks[-1], after, PLACE, "inner"), ["rank", "next"]), "ranks"))
    return ranks


def _rank(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Rank the suffixes that share ``by`` with another one."""
    shared = suffixes.groupBy(*by).agg(F.count("*").alias("suffixes")).where("suffixes > 1").select(*by)
    ranked = number_rows(shared, [], [F.asc(name) for name in by], "_rank")
    return suffixes.join(broadcast_if_small(ranked), by).select(*PLACE, F.col("_rank").alias("rank"))


def _named_runs(lines: DataFrame, ranks: list[DataFrame], min_words: int) -> DataFrame:
    """The shortest runs of enough words from and up to each line that may repeat: first, last and name of the run."""
    repeated = join_by_key(lines.dropDuplicates(PLACE), ranks[0], PLACE, "inner")
    near = Window.partitionBy(*KEYS).orderBy("at")
    line = F.struct("at", "words", "first", "last")
    # Every line has a word, so ``min_words`` lines are always enough.
    ahead = F.collect_list(line).over(near.rowsBetween(0, min_words - 1))
    behind = F.reverse(F.collect_list(line).over(near.rowsBetween(1 - min_words, 0)))

    def shortest(around: Column) -> Column:
        start = record(words=F.lit(0), lines=F.lit(0), at=F.lit(0), first=F.lit(0), last=F.lit(0))
        return F.aggregate(around, start, lambda s, x: F.when(s.words >= min_words, s).otherwise(record(
            words=s.words + x.words, lines=s.lines + 1, at=x.at, first=x.first, last=x.last)))

    found = repeated.select(*PLACE, "first", "last", shortest(ahead).alias("ahead"), shortest(behind).alias("behind"))
    runs = found.select(*KEYS, F.explode(F.array(
        record(at=F.col("at"), lines=F.col("ahead.lines"), end=F.col("ahead.at"), words=F.col("ahead.words"),
               first=F.col("first"), last=F.col("ahead.last")),
        record(at=F.col("behind.at"), lines=F.col("behind.lines"), end=F.col("at"), words=F.col("behind.words"),
               first=F.col("behind.first"), last=F.col("last")))).alias("r")).select(*KEYS, "r.*")
    # A line in between that occurs only once leaves a gap.
    runs = materialize(runs.where((F.col("words") >= min_words) & (F.col("end") - F.col("at") + 1 == F.col("lines")))
                       .drop("words", "end").distinct(), "candidates")

    def named(level: int) -> DataFrame:
        size = 1 << level
        own = runs.where(F.col("lines").between(size, 2 * size - 1))
        heads = join_by_key(own, ranks[level].withColumnRenamed("rank", "head"), PLACE, "inner")
        tails = heads.withColumn("at", F.col("at") + F.col("lines") - size)
        return join_by_key(tails, ranks[level].withColumnRenamed("rank", "tail"), PLACE, "inner").select(
            *KEYS, "first", "last", F.struct("lines", "head", "tail").alias("run"))

    return functools.reduce(DataFrame.union, map(named, range(len(ranks))))
