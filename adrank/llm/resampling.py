"""Draw documents so that the sample resembles a target text.

Features are runs of one to three words, counted in hashed buckets.  A bucket that the target uses
more than the corpus raises the weight of the documents that hold it; noise that follows a
Gumbel distribution turns the highest scores into a weighted random sample without replacement.

Separators never lie within a word, so line breaks cut a text into lines whose features do not depend
on their neighbours.  The features of each different line are found once and count as often
as the line occurs; runs that reach over a line break are added document by document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.llm.common import materialize, number_rows

#: Words are made of letters, digits and all characters beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WIDTH = 3


def run_buckets(words: list[bytes], buckets: int) -> np.ndarray:
    """The bucket of every run of up to WIDTH words, joined by a space."""
    runs, tails = list(map(crc32, words)), [b" " + word for word in words]
    found = runs
    for k in range(1, WIDTH):
        runs = list(map(crc32, tails[k:], runs))  # a checksum continues from that of the run before
        found = found + runs
    return (np.array(found, np.uint32) % buckets).astype(np.uint32)


def crossing_buckets(lines: list[list[bytes]], buckets: int) -> np.ndarray:
    """The bucket of every run that begins in one line and ends in a later one."""
    found, after = [], []
    for words in reversed(lines):
        before = words[1 - WIDTH:]
        for start in range(len(before)):
            own = before[start:]
            found += [crc32(b" ".join(own + after[:more])) for more in range(1, min(WIDTH - len(own), len(after)) + 1)]
        after = (words[:WIDTH - 1] + after)[:WIDTH - 1]
    return (np.array(found, np.uint32) % buckets).astype(np.uint32)


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                      buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` % of the documents with ``min_words`` words or more.

    ``target`` (text) holds the texts that the sample should resemble.  Returns a row per row of
    ``docs``: doc_id, n_features, weight (the sum of its features' gains in thousandths), score (the weight with
    noise that depends on ``seed`` and doc_id alone) and rank (1 for the highest score; null if not
    drawn).  Equal scores go to the smaller doc_id.  Null and empty texts have no features and weight 0; they
    and short texts are never drawn.  Repeated rows each take part.  An empty target
    prefers rare features.  Other columns are ignored.
    """
    outlines, lines = _features(docs, buckets)
    raw, wanted = _totals(outlines, lines, buckets), _totals(*_features(target, buckets), buckets)
    ratio = (wanted + 1.0) * (raw.sum() + float(buckets)) / ((raw + 1.0) * (wanted.sum() + float(buckets)))
    gains = np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64)

    scored = _weigh(outlines, lines, gains)
    words, noise = F.col("n_words"), F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(noise, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    runs = sum((F.greatest(words - k, F.lit(0)) for k in range(1, WIDTH)), words)
    scored = scored.select("doc_id", runs.cast("long").alias("n_features"), "weight", (words < min_words).alias("short"), (
        F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))).cast("long").alias("score"))
    numbered = number_rows(scored, ["short"], [F.desc("score"), F.asc("doc_id")], "place")
    drawn = outlines.where(words >= min_words).count() * percent // 100
    return numbered.select("doc_id", "n_features", "weight", "score", F.when(
        ~F.col("short") & (F.col("place") < drawn), F.col("place") + 1).cast("long").alias("rank"))


def _features(texts: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Documents (row, doc_id, n_words, keys of the lines, crossing runs), and different lines (key, times, runs).

    Runs are stored as arrays of 32-bit bucket numbers.  Lines without words are left out.
    """
    text = F.coalesce("text", F.lit(""))
    ids = F.col("doc_id") if "doc_id" in texts.columns else F.lit(None).cast("long")

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, crossing = [], [], []
            for content in batch.column("text").cast(pa.large_binary()):
                found = [(line, words) for line in content.as_py().split(b"\n") if (words := _WORD.findall(line.lower()))]
                counts.append(sum(len(words) for _, words in found))
                keys.append([xxhash.xxh3_128_digest(line) for line, _ in found])
                crossing.append(crossing_buckets([words for _, words in found], buckets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(keys, pa.list_(pa.binary())), pa.array(crossing, pa.list_(pa.int32()))],
                ["row", "doc_id", "n_words", "lines", "runs"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, times, runs = [], [], []
            for line, count in zip(batch.column("line").cast(pa.large_binary()), batch.column("times").to_pylist()):
                if words := _WORD.findall(line.as_py().lower()):
                    keys.append(xxhash.xxh3_128_digest(line.as_py()))
                    times.append(count)
                    runs.append(run_buckets(words, buckets))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(times, pa.int64()),
                                              pa.array(runs, pa.list_(pa.int32()))], ["key", "times", "runs"])

    rows = texts.select(F.monotonically_increasing_id().alias("row"), ids.alias("doc_id"), text.alias("text"))
    outlines = rows.mapInArrow(outline, f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                        "n_words long, lines array<binary>, runs array<int>")
    lines = texts.select(F.explode(F.split(text, "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    return (materialize(outlines, "outlines"),
            materialize(lines.mapInArrow(describe, "key binary, times long, runs array<int>"), "lines"))


def _flat(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a column of runs, and the row that each belongs to."""
    lengths = np.diff(runs.offsets.to_numpy())
    return runs.flatten().to_numpy(), np.repeat(np.arange(len(runs)), lengths)


def _totals(outlines: DataFrame, lines: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all documents lie in each bucket."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            runs, rows = _flat(batch.column("runs"))
            total += np.bincount(runs, batch.column("times").to_numpy()[rows], buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "features"])

    counted = lines.select("times", "runs").union(outlines.select(F.lit(1).cast("long"), "runs"))
    sums = counted.mapInArrow(tally, "bucket int, features long").groupBy("bucket").agg(F.sum("features"))
    total = np.zeros(buckets, np.int64)
    for bucket, features in sums.collect():  # at most one row per bucket
        total[bucket] = features
    return total


def _weigh(outlines: DataFrame, lines: DataFrame, gains: np.ndarray) -> DataFrame:
    """The sum of gains of each document: row, doc_id, n_words, weight."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, rows = _flat(batch.column("runs"))
            weights = np.bincount(rows, gains[runs], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights)], ["key", "weight"])

    by_line = lines.select("key", "runs").mapInArrow(add_up, "key binary, weight long")
    crossing = outlines.select("row", "runs").mapInArrow(add_up, "key long, weight long")
    within = outlines.select("row", F.explode("lines").alias("key")).join(by_line, "key").select("row", "weight")
    weights = within.union(crossing).groupBy("row").agg(F.sum("weight").alias("weight"))
    return outlines.select("row", "doc_id", "n_words").join(weights, "row")
