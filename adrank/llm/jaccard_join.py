"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join never forms all pairs of a group.  It works on distinct shingle sets:

1. Each document's set gets a name and a *sketch*, its smallest shingle
   hashes.  Two sets that are similar enough must share several sketch
   shingles, so sets with too few shingles that occur elsewhere drop out.
2. The rest is cut into neighbourhoods, so that every similar pair falls into
   the same one.  Pairs are counted over the short lists of sketch shingles, and
   those that meet too rarely are not linked: else phrases that unrelated texts
   share would join ever more of a growing corpus.  Sets that may meet in long
   lists only are linked by their rarest shingles.
3. Each neighbourhood is searched by T-occurrence: of a set's inverted lists
   the short ones are merged, the long ones only probed by binary search for
   sets that can still reach the required overlap.
   A large neighbourhood is first cut into layers of sets of similar size.  A layer
   that is still large is cut into slices, and every pair of slices is searched,
   so that many tasks share the work.

Sets are named by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from adrank.llm.common import join_few, materialize, text_hash
from adrank.llm.components import connected_components
from adrank.llm.shingles import chunks, mix, shingle_sets

#: A sketch holds this part of a set beyond what one common shingle needs.
EXTRA = 20
#: Sets in a sketch shingle's list up to which its pairs are counted one by one.
SHORT_LIST = 32
#: Shingles from which a neighbourhood is cut into layers, and a layer into slices, SPREAD at first.
SLICE_SHINGLES = 125_000
SPREAD = 8
#: The most shingles in a slice; larger layers get more slices.
MAX_SLICE_SHINGLES = 2_000_000
#: Weight of a merged list entry against a probe when choosing the long lists.
PROBE_WEIGHT = 0.5


def least_overlap(size, percent: int):
    """Shingles that a set of ``size`` shares with any set at least that similar."""
    return -(-percent * size // 100)


def jaccard_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets are at least ``percent`` % similar.

    Returns a row per row of ``docs``: doc_id, text_hash, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and n_links (the
    documents linked directly).  A null or empty text, or one of white space,
    has no shingles and no links.  Rows that repeat an id are documents of
    their own; a null id counts as a document but never names a component
    that holds another id.  Other columns are ignored.
    """
    sketches = materialize(_sketches(docs, width, percent), "sketches")
    sets = (sketches.where("n_shingles > 0").groupBy("set_id")
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("sample"),
                 F.min("doc_id").alias("least"), F.count("*").alias("copies")))
    near = _neighbourhoods(sketches, percent)
    links = materialize(_search(docs, near, sets, width, percent), "links")
    if near.where("slices > 1 or upper").isEmpty():  # each set was searched in one place
        roots = links.select(F.col("set_id").alias("node"), F.col("peer").alias("root"))
        roots = roots.where("node <> root")
    else:
        roots = connected_components(links.select(F.col("set_id").alias("a"),
                                                  F.col("peer").alias("b")))
    found = links.groupBy("set_id").agg(F.sum("n_links").alias("others"))
    labelled = materialize(
        sets.join(found, "set_id", "left")
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("set_id", F.coalesce("root", "set_id").alias("root"), "least",
                (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "sets")
    least = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    named = labelled.join(least, "root").select("set_id", "n_links", "component_id")
    return sketches.drop("sketch").join(named, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: the name and size of its shingle set, and its smallest hashes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = shingle_sets(batch.column("text"), width)
            sizes = np.array([len(s) for s in sets])
            kept = sizes - least_overlap(sizes, percent) + 1 + sizes // EXTRA
            names = [int(mix(s.view(np.uint64)).sum()) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(np.array(names, np.uint64).view(np.int64)),
                 pa.array([s[:k] for s, k in zip(sets, kept)], pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_id", "sketch"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("text_hash", T.LongType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()), T.StructField("sketch", T.ArrayType(T.LongType()))])
    rows = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "text")
    return rows.mapInArrow(sketch, schema)


def _neighbourhoods(sketches: DataFrame, percent: int) -> DataFrame:
    """(set_id, root, layered, upper, slices): sets that may be similar share a root."""
    postings = (sketches.where("n_shingles > 0").dropDuplicates(["set_id"])
                .select("set_id", "n_shingles", F.explode("sketch").alias("shingle")))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    # Any similar set shares at least `need` sketch shingles, so one of the rarest
    # (found - need + 1) shared ones is common to both.
    need = F.expr(f"1 + ceil({percent} * n_shingles / 100D) div {EXTRA}")
    by_set = Window.partitionBy("set_id")
    common = materialize(
        postings.join(shared, "shingle")
        .withColumns({"found": F.count("*").over(by_set),
                      "n_long": F.count_if(F.col("sets") > SHORT_LIST).over(by_set),
                      "place": F.row_number().over(by_set.orderBy("sets", "shingle"))})
        .withColumn("rare", F.col("place") <= F.col("found") - need + 1)
        .where((F.col("found") >= need) & (F.col("rare") | (F.col("sets") <= SHORT_LIST)))
        .select("set_id", "n_shingles", "n_long", "shingle", "sets", "rare"), "common")
    long = common.where((F.col("sets") > SHORT_LIST) & F.col("rare"))
    least = long.groupBy("shingle").agg(F.min("set_id").alias("least"))
    edges = long.join(least, "shingle").select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    members = connected_components(edges.union(_counted_pairs(common, percent))).withColumnRenamed(
        "node", "set_id").join(common.select("set_id", "n_shingles").distinct(), "set_id")
    return materialize(_layers(members, percent), "near")


def _layers(members: DataFrame, percent: int) -> DataFrame:
    """Cut large neighbourhoods by size: similar sets lie in the same band of sizes or in neighbouring ones.

    A layer holds a band and, marked as ``upper``, the next one, whose own pairs belong to the next layer.
    """
    total = F.sum("n_shingles")
    layered = members.groupBy("root").agg((total > SLICE_SHINGLES).alias("layered"))
    band = F.floor(F.log("n_shingles") / math.log(100 / percent + 0.01))  # a little wider, for rounding
    places = (members.join(layered, "root")
              .withColumn("upper", F.explode(F.when(F.col("layered"), F.array(F.lit(False), F.lit(True)))
                                             .otherwise(F.array(F.lit(False)))))
              .withColumn("root", F.when(F.col("layered"), F.xxhash64("root", band - F.col("upper").cast("int")))
                          .otherwise(F.col("root"))))
    slices = places.groupBy("root").agg(
        F.every("upper").alias("idle"),
        F.greatest(F.least(F.ceil(total / SLICE_SHINGLES), F.lit(SPREAD)),
                   F.ceil(total / MAX_SLICE_SHINGLES)).cast("int").alias("slices")).where("not idle")
    return places.join(slices, "root").select("set_id", "root", "layered", "upper", "slices")


def _counted_pairs(common: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets that meet in short lists often enough to be similar.

    Their sketches must share ``1 + n div EXTRA`` shingles, n being the smaller set's size.  Those
    that the short lists do not show can only be in long lists, of which each set has ``n_long``.
    """
    short = common.where(F.col("sets") <= SHORT_LIST)
    one = short.select("shingle", F.col("set_id").alias("a"), F.col("n_shingles").alias("n_a"),
                       F.col("n_long").alias("long_a"))
    two = short.select("shingle", F.col("set_id").alias("b"), F.col("n_shingles").alias("n_b"),
                       F.col("n_long").alias("long_b"))
    sized = (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent)
    lacking = F.expr(f"1 + least(n_a, n_b) div {EXTRA} - least(long_a, long_b)")
    return (one.join(two, "shingle").where((F.col("a") < F.col("b")) & sized)
            .groupBy("a", "b", lacking.alias("lacking")).agg(F.count("*").alias("met"))
            .where("met >= lacking").select("a", "b"))


def _search(docs: DataFrame, near: DataFrame, sets: DataFrame, width: int,
            percent: int) -> DataFrame:
    """Search each neighbourhood: (set_id, peer, n_links) with a linked set as peer."""
    first = F.col("layered").cast("int")  # slices of layers count from 1: these are searched by themselves
    part = first + F.pmod(F.xxhash64("set_id"), F.col("slices")).cast("int")
    other = F.explode(F.sequence(first, first + F.col("slices") - 1))
    routed = (near.join(sets, "set_id").withColumn("part", part).withColumn("other", other)
              .select("set_id", "copies", "part", "upper", "root", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high"),
                      F.col("sample.doc_id").alias("doc_id"),
                      F.col("sample.text_hash").alias("text_hash")))
    texts = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "text")
    rows = join_few(texts, materialize(routed, "routed"), ["doc_id", "text_hash"])
    return (rows.select("root", "low", "high", "part", "upper", "set_id", "copies", "text")
            .repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
            .mapInArrow(_searcher(width, percent), "set_id long, peer long, n_links long"))


def _searcher(width: int, percent: int) -> Callable:
    """Gathers whole neighbourhoods up to a slice's size and searches them together."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[int, tuple] = {}
        place, shingles = None, 0
        for batch in chunks(batches, "text"):
            keys = batch.select(["root", "low", "high", "part", "upper", "set_id", "copies"]).to_pylist()
            for row, shingle_set in zip(keys, shingle_sets(batch.column("text"), width)):
                here = (row["root"], row["low"], row["high"])
                if place not in (None, here) and (shingles > MAX_SLICE_SHINGLES // 4 or place[2] or here[2]):
                    yield _linked(gathered, percent)
                    gathered, shingles = {}, 0
                place = here
                if row["set_id"] not in gathered:  # a repeated row brings its text again
                    shingles += len(shingle_set)
                    alone = row["low"] == row["high"]
                    gathered[row["set_id"]] = (shingle_set, row["copies"], 0 if alone else row["part"], row["upper"])
        if gathered:
            yield _linked(gathered, percent)

    return search


def _linked(gathered: dict[int, tuple], percent: int) -> pa.RecordBatch:
    ids = np.array(list(gathered))
    sets, copies, parts, upper = zip(*gathered.values())
    copies, parts, upper = np.array(copies), np.array(parts), np.array(upper)
    peer, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)

    def top(k: int) -> int:
        while peer[k] != k:
            peer[k] = k = peer[peer[k]]
        return k

    for k, similar in similar_sets(list(sets), percent):
        similar = similar[((parts[similar] == 0) | (parts[similar] != parts[k])) & ~(upper[similar] & upper[k])]
        links[k] += copies[similar].sum()
        links[similar] += copies[k]
        for other in similar:
            one, two = top(k), top(other)
            peer[max(one, two)] = min(one, two)
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[found]), pa.array(ids[[top(k) for k in found]] if len(found) else ids[:0]),
         pa.array(links[found])], ["set_id", "peer", "n_links"])


def similar_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """T-occurrence search of each set among those no larger than it.

    Yields (k, others): each similar pair appears once.  Of the inverted lists
    of set k the longest are left out of the merge; a set that occurs often
    enough in the merged ones is then looked up in the long ones by binary
    search, for as long as it can still reach the required overlap.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    _, codes = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    lists = owner[np.argsort(codes, kind="stable")]
    lengths = np.bincount(codes)
    starts = np.cumsum(lengths) - lengths
    ends = np.cumsum(sizes)
    for k, size in enumerate(sizes):
        own = codes[ends[k] - size:ends[k]]
        own = own[lengths[own] > 1]
        required = least_overlap(int(size), percent)
        if len(own) < required:
            continue
        own = own[np.argsort(-lengths[own], kind="stable")]
        n_long = int(required / (PROBE_WEIGHT * np.log2(lengths[own[0]]) + 1))
        n_long = min(n_long, required - 1)
        short = own[n_long:]
        total = lengths[short].sum()
        skip = np.repeat(starts[short] - np.cumsum(lengths[short]) + lengths[short], lengths[short])
        counts = np.bincount(lists[skip + np.arange(total)], minlength=k)[:k]
        smallest = np.searchsorted(sizes, required)
        others = smallest + np.flatnonzero(counts[smallest:] >= required - n_long)
        overlap = counts[others]
        need = -(-percent * (size + sizes[others]) // (100 + percent))
        for done, code in enumerate(own[:n_long]):
            possible = overlap + (n_long - done) >= need
            if not possible.all():
                others, overlap, need = others[possible], overlap[possible], need[possible]
            if not len(others):
                break
            members = lists[starts[code]:starts[code] + lengths[code]]
            at = np.searchsorted(members, others)
            overlap = overlap + (members[np.minimum(at, len(members) - 1)] == others)
        others = others[overlap >= need]
        if len(others):
            yield int(order[k]), order[others]
