"""The hash tree against a plain recursive one, and its storage order."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from adrank.llm.merkle import ARITY, HEIGHT, address, audit, grow_block, leaf_digest, path_within


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's runs from the bottom up."""
    level, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for k, place in enumerate(at):
            first = place - place % 16
            paths[k].append((place % 16, level[first:first + 16]))
            at[k] = place // 16
        level = [sha("".join(level[k:k + 16])) for k in range(0, len(level), 16)]
    return (level or [None])[0], paths


def expected(rows):
    names = sorted({r[0] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    groups = {n: sorted((r for r in rows if r[0] == n), key=lambda r: r[1:]) for n in names}
    trees = {n: tree([r[2] for r in groups[n]]) for n in names}
    root, tops = tree([trees[n][0] for n in names])
    out = []
    for n, top in zip(names, tops):
        for (_, key, leaf, shown), path in zip(groups[n], trees[n][1]):
            proof, folded = "", shown
            for place, run in path + top:
                proof += "".join(run[:place] + run[place + 1:])
                folded = sha("".join([*run[:place], folded, *run[place + 1:]]))
            out.append((key, leaf, trees[n][0], root, sha(proof), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [17], [1, 2, 16, 17, 256, 257, 700], [1] * 40])
def test_equals_plain_tree(spark, sizes):
    rng = random.Random(1)
    rows = []
    for group, size in enumerate(sizes):
        for _ in range(size):
            leaf = sha(str(rng.random()))
            rows.append((None if group == 1 else f"é{group}", len(rows), leaf, leaf if rng.random() < 0.8 else sha(leaf)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "source string, doc_id long, leaf string, shown string").repartition(6)
    assert sorted(map(tuple, audit(docs, "source", "doc_id").collect()), key=str) == expected(rows)


def test_odd_rows(spark):
    schema = "source string, doc_id long, leaf string, shown string, size string"
    rows = [("a", None, "x", "x", "s"), ("a", 1, "y", "y", "s"), ("a", 1, "y", "y", "s"), ("b", None, "z", "?", None)]
    found = audit(spark.createDataFrame(rows, schema), "source", "doc_id").collect()
    assert sorted((r.leaf, r.verified) for r in found) == [("x", True), ("y", True), ("y", True), ("z", False)]
    assert audit(spark.createDataFrame([], schema), "source", "doc_id").collect() == []


def test_leaf_tells_null_from_text(spark):
    row = spark.createDataFrame([("é", None, "", 12)], "a string, b string, c string, d long")
    assert row.select(leaf_digest([F.col(c) for c in "abcd"])).first()[0] == sha("2:é-0:2:12")


def test_storage_order():
    """Every node has one address; the upper half comes first, then whole subtrees."""
    levels = 5
    places = {(d, k): address(d, k, levels) for d in range(levels) for k in range(ARITY ** d if d < 4 else 32)}
    assert len(set(places.values())) == len(places)
    assert {places[d, k] for d in range(2) for k in range(ARITY ** d)} == set(range(17))
    assert [places[2, 0], places[3, 0], places[4, 0], places[4, 16]] == [17, 18, 19, 36]
    leaves = [str(k) for k in range(100)]
    assert path_within(grow_block(leaves, HEIGHT), 99, HEIGHT)[0] == {"place": 3, "run": leaves[96:]}
