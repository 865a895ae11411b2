"""Phrase search against brute force on small made-up texts."""

import random
import re

from adrank.llm.common import join_few
from adrank.llm.decontaminate import contamination, phrase_matches


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, width):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            for k in range(max(1, len(v) - width + 1) if v else 0):
                phrase = v[k:k + width]
                for i in range(len(w) - len(phrase) + 1):
                    if w[i:i + len(phrase)] == phrase:
                        hit.update(range(i, i + len(phrase)))
                        found.add(str(item_id))
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    pick = lambda n: " ".join(rng.choice(["a", "B", "c-d", "é", "É", "f9", "G."]) for _ in range(n))
    items = [(k, pick(rng.randrange(0, 9))) for k in range(12)] + [(12, None), (13, "never seen here"), (3, "b b a")]
    docs = [(k, pick(rng.randrange(0, 60))) for k in range(40)] + [(40, None), (41, ""), (42, items[4][1])]
    found = phrase_matches(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"), width=4)
    rows = [tuple(r)[:4] for r in found.drop("text_hash").orderBy("doc_id").collect()]
    assert rows == brute_force(docs, items, 4)


def test_proximity_allows_a_word_more(spark):
    items = spark.createDataFrame([("i", "one two three four five six")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "one two three and four five six"), (2, "six five four three two one zero"),
                                  (3, "x one two three four five six")], "doc_id long, text string")
    rows = {r.doc_id: (r.item_ids, r.near_item_ids) for r in phrase_matches(docs, items, slop=1).collect()}
    assert rows == {1: ([], ["i"]), 2: ([], []), 3: (["i"], ["i"])}


def test_odd_rows(spark):
    items = spark.createDataFrame([(None, "p q"), (1, "p q"), (1, "p q")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "p q", 1), (4, "p q r", 2), (4, "p q r", 2), (4, "z", 3)],
                                 "doc_id long, text string, start int")
    rows = contamination(docs, items).select("doc_id", "n_hit", "item_ids", "contaminated").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (4, 0, [], False), (4, 2, ["1"], True), (4, 2, ["1"], True), (None, 2, ["1"], True)]
    assert contamination(docs.limit(0), items).collect() == []
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0] * 4


def test_items_without_an_id(spark):
    items = spark.createDataFrame([(None, "p q")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "p q r"), (2, "z")], "doc_id long, text string")
    rows = contamination(docs, items).select("doc_id", "n_hit", "item_ids", "contaminated").collect()
    assert sorted(map(tuple, rows)) == [(1, 2, [], True), (2, 0, [], False)]


def test_wide_rows_are_joined_without_a_broadcast(spark, capsys):
    docs = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], "doc_id long, text string")
    rows = spark.createDataFrame([(1, ["a"] * 50), (None, ["b"] * 50)], "doc_id long, possible array<string>")
    joined = join_few(docs, rows, ["doc_id"])
    capsys.readouterr()
    joined.explain()
    steps = capsys.readouterr().out
    assert "SortMergeJoin" in steps and steps.count("BroadcastExchange") == 1  # hashes of the keys
    assert sorted((r.text, r.possible[0]) for r in joined.collect()) == [("x", "a"), ("y", "b")]
