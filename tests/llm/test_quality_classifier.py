"""The classifier on a made-up corpus: held-out accuracy without any negative label."""

import random

from adrank.llm.quality_classifier import score_quality


def corpus(n):
    """Made-up prose, and a third of junk: shouting, symbols or one word over and over."""
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(500)]
    rows = []
    for k in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        junk = rng.random() < 1 / 3
        if junk:
            text = rng.choice([[w.upper() + "!!" for w in text], [w + "&&&" for w in text], text[:1] * len(text)])
        rows.append((k, " ".join(text), not junk))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus(1500)
    docs = spark.createDataFrame([(k, text, 1) for k, text, _ in rows], "doc_id long, text string, features int")
    good = spark.createDataFrame([(k,) for k, _, fine in rows if fine and k % 4 == 0], "doc_id long")
    scores = {r.doc_id: r.score for r in score_quality(docs, good).collect()}
    held_out = [(scores[k] >= 0.5) == fine for k, _, fine in rows if k % 4]
    assert sum(held_out) / len(held_out) > 0.95
    assert all(0 <= score <= 1 for score in scores.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "x " * 50_000)], "doc_id long, text string")
    good = spark.createDataFrame([(2,), (2,), (None,)], "doc_id long")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, good).collect())
    assert [r.score for r in score_quality(docs, good.limit(0)).collect()] == [0.5] * 4
    assert score_quality(docs.limit(0), good).collect() == []
