"""The Jaccard join against a brute-force version on small made-up texts."""

import random
import re

import pytest

from adrank.llm import jaccard_join as jj


def shingle_set(text, width):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    sets = [shingle_set(text, width) for _, text in rows]
    component, links = [doc_id for doc_id, _ in rows], [0] * len(rows)
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in rows:
        for i, j in pairs:
            component[i] = component[j] = min(component[i], component[j])
    return sorted((rows[i][0], len(sets[i]), component[i], links[i]) for i in range(len(rows)))


def made_up_rows(seed):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)] + ["É", "é", "A", "a"]
    texts = [None, "", " \n\t ", "one", "ONE", "one two", "one\ntwo", "é b c d", "É b c d"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 5, 12, 60, 150, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join(copy))
    rng.shuffle(texts)
    return [(k, text) for k, text in enumerate(texts)]


@pytest.mark.parametrize("width,percent,slice_size", [(4, 85, None), (5, 80, None), (4, 85, 1500)])
def test_equals_brute_force(spark, monkeypatch, width, percent, slice_size):
    if slice_size:  # neighbourhoods then span several slices
        monkeypatch.setattr(jj, "SLICE_SHINGLES", slice_size)
        monkeypatch.setattr(jj, "MAX_SLICE_SHINGLES", 4 * slice_size)
    rows = made_up_rows(width)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, jj.jaccard_join(docs, width, percent).drop("text_hash").collect()))
    assert found == brute_force(rows, width, percent)


@pytest.mark.parametrize("short_list", [1, 3])
def test_equals_brute_force_with_long_lists_and_layers(spark, monkeypatch, short_list):
    monkeypatch.setattr(jj, "SHORT_LIST", short_list)
    monkeypatch.setattr(jj, "SLICE_SHINGLES", 200)
    monkeypatch.setattr(jj, "MAX_SLICE_SHINGLES", 1000)
    rows = made_up_rows(7)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, jj.jaccard_join(docs, 4, 85).drop("text_hash").collect()))
    assert found == brute_force(rows, 4, 85)


def test_shared_passages_do_not_join_unrelated_texts_into_one_neighbourhood(spark):
    # Made-up texts: each shares a passage of ten words with each of twelve others.
    text = lambda k: " ".join(f"p{min(k, m)}to{max(k, m)}x{i}" for m in range(k - 6, k + 7) if m != k for i in range(10))
    docs = spark.createDataFrame([(k, text(k)) for k in range(60)], "doc_id long, text string")
    assert jj._neighbourhoods(jj._sketches(docs, 4, 85), 85).count() <= 6


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(7, "a b c d e f", 1), (7, "a b c d e f", 1), (None, "a b c d e f", 2), (9, "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id int")
    found = sorted(map(tuple, jj.jaccard_join(docs).drop("text_hash").collect()), key=str)
    assert found == sorted([(7, 2, 7, 2), (7, 2, 7, 2), (None, 2, 7, 2), (9, 1, 9, 0)], key=str)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jj.jaccard_join(docs).collect() == []


def test_search_finds_every_similar_pair():
    import numpy as np
    rng = np.random.default_rng(1)
    base = rng.integers(0, 5000, 200)
    sets = [np.unique(np.where(rng.random(200) < rate, rng.integers(0, 5000, 200), base))
            for rate in rng.random(60) * 0.2]
    pairs = {(min(k, int(o)), max(k, int(o))) for k, others in jj.similar_sets(sets, 80) for o in others}
    brute = {(i, j) for i in range(60) for j in range(i + 1, 60)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert pairs == brute and pairs
