"""Licence phrases against a search of every place, and notices in made-up files."""

import random
import re

from adrank.llm.license_scan import NOTICES, PHRASES, license_notices


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(words, phrase):
    phrase = phrase.split()
    return [k for k in range(len(words)) if words[k:k + len(phrase)] == phrase]


def test_equals_search_of_every_place(spark):
    rng = random.Random(5)
    vocabulary = "CC by general PUBLIC license all rights reserved gnu mit version 2 3 nc é".split()
    rows = [(k, rng.choice([" ", "-", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(rng.randrange(200))))
            for k in range(150)]
    rows += [(200, None), (201, ""), (202, "all rights reserved"), (203, "All Rights Reserved. " * 30_000), (204, "cc by")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, words string").repartition(4)
    found = {r.doc_id: r for r in license_notices(docs).collect()}
    for doc_id, text in rows:
        words, row = tokens(text), found[doc_id]
        expected = [(k, label) for label, phrase in PHRASES for k in places(words, phrase)]
        assert row.n_words == len(words)
        assert row.base_starts == sorted(k for k, _ in expected)
        assert row.base_labels == sorted({label for _, label in expected})
        every = {label for label, _, key, _ in NOTICES if places(words, key)} | {label for _, label in expected}
        assert row.labels == sorted(every)
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_share_of_a_notice(spark):
    rows = [(1, "/* Licensed under the Apache License, Version 2.0 */"), (2, "Released under the MIT License."),
            (3, "mit license"), (4, "It was licensed under a version of the license")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: (r.labels, round(r.score, 2)) for r in license_notices(docs).collect()}
    assert found == {1: (["apache-2.0"], 0.36), 2: (["mit"], 1.0), 3: (["mit"], 0.4), 4: ([], 0.0)}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "cc by")] * 2, "doc_id long, text string")
    assert [r.base_starts for r in license_notices(docs).collect()] == [[0], [0]]
    assert license_notices(docs.limit(0)).collect() == []
