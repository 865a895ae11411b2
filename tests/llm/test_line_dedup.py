"""Line dedup against brute force on small made-up texts."""

import random

import pytest

from adrank.llm.line_dedup import delete_repeated_runs


def brute_force(rows, min_words):
    """Delete what lies in a run of enough words that occurs at an earlier place."""
    docs = [(doc_id, [(k, line) for k, line in enumerate(text.split("\n")) if line.split()])
            for doc_id, text in rows]
    first, gone = {}, [set() for _ in rows]
    for number, (_, lines) in enumerate(docs):
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[start:end])
                if sum(len(line.split()) for line in run) >= min_words:
                    if first.setdefault(run, (number, start)) != (number, start):
                        gone[number].update(k for k, _ in lines[start:end])
    kept = []
    for number, (_, text) in enumerate(rows):
        lines, stays = [], True
        for k, line in enumerate(text.split("\n")):
            stays = k not in gone[number] if line.split() else stays  # a blank line follows the one before
            lines += [line] * stays
        kept.append("\n".join(lines))
    return kept


@pytest.mark.parametrize("min_words", [1, 6, 50])
def test_equals_brute_force(spark, min_words):
    rng = random.Random(min_words)
    pool = [" ".join(rng.choice("abcdefg") for _ in range(rng.randrange(0, 9 if min_words < 50 else 25)))
            for _ in range(40)]
    rows = []
    for doc_id in range(30):
        lines = [rng.choice(pool) if rng.random() < 0.5 else f"own {doc_id} {k}" for k in range(rng.randrange(0, 12))]
        if rows and rng.random() < 0.5:
            source = rng.choice(rows)[1].split("\n")
            at = rng.randrange(len(source))
            lines += source[at:at + rng.randrange(1, 9)]
        rows.append((doc_id, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = [r.text for r in delete_repeated_runs(docs, min_words).orderBy("doc_id").collect()]
    assert found == brute_force(rows, min_words)


def test_odd_rows(spark):
    passage = "\n".join(["a b c", "", "d e f"])
    rows = [(None, passage, "x"), (2, passage + "\nnew", "y"), (2, None, None), (3, "", "z"), (3, "", "z"),
            (5, "q r s t u v", "k"), (5, "q r s t u v", "k")]  # repeated rows are one document
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    out = delete_repeated_runs(docs, 6)
    assert out.columns == ["doc_id", "text", "name", "deleted_lines"]
    expected = [(None, passage, "x", 0), (2, "new", "y", 3), (2, None, None, 0), (3, "", "z", 0),
                (3, "", "z", 0), (5, "q r s t u v", "k", 0), (5, "q r s t u v", "k", 0)]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(expected, key=str)
    assert delete_repeated_runs(docs.limit(0)).collect() == []


def test_a_text_of_very_many_lines(spark):
    """100,000 lines, of which a passage stands at the beginning and at the end."""
    passage = [f"shared line {k}" for k in range(20)]
    text = "\n".join([*passage, *(f"own {k}" for k in range(100_000)), *passage])
    docs = spark.createDataFrame([(1, text, 7)], "doc_id long, text string, at int")
    row = delete_repeated_runs(docs).first()
    assert row.deleted_lines == 20 and row.text == text[:text.rindex("\nshared line 0\n")] and row["at"] == 7
