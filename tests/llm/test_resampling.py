"""The weighted sample against a plain recount of all features."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from adrank.llm.resampling import importance_sample


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, Counter(zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000
                          for n in (1, 2, 3) for k in range(len(words) - n + 1))


def expected(rows, target, percent, min_words):
    found = [features(text) for _, text in rows]
    raw, wanted = sum((f for _, f in found), Counter()), sum((features(t)[1] for t in target), Counter())
    s, t = raw.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((raw[b] + 1) * (t + 10_000)))) for b in raw}
    out = []
    for (doc_id, _), (words, own) in zip(rows, found):
        weight = sum(gain[b] * n for b, n in own.items())
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, own.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))),
                    None, len(words)])
    able = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in out)


def test_equals_plain_recount(spark):
    rng = random.Random(3)
    vocabulary = ["One", "two", "été", "IV", "x1", "Ärger", "a", "b", "漢字"]
    line = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(vocabulary) for _ in range(n))
    shared = [line(n) for n in (0, 1, 1, 2, 3, 9)]
    rows = [(k, "\n".join(rng.choice([rng.choice(shared), line(rng.randrange(6))]) for _ in range(rng.randrange(8))))
            for k in range(80)]
    rows += [(90, None), (91, ""), (92, "\n\n--\n"), (93, "one\r\ntwo\rthree\n\nfour " * 5), (94, "word " * 30_000)]
    target = ["one two, été", None, "", "two\none\ntwo"]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, weight string").repartition(5)
    found = importance_sample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 40, 8)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected(rows, target, 40, 8)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c")] * 3 + [(None, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = docs.limit(0)
    found = importance_sample(docs, none, 100, 1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert len({r.weight for r in found}) == 1
    assert importance_sample(none, docs).collect() == []
