"""Identifier search against plain regular expressions; every identifier here is made up."""

import random
import re

from adrank.llm.pii import find_identifiers, span_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force(text):
    spans = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_base_spans_equal_brute_force(spark):
    rng = random.Random(8)
    parts = ["a", "b@c", ".de", "é", "\U0001f600", " ", "1", "22", "255", "256", ".", "-", "+", "(", ")", "_", "@", "%",
             "4111 1111 1111 1111", "4111111111111112", "+1 (555) 555-0100", "10.0.0.1", "x@y.zz", "\n", "0"]
    texts = [None, "", "a" * 5_000, "1" * 5_000, "1." * 2_500, "+1" * 2_500]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = find_identifiers(docs).select("doc_id", span_text("base").alias("base")).orderBy("doc_id").collect()
    assert [r.base for r in found] == [brute_force(text) for text in texts]


def test_patterns_find_unseen_identifiers(spark):
    texts = [f"Please call me at +1 555 555-01{k:02d} today" for k in range(12)]
    texts += ["Please call me at 5550199x2 today", "It took 1234567 years", "Room me 99", "ring me at 5550199x2 now"]
    docs = spark.createDataFrame([(k, text, "p") for k, text in enumerate(texts)] + [(3, texts[3], "p")],
                                 "doc_id long, text string, pattern string")
    rows = find_identifiers(docs).select("doc_id", span_text("spans").alias("s"), span_text("base").alias("b")).collect()
    found = {r.doc_id: r.s for r in rows}
    assert found[12] == "phone:18:27" and found[15] == "phone:11:20"
    assert found[13] == found[14] == "" and found[0] == "phone:18:33"
    assert len(rows) == 17 and all(r.b == "" for r in rows if r.doc_id > 11)
    assert find_identifiers(docs.limit(0)).collect() == []


def test_numbers_in_groups(spark):
    """Numbers written in groups are found whole, also beside a seed; all are made up."""
    texts = [f"Please call me at +1 555 555-01{k:02d} today" for k in range(40)]
    numbers = ["555 123 4567", "(555) 123-4567", "555.123.4568", "555 (123) 4569", "5550123"]
    texts += [f"Please call me at {number} today" for number in numbers]
    texts += ["Please call me at 5550123 10.0.0.1 today", "It took 12 345 678 years", "1 " * 2_000, "(1) " * 2_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.s for r in find_identifiers(docs).orderBy("doc_id").select(span_text("spans").alias("s")).collect()]
    assert found[40:45] == [f"phone:18:{18 + len(number)}" for number in numbers]
    assert found[45:] == ["phone:18:25,ip:26:34", "", "", ""]


def test_learns_through_long_chains(spark):
    """Each place names values that the next one shares; all are made up."""
    texts = [f"Please call me at +1 555 555-01{k:02d} today" for k in range(20)]
    places = ["me at", "dial now", "ring us", "phone desk", "mobile no", "office line"]
    for k, (here, after) in enumerate(zip(places, places[1:])):
        for n in range(5):
            texts += [f"Please {here} 77{k}00{n} today", f"Please {after} 77{k}00{n} today"]
    texts.append("Please office line 9990001 today")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in find_identifiers(docs, confidence=0.01).select("doc_id", span_text("spans").alias("s")).collect()}
    assert found[len(texts) - 1] == "phone:19:26"
