"""Quality rules against plain Python on made-up texts."""

import math
import random
import re
from collections import Counter

from adrank.llm.quality_rules import quality_verdicts


def measures(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    repeated = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_and_ratio(spark):
    rng = random.Random(2)
    texts = [None, "", "\n \n", "  x", "same line\nsame line\n\n same line", "a b c d e " * 4 + "f"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "é|", "# "]) for _ in range(rng.randrange(90))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    trusted = spark.createDataFrame([(k,) for k in range(5, 30)], "doc_id long")
    rows = quality_verdicts(docs, trusted, min_docs=3, avoided=-0.1).orderBy("doc_id").collect()
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    holding = Counter(word for words in split for word in set(words))  # so few words share no bucket
    known = {word for word, n in holding.items() if n >= 3}
    assert known and known != set(holding)
    count = lambda part: Counter(word for words in part for word in set(words) & known)
    raw, target, used = count(split), count(split[5:30]), len(known)
    weight = {x: math.log((target[x] + 1) / (target.total() + used) * (raw.total() + used) / (raw[x] + 1)) for x in raw}
    for row, text, w in zip(rows, texts, split, strict=True):
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == measures(text)
        assert row.base_failed == (row.n_words < 10 or row.n_repeat_words > 0.2 * row.n_words)
        assert math.isclose(row.log_ratio, sum(weight.get(x, 0) for x in w) / max(1, len(w)), abs_tol=1e-5)
        avoided = sum(weight[x] for x in set(w) & known if weight[x] < -0.1) / max(1, len(w) / 100) ** 0.6
        assert math.isclose(row.avoided_ratio, avoided, abs_tol=1e-5)
        assert row.kept == (not row.base_failed and row.log_ratio >= -0.3 and row.avoided_ratio >= -3)
    assert any(row.avoided_ratio < 0 for row in rows)


def made_up_texts(rng, number, words):
    return [" ".join(rng.choice(["the", "sea", "was", "calm", "and", "grey", f"w{rng.randrange(10**5)}"])
                     for _ in range(words)) for _ in range(number)]


def test_words_that_trusted_texts_avoid(spark):
    """Two insults tell together what one of them, repeated, does not."""
    texts = made_up_texts(random.Random(4), 400, 60)
    rude = set(range(380, 400))
    texts = [f"{text} blockhead numskull" if k in rude else text for k, text in enumerate(texts)]
    texts[379] += " blockhead" * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = spark.createDataFrame([(k,) for k in range(200)], "doc_id long")
    verdicts = quality_verdicts(docs, trusted, max_repeat_percent=100)
    assert {r.doc_id for r in verdicts.where("not kept").collect()} == rude


def test_long_clean_texts_are_not_rejected_for_their_length(spark):
    """Unseen texts of 3,000 words, among words so rare that trusted texts lack many of them by chance."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(20_000)]
    texts = [" ".join(rng.choices(vocabulary, k=3_000 if k % 2 else 50)) for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = spark.createDataFrame([(k,) for k in range(60)], "doc_id long")
    lost = quality_verdicts(docs, trusted, max_repeat_percent=100).where("not kept and doc_id >= 60").count()
    assert lost <= 6


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "w " * 3, 5), (1, "w " * 3, 5), (None, None, None)],
                                 "doc_id long, text string, gram int")
    nobody = spark.createDataFrame([], "doc_id long")
    for width in (1, 2):
        rows = quality_verdicts(docs, nobody, width=width).collect()
        assert sorted((r.n_words, r.log_ratio, r.kept) for r in rows) == [(0, 0, False), (3, 0, False), (3, 0, False)]
        assert quality_verdicts(docs.limit(0), nobody, width=width).collect() == []
