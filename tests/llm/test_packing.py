"""Packing: ids equal the tokenizer's, pieces join to their texts, sequences have no gap."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from adrank.llm.packing import BestFit, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark):
    rng = random.Random(4)
    # Made-up texts, with odd white space, combining accents and a special token's string.
    parts = ["Hello", "it's", " ", "\n", " ", "é", "É", "́x", "日本語", "12,5", "\x0b", "<|endoftext|>",
             "a<|endoftext|>b", "\U0001f600", "\t", " don't ", "\x1c", ".", "x'", "S", "9", "\u201d", "&&&", "×", "ß.", "ñ"]
    texts = [None, "", " "] + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(80)]
    docs = spark.createDataFrame([(k, text, k) for k, text in enumerate(texts)] + [(5, "again", 0)],
                                 "doc_id long, text string, piece int").repartition(3)
    rows = pack_documents(docs, PATH, capacity=32, open_bins=4).collect()
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    expected = sorted([(k, [*plain.encode(text or "", add_special_tokens=False).ids, 0]) for k, text in enumerate(texts)]
                      + [(5, [*plain.encode("again", add_special_tokens=False).ids, 0])])
    joined = []
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece > 0 or r.token_ids != expected[-1][1])):
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        assert row.length == len(row.token_ids) and row.start == 32 * row.piece
    for doc_id in range(len(texts)):
        if doc_id != 5:
            own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
            joined.append((doc_id, [i for r in own for i in r.token_ids]))
    assert joined == [x for x in expected if x[0] != 5]
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in expected)
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 32
    assert pack_documents(docs.limit(0), PATH).collect() == []


def test_best_fit_takes_the_tightest_bin_and_closes_the_fullest():
    packer = BestFit(10, 2)
    assert [packer.place(n) for n in (6, 8, 2, 4)] == [(0, 0), (1, 0), (1, 8), (0, 6)]
    assert [packer.place(n) for n in (7, 6, 9, 3, 4)] == [(2, 0), (3, 0), (4, 0), (3, 6), (5, 0)]
