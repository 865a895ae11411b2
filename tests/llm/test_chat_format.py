"""Chat formatting: an exact round trip over made-up conversations full of control strings."""

import hashlib
import os
import random

from hypothesis import given
from hypothesis import strategies as st

from adrank.llm import chat_format as cf

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@given(st.lists(st.sampled_from([*cf.CONTROL, "\\", "<", "|", "[", "\\\\", "a", "é"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert cf.unescape(cf.escape(text)) == text
    assert not any(mark in cf.escape(text) for mark in cf.CONTROL)


def test_round_trip(spark):
    rng = random.Random(3)
    parts = [*cf.CONTROL, "\\", "hello ", "\n", "日本", "\U0001f600", "  ", "é"]
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", "<|end|>", None]),
             rng.choice([None, "", "".join(rng.choice(parts) for _ in range(rng.randrange(30)))]), 1)
            for conv in [None, 1, 2, 3] for turn in range(rng.randrange(1, 9))]
    rows += [(3, 0, "assistant", "again", 1)] * 2 + [(3, None, "user", "no turn", 2)]  # ties and a null turn
    conversations = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, token_ids int").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in cf.read_back(cf.format_turns(conversations, PATH), PATH).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in [None, 1, 2, 3]:
        turns = sorted(((-1 if t is None else t), r or "", x or "") for c, t, r, x, _ in rows if c == conv)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        formatted = "".join(f"<|turn|>{cf.escape(r)}<|text|>{cf.escape(x)}<|end|>" for _, r, x in turns)
        assert found[conv] == (len(turns), sha("".join(f"{r}\n{x}\n" for _, r, x in turns)), len(loss),
                               sha(loss), len(formatted))
    assert len(found) == 4
    assert cf.read_back(cf.format_turns(conversations.limit(0), PATH), PATH).collect() == []
