"""Turn conversations into token ids with a loss mask.

A turn becomes ``<|turn|>role<|text|>text<|end|>``.  Role and text are encoded
apart from each other and the reserved ids of the three marks are put between
them, so no token ever crosses a border.  Control strings inside a role or a
text are escaped by a backslash after their first character, and backslashes
are doubled, so the original can be read back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Strings that common chat templates give a meaning.
CONTROL = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def load_tokenizer(path: str):
    """A lossless byte-level tokenizer and the first of the ids reserved for MARKS."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, tokenizer.get_vocab_size(with_added_tokens=True)


def format_turns(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every turn: conv_id, turn, token_ids and loss_mask, with the role and text.

    The mask covers the text of assistant turns.  Joined in the order of turn, role and
    text, the turns of a conversation are its training sequence.  A null role
    or text counts as empty; repeated rows are turns of their own; other
    columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, reserved = load_tokenizer(tokenizer_path)
        for batch in batches:
            segments = [escape(value) for pair in zip(batch.column("role").to_pylist(),
                                                      batch.column("text").to_pylist()) for value in pair]
            encoded = [e.ids for e in tokenizer.encode_batch(segments, add_special_tokens=False)]
            ids, masks = [], []
            for k, role in enumerate(batch.column("role").to_pylist()):
                parts = [[reserved], encoded[2 * k], [reserved + 1], encoded[2 * k + 1], [reserved + 2]]
                ends = np.cumsum([len(part) for part in parts])
                edges = np.zeros(ends[-1] + 1, np.int8)
                if role == "assistant":
                    edges[ends[2]] += 1
                    edges[ends[3]] -= 1
                ids.append(np.concatenate(parts).astype(np.int32))
                masks.append(np.cumsum(edges[:-1]).astype(bool))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                schema.names)

    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([*turns.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("loss_mask", T.ArrayType(T.BooleanType()))])
    return turns.mapInArrow(encode, schema)


class _Digest:
    """Reads one conversation back from its ids, turn by turn, in bounded memory."""

    def __init__(self):
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, tokenizer, reserved: int, ids: np.ndarray, mask: np.ndarray) -> None:
        decode = lambda part: tokenizer.decode(part.tolist(), skip_special_tokens=False)
        start, middle, end = np.flatnonzero(ids >= reserved)
        role, text = decode(ids[start + 1:middle]), decode(ids[middle + 1:end])
        self.turns += 1
        self.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        learned = unescape(decode(ids[mask]))
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.formatted_chars += len(role) + len(text) + sum(map(len, MARKS))


def read_back(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Check formatted conversations by decoding their ids: a row of digests for each.

    The turns of a conversation pass through one task in order, but only one
    batch of them is in memory at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, reserved = load_tokenizer(tokenizer_path)
        current, digest = None, None

        def row() -> pa.RecordBatch:
            values = [current, digest.turns, digest.all.hexdigest(), digest.loss_chars,
                      digest.loss.hexdigest(), digest.formatted_chars]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, [id_type, *types])], schema.names)

        for batch in batches:
            id_type = batch.column("conv_id").type
            for conv_id, ids, mask in zip(batch.column("conv_id").to_pylist(), batch.column("token_ids"),
                                          batch.column("loss_mask")):
                if digest is None or conv_id != current:
                    if digest:
                        yield row()
                    current, digest = conv_id, _Digest()
                digest.add(tokenizer, reserved, ids.values.to_numpy(),
                           mask.values.to_numpy(zero_copy_only=False))
        if digest:
            yield row()

    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = T.StructType([turns.schema["conv_id"], T.StructField("n_turns", T.LongType()),
                           T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
                           T.StructField("loss_sha256", T.StringType()),
                           T.StructField("formatted_chars", T.LongType())])
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "token_ids", "loss_mask").mapInArrow(read, schema)
