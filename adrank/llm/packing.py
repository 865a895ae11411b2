"""Pack tokenised documents into fixed-length training sequences.

Each task packs the documents of its own input split in one pass: a piece
goes into the open sequence that it fills best, and only a fixed number of
sequences stay open.  Nothing is shuffled, so a repeated task packs alike.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adrank.llm.shingles import chunks, word_table

SEPARATOR = "<|endoftext|>"


class BestFit:
    """Bounded-space best fit: places pieces into at most ``open_bins`` open bins.

    ``free`` is a bitset with a bit for each amount of free space that some
    open bin has, so the tightest bin for a piece is one bit scan away.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.limit = capacity, open_bins
        self.free, self.open, self.made = 0, 0, 0
        self.bins: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """The bin for a piece and the piece's offset in it."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            space, number = self.capacity, self.made
            self.made += 1
        if space > length:
            self.bins.setdefault(space - length, []).append(number)
            self.free |= 1 << (space - length)
            self.open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        number = self.bins[space].pop()
        self.open -= 1
        if not self.bins[space]:
            self.free ^= 1 << space
        return number


class WordEncoder:
    """Encodes texts with a tokenizer that never joins tokens over white space.

    The tokenizer must also ignore the case of A-Z and part letters from
    other ASCII signs.  Then each distinct piece of text needs encoding only
    once.  Strings of special tokens within a text are ordinary text.
    """

    CACHED = 400_000
    _known: dict[str, dict[bytes, bytes]] = {}  # by tokenizer, kept between a process's tasks

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.plain, self.split = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.separator = self.split.token_to_id(SEPARATOR)
        self.known = self._known.setdefault(path, {})

    @staticmethod
    def letter_ends(data: np.ndarray) -> np.ndarray:
        """Where Latin letters meet other ASCII signs; "'" may belong to the letters after it."""
        letter = (data >= 97) & (data <= 122)
        # Two bytes hold a Latin letter with an accent: C3 and any but those of the signs × and ÷.
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
        letter[accented] = letter[accented + 1] = True
        sign = (data < 128) & (data != ord("'")) & ~letter
        cuts = np.zeros(len(data), bool)
        cuts[1:] = (letter[1:] & sign[:-1]) | (sign[1:] & letter[:-1])
        return cuts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and where each text's begin, closed by their number."""
        codes, distinct, bounds = word_table(texts, self.letter_ends)
        pieces = distinct.to_pylist()
        if len(self.known) > self.CACHED:
            self.known.clear()
        self._learn([piece for piece in pieces if piece not in self.known])
        found = [self.known[piece] for piece in pieces]
        ids = np.frombuffer(b"".join(found), "<u4")
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(lengths) - lengths
        each = lengths[codes] if len(codes) else np.zeros(0, np.int64)
        ends = np.append(0, np.cumsum(each))
        places = np.repeat(starts[codes] - ends[:-1], each) + np.arange(ends[-1]) if len(codes) else []
        return ids[np.asarray(places, np.int64)], ends[bounds]

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces: a-z by the model alone, most others in one call, parted by a special token."""
        letters = {piece for piece in pieces if piece.isalpha()}
        for piece in letters:
            ids = [token.id for token in self.plain.model.tokenize(piece.decode())]
            self.known[piece] = np.array(ids, "<u4").tobytes()
        pieces = [piece for piece in pieces if piece not in letters]
        simple = [piece for piece in pieces if b"|" not in piece]
        if simple:
            text = SEPARATOR.join(piece.decode() for piece in simple)
            ids = np.array(self.split.encode(text, add_special_tokens=False).ids, "<u4")
            ends = [*np.flatnonzero(ids == self.separator), len(ids)]
            for piece, start, end in zip(simple, [0, *(end + 1 for end in ends)], ends):
                self.known[piece] = ids[start:end].tobytes()
        for piece in pieces:
            if b"|" in piece:
                own = self.plain.encode(piece.decode(), add_special_tokens=False).ids
                self.known[piece] = np.array(own, "<u4").tobytes()


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   open_bins: int = 512, with_ids: bool = True) -> DataFrame:
    """Pack each document's token ids and a closing ``end_id`` into sequences.

    Returns a row per piece: doc_id, piece, start (ids before it), length,
    ids_crc32, sequence_id, offset (its place there) and, if ``with_ids``,
    token_ids.  Only documents over ``capacity`` ids are cut.  A null or empty
    text is one piece holding the closing id alone; rows that repeat an id are
    packed each for itself.  Other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer_path), BestFit(capacity, open_bins)
        first_sequence = TaskContext.get().partitionId() << 40
        for batch in chunks(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            rows, pieces = [], []
            for k in range(batch.num_rows):
                own = np.append(ids[bounds[k]:bounds[k + 1]], end_id).astype("<u4")
                for number, start in enumerate(range(0, len(own), capacity)):
                    piece = own[start:start + capacity]
                    sequence, offset = packer.place(len(piece))
                    rows.append((k, number, start, len(piece), zlib.crc32(piece.tobytes()),
                                 first_sequence + sequence, offset))
                    pieces.append(piece.view(np.int32))
            source, *columns = np.array(rows, np.int64).T
            arrays = [batch.column("doc_id").take(pa.array(source)), pa.array(columns[0], pa.int32()),
                      *map(pa.array, columns[1:])]
            if with_ids:
                arrays.append(pa.array(pieces, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
        *[T.StructField(name, T.LongType())
          for name in ("start", "length", "ids_crc32", "sequence_id", "offset")]])
    if with_ids:
        schema = schema.add("token_ids", T.ArrayType(T.IntegerType()))
    return docs.select("doc_id", "text").mapInArrow(pack, schema)
