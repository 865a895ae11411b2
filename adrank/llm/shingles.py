"""Word shingles of Arrow text batches, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_GAPS = np.zeros(256, bool)
_GAPS[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 4 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array and where each text begins and the last ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def word_table(texts: pa.Array, cut: Callable | None = None) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts at white space, with A-Z in lower case.

    ``cut`` may name further cuts: given the bytes, it marks those before
    which a word ends.  Returns the code of every word, the distinct words (binary), and the
    position of each text's first word, closed by the number of words.
    """
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    word = ~_GAPS[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    if cut and len(data):
        here = cut(data) & word
        here[0] = False
        here[1:] &= word[:-1]
        first |= here
        last[:-1] |= here[1:]
    filled = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads], last[tails] = word[heads], word[tails]
    starts = np.flatnonzero(first)
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(np.flatnonzero(last) - starts + 1, out=offsets[1:])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[word])])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` lower-cased words, sorted.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    codes, distinct, bounds = word_table(texts)
    names = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()), np.uint64,
                        len(distinct))
    hashes = names[codes] if len(codes) else np.zeros(0, np.uint64)

    def join(parts: list[np.ndarray]) -> np.ndarray:
        joined = np.full(len(parts[0]), len(parts), np.uint64)
        for part in parts:
            joined = mix(joined * _MULTIPLIER + part)
        return joined.view(np.int64)

    windows = max(0, len(hashes) - width + 1)
    joined = join([hashes[k:k + windows] for k in range(width)])
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= width:
            sets.append(np.unique(joined[start:end - width + 1]))
        elif end > start:
            sets.append(join([hashes[k:k + 1] for k in range(start, end)]))
        else:
            sets.append(np.zeros(0, np.int64))
    return sets


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a chunk holds about CHUNK_BYTES of ``column``, or one row."""
    for batch in batches:
        ends = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + CHUNK_BYTES
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
