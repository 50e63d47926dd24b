"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Words are maximal runs of bytes other than the ASCII white space characters
space, tab, line feed, vertical tab, form feed and carriage return. Since
UTF-8 never uses those bytes inside another character, splitting bytes equals
splitting characters. Work arrays stay small: text is hashed a chunk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FOLD = LOWER.copy()
FOLD[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES[SPACE] = 0
LOWER_VALUES = BYTE_VALUES[LOWER]
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
CHUNK = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` text bytes each; a longer row stands alone."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    first, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if total and total + n > limit:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += n
    if first < len(sizes):
        yield batch.slice(first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more entry ends the last); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _bounds(data: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~SPACE[data]
    before = np.empty(len(data), bool)
    before[:1] = True
    np.logical_not(inside[:-1], out=before[1:])
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = True
    np.logical_not(inside[1:], out=after[:-1])
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends


def words_of(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the word hashes, the byte bounds of each word in the joined texts
    (starts, ends), and the number of the first word of each text (one more
    entry gives the total).
    """
    data, offsets = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    table, weights = LOWER_VALUES if lower else BYTE_VALUES, powers(BASE, 4096)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        to = min(at + CHUNK, len(data))
        while to < len(data) and not (edge[to] or SPACE[data[to]]):
            stop = min(to + 4096, len(data))
            cut = np.flatnonzero(edge[to:stop] | SPACE[data[to:stop]])
            to = to + int(cut[0]) if len(cut) else stop
        part = data[at:to]
        s, e = _bounds(part, edge[at : to + 1])
        if len(s):
            size = np.diff(s, append=len(part))
            position = np.arange(s[0], len(part), dtype=np.int64) - np.repeat(s, size)
            values = table[part[s[0] :]]
            values *= weights[position] if len(weights) >= int(size.max()) else powers(BASE, int(size.max()))[position]
            hashes.append(mix(np.add.reduceat(values, s - s[0]) + (e - s).astype(np.uint64)))
            starts.append(s + at)
            ends.append(e + at)
        at = to
    if not hashes:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    begin = np.concatenate(starts)
    return np.concatenate(hashes), begin, np.concatenate(ends), np.searchsorted(begin, offsets)


def folded(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and ASCII punctuation as spaces."""
    data, offsets = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(FOLD[data].tobytes()))


def runs_of(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` successive words, by the position of its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for word in range(length):
        out *= STEP
        out += words[word : word + n]
    return mix(out)


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values, by the position of the first."""
    have = 1
    while have < width:
        more = min(have, width - have)
        values = np.minimum(values[: len(values) - more], values[more:])
        have += more
    return values


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a shorter text is one shingle, one without words has none."""
    if not len(words):
        return words
    if len(words) < length:
        return runs_of(words, len(words)) ^ np.uint64(len(words))
    return np.unique(runs_of(words, length))
