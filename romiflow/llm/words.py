"""Words of whole texts as 64-bit hashes, computed with numpy over the UTF-8 bytes of an Arrow column.

A word is a run of letters and digits: A-Z (lower-cased), a-z, 0-9 and every
character outside ASCII. Optionally runs of punctuation count as tokens too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession

# Bytes hashed in one numpy step; the working arrays hold about 32 bytes for each.
STEP = 1 << 18
# Bytes of text taken from a record batch at a time (a longer text comes alone).
BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the whole result."""
    x = np.asarray(x, np.uint64).copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _classes(punctuation: bool) -> np.ndarray:
    """Per byte: 1 in words, 2 in punctuation where that counts, 0 for separators."""
    out = np.zeros(256, np.uint8)
    if punctuation:
        out[33:127] = 2
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        out[ord(first) : ord(last) + 1] = 1
    out[128:] = 1
    return out


_CLASS = {flag: _classes(flag) for flag in (False, True)}
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]
_PLACE = mix(np.arange(1000, 1001 + STEP, dtype=np.uint64)) | np.uint64(1)

_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class Words:
    """Words of several texts: byte ranges in `data`, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # words of text i: first[i] to first[i + 1]
    text_starts: np.ndarray  # byte position of each text in data, and the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each text's start; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, punctuation: bool = False) -> Words:
    data, at = text_bytes(column)
    kind = _CLASS[punctuation][data]
    new = np.ones(len(data) + 1, bool)  # where a run begins: another class, or another text
    new[1:-1] = kind[1:] != kind[:-1]
    new[at] = True
    edges = np.flatnonzero(new)
    keep = kind[edges[:-1]] > 0 if len(data) else np.zeros(0, bool)
    starts, ends = edges[:-1][keep], edges[1:][keep]
    return Words(data, starts, ends, _hash_ranges(data, kind, starts, ends), np.searchsorted(starts, at), at)


def _hash_ranges(data: np.ndarray, kind: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        a = starts[i]
        j = max(int(np.searchsorted(ends, a + STEP, side="right")), i + 1)
        if ends[i] - a > STEP:  # one run longer than a step
            out[i] = xxhash.xxh3_64_intdigest(bytes(data[a : ends[i]]).lower())
            i += 1
            continue
        b, s = ends[j - 1], starts[i:j] - a
        value = _BYTE[data[a:b]]
        value[kind[a:b] == 0] = 0
        value *= _PLACE[np.arange(b - a) - np.repeat(s, np.diff(np.append(s, b - a)))]
        out[i:j] = np.add.reduceat(value, s)
        i = j
    return mix(out)


def small_batches(spark: SparkSession) -> None:
    """Bounds the Arrow batches of a session by bytes, since texts are long and each worker holds a few batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about BLOCK bytes of text, so that working memory doesn't follow batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = text_bytes(batch.column(batch.schema.get_field_index(text)))[1]
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + BLOCK, side="right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words inside one text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    doc = words.doc()
    inside = np.flatnonzero(doc[:n] == doc[size - 1 :])
    return mix(total[inside]), inside


def prefixes(words: Words, sizes: tuple[int, ...]) -> np.ndarray:
    """Hashes of every word's first bytes, one row for each size; 0 where the word is not longer."""
    out, total = np.zeros((len(sizes), len(words.starts)), np.uint64), np.zeros(len(words.starts), np.uint64)
    length = words.ends - words.starts
    for k in range(max(sizes)):
        longer = length > k
        total[longer] += _BYTE[words.data[words.starts[longer] + k]] * _PLACE[k]
        if k + 1 in sizes:
            out[sizes.index(k + 1)] = np.where(length > k + 1, mix(total + np.uint64(k + 1)), 0)
    return out


def sentences(words: Words) -> np.ndarray:
    """Index of the first word of every sentence; a sentence ends at . ! ? or a line end."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    ends = np.concatenate([[0], np.cumsum(_ENDS[words.data], dtype=np.int32)])
    new = np.ones(len(words.starts), bool)
    new[1:] = ends[words.starts[1:]] != ends[words.ends[:-1]]
    new[words.first[:-1][words.counts() > 0]] = True
    return np.flatnonzero(new)
