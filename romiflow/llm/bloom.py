"""Bloom filters of bounded size over 64-bit keys, built by Spark tasks and merged slice by slice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filter bits per row, and the largest filter (128 MB).
BITS_PER_ROW, MAX_BITS = 16, 1 << 30
# Bits of one slice of the filter, merged in one task.
SLICE = 1 << 16
# Rows noted before a task hands its bits on.
FLUSH = 1 << 20


def _bits(keys: np.ndarray, bits: int) -> np.ndarray:
    """Two filter positions for each 64-bit key."""
    return np.stack([keys & np.uint64(bits - 1), (keys >> np.uint64(32)) & np.uint64(bits - 1)])


def bloom_filter(keys: DataFrame, rows: int, twice: bool = False) -> np.ndarray:
    """Filter bits set by at least one row, or with `twice` by two, packed eight to a byte.

    `keys` has one column of 64-bit hashes. Tasks note the bits of their own rows, and
    one task per slice of the filter merges them; only the merged bits reach the driver.
    """
    bits = min(MAX_BITS, max(SLICE, 1 << int(np.ceil(np.log2(max(rows, 1) * BITS_PER_ROW)))))

    def noted(parts: list[np.ndarray]) -> pa.RecordBatch:
        at, times = np.unique(_bits(np.concatenate(parts), bits), return_counts=True)
        edges = np.flatnonzero(np.diff(at // np.uint64(SLICE), prepend=np.uint64(1 << 40)))
        low, out = (at % np.uint64(SLICE)).astype("<u2"), ([], [], [])
        for lo, hi in zip(edges, [*edges[1:], len(at)], strict=True):
            out[0].append(int(at[lo]) // SLICE)
            out[1].append(low[lo:hi].tobytes())
            out[2].append(low[lo:hi][times[lo:hi] > 1].tobytes())
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int32()), pa.array(out[1], pa.binary()), pa.array(out[2], pa.binary())], ["slice", "seen", "again"])

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            parts.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            held += len(parts[-1])
            if held >= FLUSH:
                yield noted(parts)
                parts, held = [], 0
        if held:
            yield noted(parts)

    def merge(group: pa.Table) -> pa.Table:
        positions = [np.frombuffer(b"".join(group[name].to_pylist()), "<u2") for name in ("seen", "again")]
        more = (np.bincount(positions[0], minlength=SLICE) > int(twice)) | (np.bincount(positions[1], minlength=SLICE) > 0)
        return pa.table({"slice": group["slice"][:1], "bits": pa.array([np.packbits(more).tobytes()])})

    out = np.zeros(bits // 8, np.uint8)
    notes = keys.mapInArrow(first_pass, "slice int, seen binary, again binary")
    # One job for all slices; an iterator over the rows would run one for each partition.
    for batch in notes.groupBy("slice").applyInArrow(merge, "slice int, bits binary").toArrow().to_batches():
        for at, merged in zip(batch["slice"].to_pylist(), batch["bits"], strict=True):
            out[at * SLICE // 8 :][: SLICE // 8] = np.frombuffer(merged.as_buffer(), np.uint8)
    return out


def possibly_in(keys: np.ndarray, filled: np.ndarray) -> np.ndarray:
    at = _bits(keys, len(filled) * 8)
    return (filled[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).all(axis=0)


def drop_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose id is not in `ids` (one column of distinct ids); null ids stay.

    Only rows that pass a Bloom filter of the ids are shuffled to be compared exactly.
    """
    ids = ids.toDF(id_col).checkpoint()
    filled = docs.sparkSession.sparkContext.broadcast(bloom_filter(ids.select(F.xxhash64(id_col)), ids.count()))
    keyed = docs.select("*", F.xxhash64(id_col).alias("id_key"))

    def rows(maybe: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).view(np.uint64)
                batch = batch.select(range(batch.num_columns - 1))
                yield batch.filter(pa.array(possibly_in(keys, filled.value) == maybe))

        return keyed.mapInArrow(run, docs.schema)

    return rows(False).unionByName(rows(True).join(ids, id_col, "left_anti"))
