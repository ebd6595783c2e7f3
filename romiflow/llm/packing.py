"""Packs tokenized documents into fixed-length training sequences with the best-two-fit heuristic."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romiflow.llm.tokens import encoder

# Pieces packed together in one task: enough for full sequences, small enough for any executor.
GROUP_PIECES = 20_000
PIECES = "piece int, start long, length long, ids_crc32 long"


def encode(text: str | None, tokenizer_file: str) -> bytes:
    """Token ids of a whole text, then the closing id 0, as little-endian unsigned 32-bit numbers."""
    return encoder(tokenizer_file)(text).tobytes() + bytes(4)


def cut(total: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, the shorter rest in front."""
    head = total % size
    return ([(0, head)] if head else []) + [(at, size) for at in range(head, total, size)]


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document: id, piece number, start, length and checksum of its ids."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = memoryview(encode(text.as_py(), tokenizer_file))
                rows += [
                    (doc.as_py(), k, at, n, zlib.crc32(ids[4 * at : 4 * (at + n)]))
                    for k, (at, n) in enumerate(cut(len(ids) // 4, size))
                ]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                [id_col, "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {PIECES}")


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every length (each at most `size`).

    A bin takes the largest piece that fits until none does. Then its smallest
    piece is given back if two smaller unpacked pieces fill its place and the gap better.
    """
    order = np.argsort(lengths, kind="stable")
    sizes = lengths[order]
    left = np.bincount(lengths, minlength=size + 1)  # unpacked pieces by length
    top = np.searchsorted(sizes, np.arange(size + 1), side="right")  # order[top[s] - 1] is the next of length s
    values = np.arange(size + 1)

    def fits() -> np.ndarray:
        return np.maximum.accumulate(np.where(left > 0, values, 0))  # largest unpacked length up to each gap

    below, bins, offsets, number = fits(), np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def change(length: int, by: int) -> None:
        nonlocal below
        left[length] += by
        if left[length] == (by > 0):
            below = fits()

    while below[size]:
        taken, gap = [], size
        while fit := int(below[gap]):
            taken.append(fit)
            gap -= fit
            change(fit, -1)
        if gap and len(taken) > 1:
            smallest = taken[-1]
            room = gap + smallest
            first = np.flatnonzero(left[: room // 2 + 1])
            second = below[room - first]
            second = np.where((second == first) & (left[first] < 2), 0, second)
            if len(first) and (best := int(np.argmax(np.where(second > 0, first + second, 0)))) >= 0 and second[best]:
                a, b = int(first[best]), int(second[best])
                if a + b > smallest:
                    change(a, -1)
                    change(b, -1)
                    change(smallest, 1)
                    taken[-1:] = [b, a]
        at = 0
        for length in taken:
            pass_to = order[top[length] - 1]
            top[length] -= 1
            bins[pass_to], offsets[pass_to] = number, at
            at += length
        number += 1
    return bins, offsets


def pack(docs: DataFrame, size: int = 2048, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs whole documents into sequences of at most `size` tokens.

    Returns one row per piece: id, piece, start, length, ids_crc32, sequence_id and
    offset. Only documents longer than a sequence are cut. Pieces are dealt evenly
    into groups by a hash of id and piece number, and each group is packed by itself,
    so no key can grow a group and a lost task repeats the same packing.

    Null or empty text gives one piece that holds only the closing id; a null id is
    kept; repeated rows are packed once each; ties in length go by id, piece and
    checksum; an empty table gives no rows; other columns are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, tokenizer_file, size, id_col, text_col)
    # A token has one byte or more, so this is at least the number of pieces.
    count, bytes_all = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    groups = (count + bytes_all // size) // GROUP_PIECES + 1

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("length", id_col, "piece", "ids_crc32")])
        bins, offsets = best_two_fit(group["length"].to_numpy(), size)
        sequence = group["pack_group"].to_numpy() * (1 << 32) + bins
        group = group.drop_columns("pack_group").append_column("sequence_id", pa.array(sequence))
        return group.append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(groups)))
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return dealt.groupBy("pack_group").applyInArrow(run, f"`{id_col}` {kind}, {PIECES}, sequence_id long, offset long")
