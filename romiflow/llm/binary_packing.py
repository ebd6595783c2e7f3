"""Splits tokenized documents into training sequences whose lengths are powers of two.

A document of 11 tokens becomes sequences of 8, 2 and 1. So no sequence crosses two
documents, none needs padding, and sequences of one length can be trained in one batch.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from romiflow.llm.tokens import encoder

# Pieces numbered together in one task.
GROUP_PIECES = 200_000


def binary_pieces(total: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: the longest ones, then each power of two in the rest, larger first."""
    pieces = [(at, longest) for at in range(0, total - longest + 1, longest)]
    at, size = len(pieces) * longest, longest
    while size := size >> 1:
        if total & size:
            pieces.append((at, size))
            at += size
    return pieces


def piece_bound(docs: DataFrame, longest: int, text_col: str) -> int:
    """At least as many pieces as `docs` can give: a token has one byte or more."""
    count, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    return count * longest.bit_length() + size // longest


def binary_sequences(
    docs: DataFrame,
    longest: int = 4096,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    batch_tokens: int = 1 << 19,
    with_tokens: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per training sequence: a piece of one document, whose length is a power of two up to `longest`.

    Columns: the document's id, start, length, ids_crc32 (of the little-endian 32-bit ids), doc_tokens (with
    the closing `end_id`), sequence_id, offset (always 0), batch_id and, if wanted, tokens. Sequences of a batch
    have one length and `batch_tokens` tokens together, less where a bucket ends. Sequences are dealt into groups
    by a hash of id, start and checksum and numbered by length within each, so a batch mixes documents and a lost
    task repeats the same numbers.

    Null or empty text gives one sequence that holds only the closing id; a null id is kept; every repeated row
    gives its own sequences; an empty table gives no rows; other columns are ignored.
    """
    if longest & (longest - 1) or batch_tokens % longest:
        raise ValueError("longest must be a power of two, and batch_tokens a multiple of it")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file), np.array([end_id], "<u4")
        for batch in batches:
            rows, tokens = [], [end[:0]]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.concatenate([encode(text.as_py()), end])
                data = memoryview(ids.tobytes())
                rows += [(doc, at, n, zlib.crc32(data[4 * at : 4 * (at + n)]), len(ids)) for at, n in binary_pieces(len(ids), longest)]
                if with_tokens:
                    tokens.append(ids)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [batch.schema.field(0).type, *[pa.int64()] * 4], strict=True)] if rows else []
            if not columns:
                continue
            if with_tokens:
                ends = np.cumsum([0, *columns[2].to_pylist()])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names + ["tokens"] * with_tokens)

    schema = f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", tokens array<int>" * with_tokens
    pieces = docs.select(id_col, text_col).mapInArrow(run, schema)
    groups = piece_bound(docs, longest, text_col) // GROUP_PIECES + 1
    deal = F.xxhash64(id_col, "start", "ids_crc32")
    dealt = pieces.withColumn("bucket", F.pmod(deal, F.lit(groups)) * longest.bit_length() + F.log2("length").cast("long"))
    number = F.row_number().over(Window.partitionBy("bucket").orderBy(deal, id_col, "start")) - 1
    first = F.shiftleft("bucket", 32)
    return dealt.withColumn("number", number).select(
        *names,
        (first + F.col("number")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        (first + F.expr(f"number div ({batch_tokens} div length)")).alias("batch_id"),
        *["tokens"] * with_tokens,
    )
