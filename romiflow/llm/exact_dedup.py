"""Exact deduplication: a two-pass Bloom filter finds possibly repeated texts, and only their rows shuffle.

The first pass notes which filter bits are set by more than one row. A text can only
have a copy if all its bits are; every other row passes straight through the second
pass. The filter has a fixed upper size. Beyond it more unique rows are taken for
possible copies and shuffled, and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romiflow.llm.bloom import bloom_filter, possibly_in
from romiflow.llm.skew import join_groups
from romiflow.llm.words import blocks

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def normalized(text: str | None) -> bytes:
    """UTF-8 of a text without ASCII white space; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)


def _keys(texts: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(normalized(t.as_py())) for t in texts], np.uint64)


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: the id that stays of its equal texts, how many there are, and whether it stays itself.

    Columns: id, keep_id, group_size, kept, text_sha256. Of equal texts the one with
    the most characters stays, then the smallest id (null first). Null text equals empty text. Rows
    that repeat both id and text are one document: they are counted each and kept alike.
    An empty table gives no rows; other columns are ignored.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            texts = batch.column(1).to_pylist()
            digests = [hashlib.sha256(normalized(t)).digest() for t in texts]
            keys = np.frombuffer(b"".join(d[:8] for d in digests), "<i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t or "") for t in texts], pa.int64()), pa.array(digests, pa.binary()), pa.array(keys)],
                ["id", "n_chars", "digest", "key"],
            )

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(id_col, text_col).mapInArrow(prints, f"id {kind}, n_chars long, digest binary, key long").checkpoint()
    total = rows.count()
    filled = rows.sparkSession.sparkContext.broadcast(bloom_filter(rows.select("key"), total, twice=True))

    def second_pass(maybe: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(3).to_numpy(zero_copy_only=False).view(np.uint64)
                yield batch.filter(pa.array(possibly_in(keys, filled.value) == maybe))

        return rows.mapInArrow(run, rows.schema)

    unique = second_pass(False).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    maybe = second_pass(True)
    best = F.min(F.struct((-F.col("n_chars")).alias("fewer"), F.col("id").alias("keep_id")))
    groups = maybe.groupBy("digest").agg(F.count("*").alias("group_size"), best.alias("best"))
    joined = join_groups(maybe, groups, "digest", "group_size", total)
    kept = F.col("id").eqNullSafe(F.col("best.keep_id")) & (F.col("n_chars") == -F.col("best.fewer"))
    joined = joined.select("id", "best.keep_id", "group_size", kept.alias("kept"), "digest")
    return unique.unionByName(joined).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` without repeated texts, all columns kept; which copy stays is as in `duplicate_report`.

    Exactly one row stays for each text, also among rows that repeat an id. Unique rows are not shuffled.
    """

    def text_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_keys(batch.column(0)).view(np.int64))], ["key"])

    filled = docs.sparkSession.sparkContext.broadcast(bloom_filter(docs.select(text_col).mapInArrow(text_keys, "key long"), docs.count(), twice=True))
    where = docs.columns.index(text_col)

    def second_pass(maybe: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(possibly_in(_keys(batch.column(where)), filled.value) == maybe))

        return docs.mapInArrow(run, docs.schema)

    text = F.coalesce(text_col, F.lit(""))
    row = F.struct((-F.char_length(text)).alias("fewer"), F.col(id_col).alias("id"), F.struct("*").alias("row"))
    bare = F.translate(text, WHITE_SPACE.decode(), "")
    copies = second_pass(True).select(F.sha2(bare, 256).alias("digest"), row.alias("best")).groupBy("digest").agg(F.min("best").alias("best"))
    return second_pass(False).unionByName(copies.select("best.row.*"))
