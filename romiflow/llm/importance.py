"""Quality selection by importance resampling with hashed n-gram models.

Two bags of hashed n-grams are counted, one over target texts and one over all raw
texts. A text's log weight is the log ratio of its probabilities under both. Adding
Gumbel noise to the log weights and keeping the largest draws a sample without
replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romiflow.llm.words import Words, blocks, hash_words, windows

# Buckets of the n-gram models, and the count that smooths each.
BUCKETS, SMOOTHING = 10_000, 1.0
# Labelled target documents that the target model is counted on, chosen by a hash of their id.
MAX_TARGET_DOCS = 20_000


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every single token and token pair; punctuation counts as tokens."""
    pairs, at = windows(words, words.hashes, 2)
    doc = words.doc()
    return (np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([doc, doc[at]])


def ngram_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each bucket occurs over all texts; one row per bucket reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in blocks(batches, text_col):
            total += np.bincount(_buckets(hash_words(batch.column(0), punctuation=True))[0], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = texts.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def target_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", limit: int = MAX_TARGET_DOCS) -> DataFrame:
    """At most `limit` documents labelled 1; their ids are broadcast to the texts."""
    chosen = labels.where(F.col(label_col) == 1).select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(limit)
    return docs.join(F.broadcast(chosen), id_col, "left_semi")


def log_weights(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and log_weight of every whole text: how much likelier it is as target text than as raw text."""
    wanted, raw = (ngram_counts(x, text_col) + SMOOTHING for x in (target, docs))
    ratio = np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            bucket, doc = _buckets(hash_words(batch.column(1), punctuation=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.bincount(doc, ratio[bucket], batch.num_rows).astype(float))], [id_col, "log_weight"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, log_weight double")


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a double column: counts in ever narrower ranges, without sorting the rows."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / 1024
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(1023))
        counts = dict(rows.where(F.col(column).between(low, high)).groupBy(part).count().collect()) if width > 0 else {}
        inside = None
        for number in sorted(counts, reverse=True):
            if above + counts[number] >= k:
                inside = number
                break
            above += counts[number]
        if inside is None:
            break
        found = rows.where(F.col(column).between(low, high) & (part == inside)).agg(F.min(column), F.max(column)).first()
        if tuple(found) == (low, high):
            break
        low, high = found
    return low


def resample(docs: DataFrame, target: DataFrame, fraction: float, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draws `fraction` of the documents without replacement, in proportion to their importance weights.

    Columns: id, log_weight, sample_key (log weight plus Gumbel noise), for the drawn
    documents only. The noise depends on id and seed, so a repeated run draws the same.
    Texts without tokens, null ones too, have log weight 0. Rows that tie at the cut,
    such as repeated rows, are all drawn. An empty table gives no rows; other columns are ignored.
    """
    even = (F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = log_weights(docs, target, id_col, text_col).withColumn("sample_key", F.col("log_weight") - F.log(-F.log(even))).checkpoint()
    wanted = round(keyed.count() * fraction)
    return keyed.where(F.col("sample_key") >= kth_largest(keyed, "sample_key", wanted)) if wanted else keyed.limit(0)
