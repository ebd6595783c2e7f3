"""Toxicity by multiple-instance learning: sentence scores, joined by noisy-or, learned from document labels.

A document is toxic if any of its sentences is: P(doc) = 1 - prod(1 - P(sentence)).
Sentences without any indicator of toxicity count once for the whole document, however
many there are, so that length alone makes no document toxic.
Only document labels are needed to fit the sentence model, and the fitted model then
points at the sentences that make a document toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romiflow.llm.words import Words, blocks, hash_words, prefixes, sentences

# Labelled documents used to fit the model, chosen by a hash of their id.
MAX_TRAINING_DOCS = 10_000
# Besides whole words, their first bytes are features, so that inflected forms count together.
STEMS = (4, 5, 6, 7)
# A feature is used if its log-likelihood gain over the base rate exceeds this: rare by chance among millions.
MIN_GAIN = 14.0
STEPS = 300
THRESHOLD = 0.3


@dataclass
class Model:
    """Weights of features by their 64-bit hash, ascending, and the score of a sentence without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> np.ndarray:
    """Feature hashes, one row per kind of feature and one column per word."""
    return np.concatenate([words.hashes[None], prefixes(words, STEMS)])


def _find(found: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Index in `features` (ascending) of each hash, -1 where it isn't there."""
    if not len(features):
        return np.full(found.shape, -1)
    table = np.zeros(1 << 16, bool)
    table[features & np.uint64(0xFFFF)] = True
    out, maybe = np.full(found.shape, -1), table[found & np.uint64(0xFFFF)]
    at = np.minimum(np.searchsorted(features, found[maybe]), len(features) - 1)
    out[maybe] = np.where(features[at] == found[maybe], at, -1)
    return out


def _indicators(samples: DataFrame) -> np.ndarray:
    """Features that occur in toxic documents far more often than the base rate explains."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = hash_words(batch.column(0))
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            features = _features(words)
            once = [np.unique(features[:, a:b]) for a, b in zip(words.first, words.first[1:], strict=False)]
            kinds, place = np.unique(np.concatenate(once), return_inverse=True)
            hits = np.bincount(place, np.repeat(toxic, [len(x) for x in once]), len(kinds))
            docs = np.bincount(place, minlength=len(kinds))
            yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(hits.astype(np.int64)), pa.array(docs)], ["feature", "toxic", "docs"])

    base = samples.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < base < 1:
        return np.zeros(0, np.uint64)
    rate = (F.col("toxic") + base) / (F.col("docs") + 1)
    gain = F.col("toxic") * F.log(rate / base) + (F.col("docs") - F.col("toxic")) * F.log((1 - rate) / (1 - base))
    counts = samples.mapInArrow(counted, "feature long, toxic long, docs long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
    chosen = counts.where((F.col("feature") != 0) & (rate > 2 * base) & (gain > MIN_GAIN)).select("feature").toArrow()
    return np.sort(chosen["feature"].to_numpy().view(np.uint64))


def fit(samples: DataFrame) -> Model:
    """Fits the sentence model to a bounded sample of distinct labelled texts (`training_sample`).

    Only sentences with an indicator feature and the number of other sentences reach the
    driver. Without both kinds of labels the model scores every text near 0.
    """
    samples = samples.checkpoint()
    features = _indicators(samples)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = hash_words(batch.column(0))
            starts, at = sentences(words), _find(_features(words), features)
            of_word = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words.starts))))
            rows = []
            for a, b in zip(words.first, words.first[1:], strict=False):
                kind, word = np.nonzero(at[:, a:b] >= 0)
                lo, hi = np.searchsorted(starts, [a, b])
                rows.append((at[kind, a + word].tolist(), (of_word[a + word] - lo).tolist(), int(hi - lo)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32()))] + [batch.column(1)],
                ["features", "sentences", "n_sentences", "label"],
            )

    rows = samples.mapInArrow(found, "features array<int>, sentences array<int>, n_sentences int, label int").where("n_sentences > 0").toArrow()
    labels = rows["label"].to_numpy() == 1
    weights, bias = np.zeros(len(features)), -9.0
    if not len(features) or labels.all():
        return Model(features, weights, -20.0)
    count = rows["n_sentences"].to_numpy()
    first = np.cumsum(count) - count
    hits = [np.array(x, np.int64) for x in rows["features"].to_pylist()]
    feature = np.concatenate(hits)
    sentence = np.concatenate([np.array(x, np.int64) + at for x, at in zip(rows["sentences"].to_pylist(), first, strict=True)]).astype(np.int64)
    doc = np.repeat(np.arange(len(labels)), count)
    balance = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())
    moment, scale = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, STEPS + 1):  # Adam on the likelihood of the documents' labels
        z = bias + np.bincount(sentence, weights[feature], len(doc))
        clean = np.logaddexp(0, bias) + np.add.reduceat(_excess(z, bias), first)  # -log P(no toxic sentence)
        pull = np.where(labels, -np.exp(-clean) / np.maximum(-np.expm1(-clean), 1e-9), 1.0) * balance
        slope = pull[doc] * _sigmoid(z)
        base = _sigmoid(bias) * (pull.sum() - pull @ count)
        gradient = np.append(np.bincount(feature, slope[sentence], len(features)) + 1e-5 * weights, slope.sum() + base)
        moment += 0.1 * (gradient - moment)
        scale += 0.01 * (gradient**2 - scale)
        change = 0.2 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
        weights, bias = np.maximum(weights - change[:-1], 0), min(bias - change[-1], -7.0)
    return Model(features, weights, float(bias))


def _excess(z: np.ndarray, bias: float) -> np.ndarray:
    """What sentences add to -log P(no toxic sentence) beyond one without any feature."""
    return np.where(z > bias, np.logaddexp(0, z) - np.logaddexp(0, bias), 0.0)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", limit: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Distinct texts and labels of at most `limit` labelled documents; the few chosen labels are broadcast to the texts."""
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(limit)
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    return texts.groupBy("text").agg(F.max("label").cast("int").alias("label"))


def _scores(texts: pa.Array, model: Model) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray]:
    """Document scores, then words, sentence starts and sentence scores."""
    words = hash_words(texts)
    starts, at = sentences(words), _find(_features(words), model.features)
    value = np.append(model.weights, 0.0)[at].sum(axis=0)
    z = model.bias + (np.add.reduceat(value, starts) if len(starts) else value)
    clean = np.concatenate([[0], np.cumsum(_excess(z, model.bias))])
    cuts = np.searchsorted(starts, words.first)
    base = np.where(words.counts() > 0, np.logaddexp(0, model.bias), 0.0)
    return -np.expm1(-(base + clean[cuts[1:]] - clean[cuts[:-1]])), words, starts, _sigmoid(z)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Score (0 to 1) of every whole text, and the sentences that score at least `threshold` by themselves.

    Columns: id, score, toxic_sentences (array of start and end in UTF-8 bytes, and
    score). Texts without words, null and empty ones too, score 0. Repeated rows are
    scored each; an empty table gives no rows; other columns are ignored.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            total, words, starts, each = _scores(batch.column(1), model)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            ends = np.append(starts[1:], len(words.starts)) - 1
            for k in np.flatnonzero(each >= threshold):
                doc = int(np.searchsorted(words.first, starts[k], side="right")) - 1
                at = words.text_starts[doc]
                found[doc].append({"start": int(words.starts[starts[k]] - at), "end": int(words.ends[ends[k]] - at), "score": float(each[k])})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total), pa.array(found, span)], [id_col, "score", "toxic_sentences"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double, toxic_sentences array<struct<start:long,end:long,score:double>>")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below `threshold`, all columns kept."""
    where = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            yield batch.filter(pa.array(_scores(batch.column(where), model)[0] < threshold))

    return docs.mapInArrow(run, docs.schema)
