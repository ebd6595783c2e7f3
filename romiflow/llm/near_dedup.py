"""Near-duplicate documents by Order MinHash, verified by banded alignment.

Texts are sequences of overlapping five-word shingles, each labelled with its
occurrence number. A sketch takes the few smallest shingles under a random hash and
keeps them in text order, so two texts agree on it only if they share these shingles
in the same order. Texts that agree on any sketch are compared by an alignment whose
band is as wide as the wanted similarity permits. Where many texts share a long passage,
sketches say little; there the rarest shingles of each text show which pairs can be alike.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romiflow.llm.bloom import drop_ids
from romiflow.llm.components import connected_components, joined_components
from romiflow.llm.skew import join_groups
from romiflow.llm.words import blocks, hash_words, mix

SHINGLE = 5
SIMILARITY = 0.8
# Sketches per text, and shingles in each: a pair at 0.8 agrees on one of 16 with a chance of 0.9997.
SKETCHES, DRAWN = 16, 4
# Members that a bucket's texts are compared with where one was not enough.
CENTERS = 3
# Counters of how common shingles are: in one slice, merged in one task, and in all (one byte each).
SLICE, MAX_COUNTERS = 1 << 16, 1 << 24

_SEEDS = mix(np.arange(7, 7 + SKETCHES, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's shingles in order, made distinct by their occurrence number; shorter texts are one shingle."""
    size = min(SHINGLE, len(words))
    n = len(words) - size + 1 if size else 0
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    out = mix(out)
    order = np.argsort(out, kind="stable")
    same = np.flatnonzero(out[order][1:] == out[order][:-1]) + 1
    if len(same):
        place = np.arange(n)
        first = place.copy()
        first[same] = 0
        again = np.zeros(n, np.uint64)
        again[order] = place - np.maximum.accumulate(first)
        out = np.where(again > 0, mix(out + again), out)
    return out


def sketches(shingles: np.ndarray) -> np.ndarray:
    """One hash per sketch: its smallest shingles, in text order."""
    out = np.empty(SKETCHES, np.uint64)
    drawn = min(DRAWN, len(shingles))
    for k, seed in enumerate(_SEEDS):
        order = shingles * seed
        at = np.sort(np.argpartition(order, drawn - 1)[:drawn]) if drawn < len(order) else np.arange(drawn)
        out[k] = xxhash.xxh3_64_intdigest(shingles[at].tobytes(), k)
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that two texts share in the same order, as a part of all their shingles.

    Texts with a similarity of `least` leave at most (1 - least) / (1 + least) of their
    shingles unmatched, so no match lies further than that from the diagonal; below
    `least` the result may be too small, never too large.
    """
    common, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(common) < least * (len(a) + len(b) - len(common)):
        return 0.0
    band = (len(a) + len(b)) * (1 - least) / (1 + least)
    near = np.abs(at - to) <= band
    path = to[near][np.argsort(at[near])]
    if not (np.diff(path) > 0).all():  # longest run of matches that moves forward in both texts
        tails: list[int] = []
        for x in path.tolist():
            k = bisect_left(tails, x)
            tails[k : k + 1] = [x]
        path = tails
    return len(path) / (len(a) + len(b) - len(path))


def _sketched(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, key of the word sequence, and sketches (none for texts without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            words = hash_words(batch.column(1))
            keys, rows = [], []
            for a, b in zip(words.first, words.first[1:], strict=False):
                own = words.hashes[a:b]
                keys.append(xxhash.xxh3_128_digest(own.tobytes()))
                rows.append(sketches(labelled_shingles(own.astype(np.uint32))).view(np.int64) if b > a else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(rows, pa.list_(pa.int64()))], ["id", "words", "sketches"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, words binary, sketches array<long>")


def _sequences(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Word hashes (4 bytes each) of the texts whose id is in `ids`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            words = hash_words(batch.column(1))
            short = words.hashes.astype("<u4")
            rows = [short[a:b].tobytes() for a, b in zip(words.first, words.first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["id", "sequence"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, sequence binary").join(ids, "id", "left_semi")


def _verified(pairs: DataFrame, sequences: DataFrame, similarity: float) -> DataFrame:
    """The rows of `pairs` (id, center and others) whose texts align."""
    columns = pairs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, center = None, None
        for batch in batches:
            keep = []
            for one, other in zip(*(c.to_pylist() for c in batch.columns[-2:]), strict=True):
                if other != last:
                    last, center = other, labelled_shingles(np.frombuffer(other, "<u4"))
                keep.append(aligned_similarity(labelled_shingles(np.frombuffer(one, "<u4")), center, similarity) >= similarity)
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sequences, "id").join(sequences.toDF("center", "center_sequence"), "center")
    sizes = [F.greatest(F.octet_length(c) / 4 - (SHINGLE - 1), F.lit(1)) for c in ("sequence", "center_sequence")]
    both = both.where(F.least(*sizes) >= F.greatest(*sizes) * (similarity - 1e-9))  # else too few shingles can be shared
    return both.select(*columns, "sequence", "center_sequence").mapInArrow(run, pairs.schema)


def _commonness(sequences: DataFrame) -> np.ndarray:
    """log2 (rounded up) of how many texts hold a shingle, by the last bits of its hash; other shingles there count too."""
    total = sequences.agg(F.sum(F.octet_length("sequence") / 4)).first()[0] or 1
    counters = min(MAX_COUNTERS, max(SLICE, 2 << int(total).bit_length()))

    def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([labelled_shingles(np.frombuffer(x, "<u4")) for x in batch.column(1).to_pylist()] or [np.zeros(0, np.uint64)])
            at, times = np.unique(found & np.uint64(counters - 1), return_counts=True)
            edges = np.flatnonzero(np.diff(at // np.uint64(SLICE), prepend=np.uint64(1 << 40)))
            low, times, parts = (at % np.uint64(SLICE)).astype("<u2"), times.astype("<u4"), list(zip(edges, [*edges[1:], len(at)], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(at[lo]) // SLICE for lo, _ in parts], pa.int32()),
                    pa.array([low[lo:hi].tobytes() for lo, hi in parts], pa.binary()),
                    pa.array([times[lo:hi].tobytes() for lo, hi in parts], pa.binary()),
                ],
                ["slice", "at", "times"],
            )

    def merge(group: pa.Table) -> pa.Table:
        at, times = (np.frombuffer(b"".join(group[name].to_pylist()), kind) for name, kind in (("at", "<u2"), ("times", "<u4")))
        levels = np.ceil(np.log2(np.maximum(np.bincount(at, times, SLICE), 1))).astype(np.uint8)
        return pa.table({"slice": group["slice"][:1], "levels": pa.array([levels.tobytes()])})

    out = np.zeros(counters, np.uint8)
    notes = sequences.mapInArrow(noted, "slice int, at binary, times binary")
    for batch in notes.groupBy("slice").applyInArrow(merge, "slice int, levels binary").toArrow().to_batches():
        for at, levels in zip(batch["slice"].to_pylist(), batch["levels"], strict=True):
            out[at * SLICE :][:SLICE] = np.frombuffer(levels.as_buffer(), np.uint8)
    return out


def _possible_pairs(sequences: DataFrame, similarity: float) -> DataFrame:
    """id, center, component and theirs (the center's) for every pair of texts in different components that can be as similar as wanted.

    `sequences` has id, sequence and component. With the shingles of all texts in one
    order, rare ones first, the first shingle that two similar texts share comes early in
    both: enough others must follow it. So only the first shingles of each text are
    joined, and a passage that many texts share is not among them unless it is nearly
    the whole text. The order affects the work, not the result.
    """
    common = sequences.sparkSession.sparkContext.broadcast(_commonness(sequences))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = common.value
        for batch in batches:
            rows, tokens, left = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            size = np.zeros(batch.num_rows, np.int64)
            for k, x in enumerate(batch.column(1).to_pylist()):
                own = labelled_shingles(np.frombuffer(x, "<u4"))
                level, n = levels[own & np.uint64(len(levels) - 1)], len(own)
                first = np.lexsort((own, level))[: n - int(np.ceil(similarity * n - 1e-6)) + 1]
                place = np.flatnonzero(level[first] > 0)  # the others are in no second text
                rows.append(np.full(len(place), k))
                tokens.append(own[first[place]])
                left.append(n - place)
                size[k] = n
            at = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), batch.column(2).take(pa.array(at)), pa.array(np.concatenate(tokens).view(np.int64)), pa.array(size[at]), pa.array(np.concatenate(left))],
                ["id", "component", "shingle", "size", "left"],
            )

    kind = sequences.schema["id"].dataType.simpleString()
    early = sequences.mapInArrow(run, f"id {kind}, component {kind}, shingle long, size long, left long").checkpoint()
    common.destroy()
    part = 2 * similarity / (1 + similarity)  # of the smaller text's shingles, shared at least
    small, large = early.where(F.col("left") >= F.col("size") * part - 1e-6).alias("s"), early.alias("l")
    needed = (F.col("s.size") + F.col("l.size")) * (part / 2) - 1e-6
    ordered = F.struct("s.size", "s.id") < F.struct("l.size", "l.id")
    alike = (F.col("s.component") != F.col("l.component")) & ordered & (F.least("s.left", "l.left") >= needed)
    pairs = small.join(large, (F.col("s.shingle") == F.col("l.shingle")) & alike)
    return pairs.select("s.id", F.col("l.id").alias("center"), "s.component", F.col("l.component").alias("theirs")).distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row the class of near-duplicates it belongs to: id, class_id (its smallest id), class_size.

    Texts are linked if they share at least `similarity` of their five-word shingles in
    the same order; linked texts form a class, also by way of others. Texts with equal
    words are one text; texts without words are equal to each other. Every text of a
    bucket is compared with one center, and with CENTERS more where the bucket then still
    holds several classes. Texts of buckets that stay mixed are compared with every text
    of another class that their rarest shingles don't rule out.

    A class whose ids are all null has a null class_id. Repeated rows are returned each;
    an empty table gives no rows; other columns are ignored.
    """
    rows = _sketched(docs, id_col, text_col).checkpoint()
    total = rows.count()
    texts = rows.groupBy("words").agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.first("sketches").alias("sketches")).checkpoint()
    buckets = texts.where("id is not null").select("id", F.explode("sketches").alias("bucket"))
    first = F.min(F.struct(F.xxhash64("id").alias("order"), F.col("id").alias("center")))
    centers = buckets.groupBy("bucket").agg(F.count("*").alias("members"), first["center"].alias("center")).where("members > 1").checkpoint()
    members = join_groups(buckets, centers, "bucket", "members", SKETCHES * total).checkpoint()
    pairs = members.where("id <> center").select("id", "center").distinct()
    sequences = _sequences(docs, members.select("id").distinct(), id_col, text_col).checkpoint()
    found = connected_components(_verified(pairs, sequences, similarity).checkpoint())

    def placed() -> DataFrame:
        return members.join(found.toDF("id", "component"), "id", "left").select("id", "bucket", "center", F.coalesce("component", "id").alias("component"))

    def mixed(*facts: Column) -> DataFrame:
        groups = placed().groupBy("bucket").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"), *facts)
        return groups.where("low <> high").drop("low", "high").checkpoint()

    order = [F.min(F.struct(F.xxhash64("id", "bucket", F.lit(k)).alias("order"), F.col("id").alias("other"), F.col("component").alias("theirs"))) for k in range(CENTERS)]
    more = join_groups(placed(), mixed(F.array(*order).alias("others")), "bucket", "members", SKETCHES * total).select("id", "center", "component", F.inline("others"))
    more = more.where("component <> theirs and other <> center").select("id", F.col("other").alias("center"), "component", "theirs").distinct()
    more = _verified(more, sequences, similarity).checkpoint()
    if not more.isEmpty():
        found = joined_components(found, more.select("component", "theirs"))

    unsure = join_groups(placed(), mixed(), "bucket", "members", SKETCHES * total).select("id", "component").distinct()
    unsure = sequences.join(unsure, "id").checkpoint()
    if not unsure.isEmpty():
        more = _verified(_possible_pairs(unsure, similarity), sequences, similarity).checkpoint()
        if not more.isEmpty():
            found = joined_components(found, more.select("component", "theirs"))

    named = texts.select("words", "copies", "id").join(found.toDF("id", "component"), "id", "left")
    named = named.select("words", "copies", "id", F.coalesce("component", "id").alias("component")).checkpoint()
    classes = named.groupBy("component").agg(F.min("id").alias("class_id"), F.sum("copies").alias("class_size"), F.count("*").alias("texts"))
    alone = named.where("component is null").select("words", "copies", F.col("id").alias("class_id"), F.col("copies").alias("class_size"))
    named = join_groups(named, classes, "component", "texts", total).select("words", "copies", "class_id", "class_size").unionByName(alone).checkpoint()
    return join_groups(rows.select("id", "words"), named, "words", "copies", total).select(F.col("id").alias(id_col), "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` with one id left of each class of near-duplicates, all columns kept; null ids stay."""
    found = near_duplicates(docs, similarity, id_col, text_col)
    return drop_ids(docs, found.where(F.col(id_col) != F.col("class_id")).select(id_col).distinct(), id_col)
