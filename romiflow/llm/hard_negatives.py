"""Mines hard negatives: for an anchor and each of its nearest rows of the same label, near rows of other labels.

Vectors become integers and are scored in tiles, anchors against candidates, by Strassen's
multiplication on 64-bit integers, so scores are exact on every machine. The best rows per
anchor are kept in small sorted heaps that merge in any order: over tiles inside a task, then over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components are multiplied by this and rounded down.
SCALE = 256
# Larger components take no part: with up to 4,096 of them, scores stay below 2^50 and can carry a place in the tile.
LARGEST = 2048.0
# Anchors sent to all executors at once (512 bytes each at 64 components); each such block reads the candidates twice.
BLOCK = 20_000
# Anchors and candidates in a tile. The place of a candidate takes PLACE bits of a sort key.
TILE, PLACE = 1024, 12
# Strassen's recursion ends at tiles this narrow.
LEAF = 32
NONE = -(1 << 62)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of `a` with the rows of `b`, int64, by Strassen's seven products a step.

    Odd sides are padded with zeros. Sums that leave 64 bits on the way wrap, and the result is still exact.
    """
    (m, k), n = a.shape, len(b)
    if min(m, k, n) <= LEAF:
        return a @ b.T
    if m % 2 or k % 2 or n % 2:
        return product(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, n % 2), (0, k % 2))))[:m, :n]
    a11, a12, a21, a22 = a[: m // 2, : k // 2], a[: m // 2, k // 2 :], a[m // 2 :, : k // 2], a[m // 2 :, k // 2 :]
    b11, b21, b12, b22 = b[: n // 2, : k // 2], b[: n // 2, k // 2 :], b[n // 2 :, : k // 2], b[n // 2 :, k // 2 :]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def merge(scores: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The `size` best entries per row: higher scores first, ties by smaller id, an entry that repeats only once."""
    for _ in range(2):  # sort, blank the repeats, sort again
        order = np.lexsort((ids, -scores))
        scores, ids = np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)
        again = (scores[..., 1:] == scores[..., :-1]) & (ids[..., 1:] == ids[..., :-1])
        scores[..., 1:][again] = NONE
    return scores[..., :size], ids[..., :size]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Integer components, rows padded with zeros to the longest."""
    lengths, values = vectors.value_lengths().to_numpy(zero_copy_only=False), vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), max(1, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return np.floor(out * SCALE).astype(np.int64)


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of up to 2^PLACE candidates, by id and without repeated rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1 << PLACE):
            part = batch.slice(at, 1 << PLACE)
            rows = np.column_stack([part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2))])
            rows = rows[np.argsort(rows[:, 0], kind="stable")]
            if (rows[1:, 0] == rows[:-1, 0]).any():
                rows = np.unique(rows, axis=0)
            yield rows[:, 0], rows[:, 1], np.ascontiguousarray(rows[:, 2:])


def _best(candidates: DataFrame, block: dict, low: np.ndarray, high: np.ndarray, same_label: bool, size: int) -> DataFrame:
    """Per anchor of a block and window of scores, the best candidates in it: anchor, window, best (score negated, id).

    `low` and `high` hold one row per anchor and one column per window.
    """
    shared = candidates.sparkSession.sparkContext.broadcast((block, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, low, high = shared.value
        width = block["vector"].shape[1]
        scores, ids = np.full((*low.shape, size), NONE), np.zeros((*low.shape, size), np.int64)
        for found, labels, vectors in _tiles(batches):
            wider = max(width, vectors.shape[1])
            vectors = np.pad(vectors, ((0, 0), (0, wider - vectors.shape[1])))
            place = np.arange((1 << PLACE) - 1, (1 << PLACE) - 1 - len(found), -1)
            for at in range(0, len(low), TILE):
                part = slice(at, at + TILE)
                tile = product(np.pad(block["vector"][part], ((0, 0), (0, wider - width))), vectors)
                fits = (block["label"][part, None] == labels) == same_label
                fits &= block["id"][part, None] != found
                keys = np.where(fits, (tile << PLACE) + place, NONE)
                for k in range(low.shape[1]):
                    top = np.where((tile >= low[part, k, None]) & (tile <= high[part, k, None]), keys, NONE)
                    if top.shape[1] > size:
                        top = np.partition(top, top.shape[1] - size, axis=1)[:, -size:]
                    blank = top == NONE
                    new_ids = found[np.where(blank, 0, (1 << PLACE) - 1 - (top & ((1 << PLACE) - 1)))]
                    both = np.hstack([scores[part, k], np.where(blank, NONE, top >> PLACE)]), np.hstack([ids[part, k], new_ids])
                    scores[part, k], ids[part, k] = merge(*both, size)
        anchor, window, slot = np.nonzero(scores > NONE)
        for at in range(0, len(anchor), 100_000):
            a, w, s = (x[at : at + 100_000] for x in (anchor, window, slot))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, w, -scores[a, w, s], ids[a, w, s])], ["anchor", "window", "worse", "other"])

    found = candidates.mapInArrow(run, "anchor long, window long, worse long, other long")
    best = F.slice(F.sort_array(F.collect_set(F.struct("worse", "other"))), 1, size)
    return found.groupBy("anchor", "window").agg(best.alias("best"))


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each row that `anchors` picks, and each of its nearest rows of the same label, the nearest negatives.

    Scores are inner products of the components times 256, rounded down. A negative has another label and a score
    between `low` and `high` percent of the positive's. Higher scores come first, ties by smaller id. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Anchors reach the executors in blocks of about BLOCK; every block is scored against all rows. Rows with a null
    id, label, vector or component take no part, nor do those with NaN or a component of LARGEST or more. Shorter
    vectors count as ending in zeros. Repeated rows count once; of different anchors with one id the least label and
    vector is taken. An empty table gives no rows; other columns are ignored.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
    columns = [F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")]
    candidates = rows.select(*columns)
    chosen = rows.where(anchors).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = chosen.select("id", "row.*").checkpoint()
    blocks = chosen.count() // BLOCK + 1

    results = []
    for number in range(blocks):
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        count = table.num_rows
        block = {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(), "vector": _matrix(table["vector"].combine_chunks())}
        near = _best(candidates, block, np.full((count, 1), NONE), np.full((count, 1), -NONE), True, positives)
        near = near.select("anchor", F.posexplode("best").alias("window", "best"))
        near = near.select("anchor", "window", (-F.col("best.worse")).alias("score"), F.col("best.other").alias("positive_id")).toArrow()
        anchor, window, score = (near[c].to_numpy() for c in ("anchor", "window", "score"))
        lowest, highest = np.ones((count, positives), np.int64), np.zeros((count, positives), np.int64)  # empty where positives are fewer
        lowest[anchor, window], highest[anchor, window] = -(-low * score // 100), high * score // 100
        found = _best(candidates, block, lowest, highest, False, negatives)
        named = near.append_column("anchor_id", pa.array(block["id"][anchor]))
        found = found.join(vectors.sparkSession.createDataFrame(named), ["anchor", "window"])
        found = found.select("anchor_id", "positive_id", "score", F.posexplode("best").alias("place", "best"))
        found = found.select(
            "anchor_id",
            "positive_id",
            (F.col("place") + 1).alias("rank"),
            F.col("best.other").alias("negative_id"),
            F.col("score").alias("positive_score"),
            (-F.col("best.worse")).alias("negative_score"),
        )
        results.append(found if blocks == 1 else found.checkpoint())
    return reduce(DataFrame.unionByName, results)
