"""Hard negatives against a brute-force search. All vectors are made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from romiflow.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id string"  # the last two clash with names used inside


def brute_force(rows, is_anchor, positives=5, negatives=3):
    usable = {}
    for key, vector, label in rows:
        if key is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][0], usable[b][0], strict=False))
    out = set()
    for anchor in filter(is_anchor, usable):
        order = sorted((-score(anchor, k), k) for k in usable if k != anchor)
        near = [(-s, k) for s, k in order if usable[k][1] == usable[anchor][1]][:positives]
        for p, positive in near:
            window = [(-s, k) for s, k in order if usable[k][1] != usable[anchor][1] and 50 * p <= -100 * s <= 95 * p]
            out |= {(anchor, positive, place + 1, k, p, s) for place, (s, k) in enumerate(window[:negatives])}
    return out


def test_strassen_gives_exact_products():
    rng = np.random.default_rng(1)
    for m, n, k in [(1, 1, 1), (65, 130, 67), (200, 99, 64), (0, 5, 3), (128, 128, 128)]:
        a, b = rng.integers(-(2**24), 2**24, (m, k)), rng.integers(-(2**24), 2**24, (n, k))
        assert (mining.product(a, b) == np.einsum("ik,jk->ij", a, b)).all()


def test_heaps_merge_in_any_order():
    scores, ids = np.array([[5, 7, 7, 7, mining.NONE]]), np.array([[1, 9, 2, 9, 0]])
    best = mining.merge(scores, ids, 3)
    assert best[0].tolist() == [[7, 7, 5]] and best[1].tolist() == [[2, 9, 1]]


def test_mining_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(4, 9))
    rows = [(k, (centers[k % 4] + rng.normal(size=9) * 0.7).round(1).tolist(), int(rng.integers(4))) for k in range(240)]
    rows += [(300 + k, rows[0][1], k % 2) for k in range(40)]  # many equal vectors, so ties
    rows += [(400, None, 1), (401, [1.0, None], 1), (402, [float("nan")], 1), (403, [float("inf")], 1), (404, [1.0], None), (None, [1.0], 1)]
    rows += [(405, [], 1), (406, [2.0, 1.0], 1), *rows[:50]]  # short vectors, repeated rows
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    expected = brute_force(rows, lambda k: k % 6 == 0)
    monkeypatch.setattr(mining, "BLOCK", 20)  # three blocks of anchors
    got = [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 6 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 300


def test_tables_without_anchors_or_rows_give_nothing(spark):
    one = spark.createDataFrame([(1, [1.0], 1, "x", "y")], SCHEMA)
    assert mining.hard_negatives(one, F.col("vec_id") == 2).count() == 0
    assert mining.hard_negatives(one.limit(0), F.col("vec_id") == 2).count() == 0
    assert mining.hard_negatives(one, F.col("vec_id") == 1).count() == 0
