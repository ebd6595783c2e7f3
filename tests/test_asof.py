"""The keyed backward as-of join against a brute-force reading of its definition."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from romiflow.operators.asof import asof_backward
from romiflow.operators.hot import hot_keys

LEFT = "id long, k string, t timestamp_ntz"
RIGHT = "k string, t timestamp_ntz, o long, src string"


def brute(left, right):
    out = {}
    for lid, lk, lt in left:
        best = None
        if lk is not None and lt is not None:
            for rk, rt, ro, src in right:
                if rk == lk and rt is not None and rt <= lt and (best is None or (rt, ro) > (best[0], best[1])):
                    best = (rt, ro, src)
        out.setdefault(lid, []).append(None if best is None else (best[1], best[2]))
    return out


def run(spark, left, right, **kw):
    lf = spark.createDataFrame(left, LEFT)
    rf = spark.createDataFrame(right, RIGHT)
    res = asof_backward(lf, rf, left_key="k", right_key="k", left_time="t", right_time="t", right_order=["o"],
                        payload=["o", "src"], prefix="m_", matched="hit", **kw)
    got = {}
    for r in res.collect():
        got.setdefault(r.id, []).append((r.m_o, r.m_src) if r.hit else None)
    return got


def day(d, h=0, m=0, s=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=d, hours=h, minutes=m, seconds=s)


def test_edge_cases(spark):
    right = [
        ("a", day(0, 9), 1, "CPA"),
        ("a", day(0, 9), 2, None),      # same time, later in file: wins, even with a NULL source
        ("a", day(5, 12), 3, "google"),
        ("b", day(3), 4, "CPA"),
        (None, day(0), 5, "x"),          # NULL key never matches
        ("a", None, 6, "y"),             # NULL time is ignored
    ]
    left = [
        (1, "a", day(0, 9)),    # equal time matches
        (2, "a", day(0, 8)),    # only later touches
        (3, "a", day(4)),       # carried across buckets from day 0
        (4, "a", day(30)),      # far later
        (5, None, day(3)),      # NULL key
        (6, "b", None),         # NULL time
        (7, "b", day(3)),       # midnight equal
        (7, "b", day(3)),       # repeated left rows stay repeated
        (8, "c", day(3)),       # unknown key
    ]
    got = run(spark, left, right)
    assert got == brute(left, right)
    assert got[1] == [(2, None)] and got[3] == [(2, None)] and got[4] == [(3, "google")] and got[7] == [(4, "CPA")] * 2


def _when(rnd, days):
    if rnd.random() < 0.05:
        return None
    return day(rnd.randint(0, days), rnd.randint(0, 23), rnd.choice([0, 0, 59, rnd.randint(0, 59)]), rnd.randint(0, 1))


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400, 3 * 86400, 40 * 86400])
def test_random_against_brute_force(spark, bucket_seconds):
    rnd = random.Random(bucket_seconds)
    keys = ["hot"] * 6 + ["k1", "k2", "k3", None]
    right = [(rnd.choice(keys), _when(rnd, 60), i, rnd.choice(["CPA", "google", None])) for i in range(400)]
    left = [(i, rnd.choice(keys), _when(rnd, 70)) for i in range(300)]
    expected = brute(left, right)
    assert run(spark, left, right, bucket_seconds=bucket_seconds) == expected
    assert run(spark, left, right, bucket_seconds=bucket_seconds, hot=["hot"]) == expected
    assert run(spark, left, right, hot=[]) == expected


def test_hot_keys_are_those_with_many_rows(spark):
    keys = spark.createDataFrame([("hot",)] * 30 + [("k%d" % k,) for k in range(50)] + [(None,)] * 90, "k string")
    assert hot_keys(keys, keys, rows=40) == ["hot"]
    assert hot_keys(keys) == [] and hot_keys(keys.limit(0)) == []


def test_row_count_and_partitioning_do_not_change_results(spark):
    rnd = random.Random(3)
    right = [("u%d" % rnd.randint(0, 5), day(rnd.randint(0, 20)), i, "s%d" % (i % 3)) for i in range(200)]
    left = [(i, "u%d" % rnd.randint(0, 5), day(rnd.randint(0, 25))) for i in range(150)]
    lf = spark.createDataFrame(left, LEFT)
    rf = spark.createDataFrame(right, RIGHT)

    def res(lf, rf):
        out = asof_backward(lf, rf, left_key="k", right_key="k", left_time="t", right_time="t", right_order=["o"],
                            payload=["o"], prefix="m_")
        return sorted((r.id, r.m_o) for r in out.collect())

    base = res(lf, rf)
    assert len(base) == len(left)
    assert res(lf.repartition(7), rf.repartition(3, "k")) == base


def test_window_is_partitioned_by_key_and_bucket(spark):
    lf = spark.createDataFrame([(1, "a", day(1))], LEFT)
    rf = spark.createDataFrame([("a", day(0), 1, "CPA")], RIGHT)
    out = asof_backward(lf, rf, left_key="k", right_key="k", left_time="t", right_time="t", right_order=["o"],
                        payload=["src"], prefix="m_")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert "hashpartitioning(_ak" in plan and "_ab" in plan
    assert out.where(F.col("m_src") == "CPA").count() == 1
