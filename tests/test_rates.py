"""Effective-dated rate lookups and interval joins."""

import datetime as dt

from romiflow.operators.rates import effective_rate, interval_join

EV = "id long, c string, d timestamp_ntz"
CARD = "c string, f date, t date, cost double"


def d(m, day):
    return dt.date(2025, m, day)


def ts(m, day):
    return dt.datetime(2025, m, day)


CARD_ROWS = [
    (None, d(1, 10), d(3, 1), 0.5),
    (None, d(3, 1), d(8, 1), 0.4),
    (None, d(6, 1), d(6, 15), 0.9),     # nested promo: after it ends nothing stands in
    (None, d(9, 1), None, 0.3),         # open-ended
    (None, d(9, 1), None, 0.35),        # same start: highest cost wins
]


def test_effective_rate_rules(spark):
    events = [(1, None, ts(1, 9)), (2, None, ts(1, 10)), (3, None, ts(3, 1)), (4, None, ts(6, 10)),
              (5, None, ts(7, 1)), (6, None, ts(8, 1)), (7, None, ts(12, 31)), (8, None, None), (8, None, None)]
    ev = spark.createDataFrame(events, EV)
    card = spark.createDataFrame(CARD_ROWS, CARD)
    out = effective_rate(ev, card, event_date="d", card_from="f", card_to="t", cost="cost", out="rate")
    got = sorted((r.id, r.rate) for r in out.collect())
    assert got == [(1, None), (2, 0.5), (3, 0.4), (4, 0.9), (5, None), (6, None), (7, 0.35), (8, None), (8, None)]


def test_keyed_rate_and_missing_card(spark):
    card = spark.createDataFrame([("mx", d(1, 1), d(2, 1), 1.0), ("co", d(1, 1), None, 2.0)], CARD)
    ev = spark.createDataFrame([(1, "mx", ts(1, 5)), (2, "co", ts(5, 5)), (3, "vn", ts(1, 5)), (4, "MX", ts(1, 5)),
                                (5, None, ts(1, 5))], EV)
    out = effective_rate(ev, card, event_date="d", card_from="f", card_to="t", cost="cost", out="rate",
                         event_key="c", card_key="c")
    assert sorted((r.id, r.rate) for r in out.collect()) == [(1, 1.0), (2, 2.0), (3, None), (4, None), (5, None)]


def test_interval_join_repeats_overlaps_and_drops_misses(spark):
    ev = spark.createDataFrame([(1, None, ts(6, 10)), (2, None, ts(8, 20)), (3, None, ts(9, 5)), (4, None, ts(1, 1))], EV)
    card = spark.createDataFrame(CARD_ROWS, CARD)
    out = interval_join(ev, card, event_date="d", card_from="f", card_to="t", card_cols=["cost"])
    assert sorted((r.id, r.cost) for r in out.collect()) == [(1, 0.4), (1, 0.9)]


def test_no_event_is_compared_with_a_whole_card(spark):
    ev, card = spark.createDataFrame([(1, "mx", ts(1, 5))], EV), spark.createDataFrame(CARD_ROWS, CARD)
    names = dict(event_date="d", card_from="f", card_to="t")
    for keys in ({}, {"event_key": "c", "card_key": "c"}):
        for df in (effective_rate(ev, card, cost="cost", out="rate", **names, **keys), interval_join(ev, card, card_cols=["cost"], **names, **keys)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "NestedLoop" not in plan and "Cartesian" not in plan
