"""Reports on partners' traffic: against reference SQL over the given tables, and by hand on rows made up for the tests."""

import datetime as dt
import random
import statistics

import pytest

from romiflow.compare import diff_rows, duckdb_rows
from romiflow.operators.history import history_backward
from romiflow.operators.medians import exact_median
from romiflow.plans import attribution_models, buyer_score, funnels, jobs, restatements
from romiflow.sources.tables import SOURCES, read_source, schema_of

SQL = {
    "attribution_model_comparison": attribution_models.ATTRIBUTION_MODEL_COMPARISON,
    "partner_lead_funnel": funnels.PARTNER_LEAD_FUNNEL,
    "month_close_restatement": restatements.MONTH_CLOSE_RESTATEMENT,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL)
def test_report_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, path)
    cols, rows = duckdb_rows(SQL[name], path, SOURCES)
    difference = diff_rows(df, cols, rows)
    assert difference is None, difference
    assert rows or name == "partner_anomalies"


def touch_rows(spark, rows):
    """Touches from (user, source, action, time, partner, country), numbered in order."""
    names = ["crm_id", "utm_source", "action", "created_at", "affid", "country"]
    made = [(*r, k) for k, r in enumerate(rows)]
    return _table(spark, "touches", names + ["export_row"], made)


def sale_rows(spark, rows, names=("conversion_id", "sub_id_7", "created_at", "revenue", "sub_id_4", "sub_id_5")):
    made = [(*r, "sale", "Broker MX", "Finance MX", "mx") for r in rows]
    return _table(spark, "conversions", [*names, "status", "ts", "campaign_group", "country"], made)


def _table(spark, source, names, rows):
    schema = schema_of(source)
    known = [dict(zip(names, r, strict=True)) for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in known], schema)


def at(day, hour=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day, hours=hour)


def text(time):
    return time.strftime("%d-%m-%Y %H:%M:%S")


@pytest.mark.parametrize("hot", [[], ["busy"], ["busy", "u1", "u2"]])
def test_history_equals_brute_force_however_keys_are_split(spark, hot):
    rng = random.Random(len(hot))
    users, sources = ["busy"] * 5 + ["u1", "u2", "u3"], ["CPA", "google", None]
    right = [(rng.choice(users), rng.choice(sources), at(rng.randrange(4), rng.randrange(24)), k) for k in range(200)]
    left = [(k, rng.choice(users), rng.choice(sources), at(rng.randrange(5), rng.randrange(24))) for k in range(120)]
    found = history_backward(
        spark.createDataFrame(left, "id long, user string, source string, at timestamp_ntz"),
        spark.createDataFrame(right, "user string, source string, at timestamp_ntz, row long"),
        keys=["user", "source"], time="at", order="row", hot=hot,
    )
    got = {r["id"]: (r["seen"], r["first"] and tuple(r["first"]), r["last"] and tuple(r["last"])) for r in found.collect()}
    for key, user, source, time in left:
        earlier = sorted((t, k) for u, s, t, k in right if (u, s) == (user, source) and t <= time)
        assert got[key] == (len(earlier), earlier[0] if earlier else None, earlier[-1] if earlier else None)


def test_models_credit_the_same_revenue_to_other_sources(spark):
    touches = touch_rows(spark, [
        ("u", "CPA", "registration", text(at(0)), None, None), ("u", "google", "login", text(at(1)), None, None),
        ("u", "google", "login", text(at(1)), None, None), ("u", None, "login", text(at(2)), None, None),
        ("u", "bing", "login", text(at(9)), None, None), ("v", "bing", "login", "n/a", None, None),
    ])
    sales = sale_rows(spark, [(1, "u", at(3), 8.0, "email", None), (2, "u", at(1), 3.0, "sms", None), (3, "v", at(3), 9.0, "email", None), (4, "u", at(3), None, "email", None)])
    got = {r[0]: tuple(r)[1:] for r in attribution_models.attribution_model_comparison(sales, touches, hot=["u"]).collect()}
    assert got == {"CPA": (3, 11.0, 0.0, 3.0), "google": (3, 0.0, 3.0, 6.0), None: (2, 0.0, 8.0, 2.0)}


def test_funnel_steps_count_only_in_order(spark):
    partner = ("135_1", "mx")
    touches = touch_rows(spark, [
        ("a", "CPA", "login", text(at(0)), *partner), ("a", "CPA", "registration", text(at(1)), *partner), ("a", "CPA", "click_offer", text(at(2)), *partner),
        ("b", "CPA", "registration", text(at(1)), *partner), ("b", "x", "login", text(at(1)), None, None), ("b", "x", "click_offer", text(at(1)), None, None),
        ("c", "CPA", "registration", text(at(0)), *partner), ("c", "x", "login", text(at(1)), None, None), ("c", "x", "click_offer", text(at(2)), None, None),
        ("d", "CPA", "registration", "n/a", *partner), ("e", "CPA", "registration", text(at(0)), "135_1", None),
    ])
    sales = sale_rows(spark, [(1, "a", at(3), 1.0, "CPA", "9_9"), (2, "b", at(2), 1.0, "CPA", "9_9"), (3, "c", at(1), 1.0, "CPA", "9_9"), (4, "c", at(2, 12), 1.0, "CPA", "9_9")])
    # a logs in before registering only; b and c buy after 1 and 2.5 days.
    assert [tuple(r) for r in funnels.partner_lead_funnel(touches, sales).collect()] == [("135_1", "mx", 3, 2, 2, 2, 1.75)]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_medians_are_exact(spark, width):
    rng = random.Random(width)
    groups = {k: [rng.randrange(60) for _ in range(n)] for k, n in enumerate([1, 2, 3, 50, 101])}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in [*vs, None]], "k long, v long")
    assert dict(exact_median(rows, ["k"], "v", width).collect()) == {k: statistics.median(v) for k, v in groups.items()}


def test_late_updates_change_only_the_current_state(spark):
    names = ("conversion_id", "created_at", "updated_at", "revenue", "sub_id_4", "sub_id_5")
    versions = [
        (1, at(3), "2025-01-04 00:00:00", 5.0, "CPA", "1_1"), (1, at(3), "2025-02-01 00:00:00", 7.5, "CPA", "1_1"),  # restated as the month had closed
        (2, at(4), "2025-01-05 00:00:00", 1.0, "CPA", "1_1"), (2, at(4), "2025-01-05 00:00:00", 1.0, "CPA", "1_1"),  # repeated
        (3, at(5), "2025-01-31 23:59:59", 2.0, "CPA", "1_1"), (3, at(5), "2025-03-01 00:00:00", 2.0, "email", "1_1"),  # no longer a CPA sale
        (None, at(5), "2025-01-06 00:00:00", 9.0, "CPA", "1_1"),
    ]
    got = [tuple(r) for r in restatements.month_close_restatement(sale_rows(spark, versions, names)).collect()]
    assert got == [(dt.date(2025, 1, 1), "1_1", "mx", 3, 8.0, 2, 8.5, 0.5)]


def test_scores_rank_buyers_and_match_their_share(spark, data_dir):
    scores = jobs.new_user_buyer_score(spark, f"{data_dir}/sf0.01")
    rows = scores.join(buyer_score.first_week(read_source(spark, f"{data_dir}/sf0.01", "touches")).select("crm_id", "touches"), "crm_id").toPandas()
    assert rows["score"].between(0, 1).all() and rows["crm_id"].is_unique
    later = rows[(rows["registered_at"] >= "2025-12-01") & rows["bought"].notna()]

    def ranking(values):
        ranks, bought = values.rank(), later["bought"].astype(bool)
        buyers, others = bought.sum(), (~bought).sum()
        return (ranks[bought].sum() - buyers * (buyers + 1) / 2) / (buyers * others)

    assert len(later) >= 400 and ranking(later["score"]) >= ranking(later["touches"]) - 0.03
    assert abs(later["score"].mean() - later["bought"].mean()) < 0.1


def test_scores_without_known_buyers_are_one_share(spark):
    touches = touch_rows(spark, [("u", "CPA", "registration", text(at(0)), None, None), ("v", "CPA", "registration", "n/a", None, None)])
    got = buyer_score.new_user_buyer_score(touches, sale_rows(spark, [])).collect()
    assert [(r["crm_id"], r["bought"], r["score"]) for r in got] == [("u", None, 0.5)]
