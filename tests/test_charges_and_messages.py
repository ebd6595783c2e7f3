"""Disputed charges, partner confidence and message reports: against reference SQL, and by hand on rows made up for the tests."""

import datetime as dt
import random

import pytest

from romiflow.compare import diff_rows, duckdb_rows
from romiflow.plans import charges, jobs, messaging, profit_confidence
from romiflow.sources.tables import SOURCES, schema_of

SQL = {
    "unbacked_charges": charges.UNBACKED_CHARGES,
    "partner_profit_confidence": profit_confidence.PARTNER_PROFIT_CONFIDENCE,
    "scenario_returns": messaging.SCENARIO_RETURNS,
    "message_response_curve": messaging.MESSAGE_RESPONSE_CURVE,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL)
def test_report_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    cols, rows = duckdb_rows(SQL[name], path, SOURCES)
    difference = diff_rows(getattr(jobs, name)(spark, path), cols, rows)
    assert difference is None, difference
    assert rows or folder == "odd"


def table(spark, source, rows):
    schema = schema_of(source)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def at(day, hour=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day, hours=hour)


def registration(user, day, row, partner="7_1", source="CPA"):
    return {"crm_id": user, "action": "registration", "created_at": at(day, 9).strftime("%d-%m-%Y %H:%M:%S"), "affid": partner, "country": "mx", "utm_source": source, "export_row": row}


def test_every_charge_uses_up_one_earlier_user(spark):
    chance = random.Random(3)
    users = [(chance.choice(["7_1", "7_2"]), chance.randrange(20)) for _ in range(60)]
    made = [(k, chance.choice(["1", "2"]), chance.randrange(20), chance.randrange(24)) for k in range(90)]
    touches = table(spark, "touches", [registration(f"u{k}", day, k, partner) for k, (partner, day) in enumerate(users)])
    rows = [{"id": k, "network_id": "7", "affiliates_params5": f"{a}.0", "country": "mx", "created_at": at(day, hour), "status": 1} for k, a, day, hour in made]
    rows += [{"id": 900, "network_id": "7", "affiliates_params5": "1.0", "created_at": at(30), "status": 1}, {"id": 901, "network_id": "7", "affiliates_params5": "1.0", "country": "mx", "created_at": at(0), "status": 2}]

    left, unbacked = list(users), {900}
    for k, a, day, _ in sorted(made, key=lambda r: (r[2], r[3], r[0])):
        free = [u for u in left if u[0] == f"7_{a}" and u[1] <= day]
        if free:
            left.remove(free[0])
        else:
            unbacked.add(k)
    assert {r.id for r in charges.unbacked_charges(table(spark, "acquisitions", rows), touches).collect()} == unbacked
    assert 1 < len(unbacked) < 90


def sale(user, day, channel, revenue):
    return {"conversion_id": day, "sub_id_7": user, "created_at": at(day, 12), "sub_id_4": channel, "revenue": revenue, "status": "sale", "ts": "Broker MX", "campaign_group": "Finance MX", "country": "mx"}


def message(key, user, day, action, scenario=None):
    return {"id": key, "subid": user, "date": at(day).strftime("%d-%m-%Y"), "action": action, "scenario_name": scenario, "status": "success"}


def test_a_sale_belongs_to_the_latest_send_of_its_channel(spark):
    touches = table(spark, "touches", [registration("a", 0, 1), registration("b", 0, 2, source="organic")])
    sends = [message(1, "a", 5, "email", "first"), message(2, "a", 9, "email"), message(3, "a", 9, "push", "other"), message(4, "b", 5, "email", "first")]
    sales = [sale("a", 6, "email", 10.0), sale("a", 20, "email", 5.0), sale("a", 21, "sms", 2.0), sale("b", 21, "email", 99.0)]
    rates = table(spark, "email_rates", [{"dt_from": dt.date(2025, 1, 1), "cost_usd": 4.0}])
    got = messaging.scenario_returns(table(spark, "messages", sends), touches, table(spark, "conversions", sales), rates, table(spark, "sms_rates", []))
    assert {tuple(r) for r in got.collect()} == {
        (True, "email", "first", 1, 4.0, 1, 10.0, 6.0, 150.0), (True, "email", None, 1, 4.0, 1, 5.0, 1.0, 25.0),
        (True, "push", "other", 1, 0.0, 0, 0.0, 0.0, None), (False, "sms", None, 0, 0.0, 1, 2.0, 2.0, None),
    }


def test_sales_are_counted_around_each_message(spark):
    touches = table(spark, "touches", [registration("a", 0, 1), registration("late", 25, 2)])
    sends = [message(1, "a", 30, "email"), message(1, "a", 30, "email"), message(2, "a", 33, "email"), message(3, "late", 30, "email"), message(4, "a", 5, "sms")]
    sales = [sale("x", 1, "CPA", 1.0), sale("a", 31, "CPA", 8.0), sale("a", 45, "push", None), sale("x", 90, "CPA", 1.0)]
    got = messaging.message_response_curve(table(spark, "messages", sends), touches, table(spark, "conversions", sales)).collect()
    assert sorted(r.day_offset for r in got) == list(range(-14, 15)) and {(r.action, r.sends) for r in got} == {("email", 2)}
    assert {r.day_offset: (r.sales, r.revenue, r.revenue_per_send) for r in got if r.sales} == {1: (1, 8.0, 4.0), -2: (1, 8.0, 4.0), 12: (1, 0.0, 0.0)}


def test_reports_of_empty_tables_are_empty(spark):
    t = {name: table(spark, name, []) for name in ("touches", "messages", "conversions", "acquisitions", "email_rates", "sms_rates")}
    assert charges.unbacked_charges(t["acquisitions"], t["touches"]).isEmpty()
    assert profit_confidence.partner_profit_confidence(t["touches"], t["conversions"], t["acquisitions"]).isEmpty()
    assert messaging.scenario_returns(t["messages"], t["touches"], t["conversions"], t["email_rates"], t["sms_rates"]).isEmpty()
    assert messaging.message_response_curve(t["messages"], t["touches"], t["conversions"]).isEmpty()


def test_few_users_leave_a_partner_unclear(spark):
    users = [registration("a", 0, 1), registration("a", 1, 2), registration("b", 0, 3), registration("c", 0, 4, partner="7_2")]
    sales = [{**sale("a", 5, "CPA", 100.0), "sub_id_5": "7_1"}, {**sale("a", 6, "email", 70.0), "sub_id_5": "7_1"}]
    cost = [{"id": 1, "partner_full_id": "7_2", "country": "mx", "status": 1, "revenue": 500.0, "created_at": at(3)}]
    got = profit_confidence.partner_profit_confidence(table(spark, "touches", users), table(spark, "conversions", sales), table(spark, "acquisitions", cost))
    spread = (100**2 / 3 - (100 / 3) ** 2) ** 0.5  # of the values 100, 0 and 0
    rows = {r.partner_id: r for r in got.collect()}
    assert {k: (r.users, r.profit, r.verdict) for k, r in rows.items()} == {"7_1": (2, 100.0, "unclear"), "7_2": (1, -500.0, "losing")}
    assert rows["7_1"].profit_low == pytest.approx(100 - 1.96 * spread * 2**0.5)
    assert rows["7_2"].profit_high == pytest.approx(-500 + 1.96 * spread)
