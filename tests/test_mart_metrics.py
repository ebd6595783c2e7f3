"""Mart metrics from base measures, on a partner traced by hand."""

from decimal import Decimal

import pytest

from romiflow.plans.mart import derived_columns


def test_worked_partner_row(spark):
    base = spark.createDataFrame(
        [("104_56", "mx", 4, 10, 3, Decimal("141"), Decimal("119"), Decimal("19.75"), Decimal("0.00078"),
          Decimal("1.81"), Decimal("1.2"))],
        "partner_id string, country string, registrations bigint, all_leads bigint, sales bigint, "
        "revenue decimal(30,7), cost_cpa decimal(30,7), retention_revenue decimal(30,7), cost_email decimal(30,7), "
        "sms_uah decimal(30,7), adsense_revenue decimal(30,7)",
    )
    row = derived_columns(base).collect()[0].asDict()
    expected = {
        "unique_pct": 40.0, "epl_primary": 14.1, "epl_total": 16.195, "cr_pct": 30.0, "profit": 22.0,
        "romi_new_user": 18.4874, "cost_email": 0.0008, "cost_sms": 0.0441, "retention_cost": 0.0449,
        "retention_profit": 19.7051, "romi_retention": 43860.8465, "revenue_tot": 161.95, "cost_tot": 119.0449,
        "profit_tot": 42.9051, "gpm_pct": 26.4928, "romi_tot": 36.0411,
    }
    for k, v in expected.items():
        assert row[k] == v, (k, row[k], v)


def test_zero_denominators_give_null(spark):
    z = Decimal("0")
    base = spark.createDataFrame(
        [("p_", "co", 0, 0, 0, z, z, z, z, z, z)],
        "partner_id string, country string, registrations bigint, all_leads bigint, sales bigint, "
        "revenue decimal(30,7), cost_cpa decimal(30,7), retention_revenue decimal(30,7), cost_email decimal(30,7), "
        "sms_uah decimal(30,7), adsense_revenue decimal(30,7)",
    )
    row = derived_columns(base).collect()[0].asDict()
    for k in ("unique_pct", "epl_primary", "epl_total", "cr_pct", "romi_new_user", "romi_retention", "gpm_pct", "romi_tot"):
        assert row[k] is None
    assert row["profit_tot"] == 0.0


def test_unrounded_values_equal_plain_division(spark):
    z = Decimal("0")
    base = spark.createDataFrame(
        [("p_1", "co", 1, 3, 2, Decimal("10"), Decimal("7"), z, z, Decimal("0.2"), z)],
        "partner_id string, country string, registrations bigint, all_leads bigint, sales bigint, "
        "revenue decimal(30,7), cost_cpa decimal(30,7), retention_revenue decimal(30,7), cost_email decimal(30,7), "
        "sms_uah decimal(30,7), adsense_revenue decimal(30,7)",
    )
    row = derived_columns(base, rounded=False).collect()[0]
    expected = {"cost_sms": 0.2 / 41, "unique_pct": 100 / 3, "romi_new_user": 300 / 7, "cost_tot": 7 + 0.2 / 41,
                "romi_tot": 100 * (3 - 0.2 / 41) / (7 + 0.2 / 41), "romi_retention": -100.0}
    for name, value in expected.items():
        assert row[name] == pytest.approx(value, rel=1e-12), name
