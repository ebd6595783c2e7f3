"""Invariants of the mart and its drill-down."""

import re

from pyspark.sql import functions as F

from romiflow.plans import jobs, mart, reports
from romiflow.sources.tables import MART_SOURCES, read_source


def test_mart_keys_unique_and_partitioning_free(spark, data_dir):
    folder = f"{data_dir}/odd"
    srcs = [read_source(spark, folder, n) for n in MART_SOURCES]
    m = mart.partner_mart(*srcs)
    assert m.count() == m.select("partner_id", "country").distinct().count()
    shuffled = mart.partner_mart(*[s.repartition(5) for s in srcs])
    assert sorted(map(tuple, m.collect())) == sorted(map(tuple, shuffled.collect()))


def test_rollup_total_equals_sum_of_leaves(spark, data_dir):
    r = jobs.mart_rollup(spark, f"{data_dir}/sf0.001")
    total = r.where(F.col("level") == "total").collect()[0]
    leaves = r.where(F.col("level") == "partner").agg(
        F.sum("all_leads").alias("l"), F.sum("sales").alias("s"), F.sum("revenue").alias("rev")).collect()[0]
    assert total.all_leads == leaves.l and total.sales == leaves.s
    assert abs(total.revenue - leaves.rev) < 1e-6


def test_mart_plan_has_no_python_or_cartesian_steps(spark, data_dir):
    m = jobs.partner_mart(spark, f"{data_dir}/sf0.001")
    plan = m._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_scans_are_pruned(spark, data_dir):
    df = jobs.leads_by_partner(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "utm_term" not in plan and "PushedFilters" in plan
    assert reports.PAGES["overview"] == ("revenue_tot", "cost_tot", "profit_tot", "gpm_pct", "romi_tot")


FACT_JOBS = [
    "partner_mart", "partner_mart_direct", "retention_revenue", "email_cost", "sms_cost", "priced_sends",
    "last_touch_for_sends", "last_touch_for_conversions", "user_owner", "retention_cohorts", "mart_monthly",
    "partner_daily_metrics", "mart_date_range", "unique_leads_by_partner", "duplicate_rows_report",
]


def _gathered_outside_broadcasts(plan: str) -> list[str]:
    """Single-partition exchanges of rows, other than those feeding a size-checked broadcast.

    A global total (keyless partial aggregate below the exchange) sends one row
    per task, not the rows themselves, and is allowed.
    """
    lines = plan.splitlines()

    def indent(line):
        m = re.search(r"[A-Za-z]", line)
        return m.start() if m else 0

    found = []
    for k, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        if k + 1 < len(lines) and "HashAggregate(keys=[], functions=[partial_" in lines[k + 1]:
            continue
        level, broadcast = indent(line), False
        for prev in reversed(lines[:k]):
            if indent(prev) < level:
                level = indent(prev)
                if "BroadcastExchange" in prev:
                    broadcast = True
                    break
        if not broadcast:
            found.append(line.strip())
    return found


def test_no_fact_rows_are_gathered_into_one_task(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in FACT_JOBS:
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert _gathered_outside_broadcasts(plan) == [], name
