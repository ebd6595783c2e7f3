"""Approximate distinct lead users against the exact distinct count."""

from pyspark.sql import functions as F

from romiflow.plans.audits import unique_leads_approx, unique_leads_by_partner
from romiflow.sources.tables import read_source, schema_of

# Relative error allowed: about three standard errors of an lg_k=14 sketch (1.04 / 128).
TOLERANCE = 0.03


def _check(touches):
    exact = unique_leads_by_partner(touches).select("partner_id", "country", "lead_users")
    approx = unique_leads_approx(touches)
    both = exact.join(approx, ["partner_id", "country"], "full_outer").collect()
    assert both
    for r in both:
        assert r["lead_users"] is not None and r["lead_users_approx"] is not None, r
        allowed = TOLERANCE * r["lead_users"] if r["lead_users"] > 100 else 0
        assert abs(r["lead_users_approx"] - r["lead_users"]) <= allowed, r


def test_approx_within_bound_on_given_tables(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        _check(read_source(spark, f"{data_dir}/{folder}", "touches"))


def test_approx_within_bound_on_a_large_group(spark):
    # made-up touches: one partner with 50,000 distinct users, each seen twice
    ids = spark.range(100_000).select((F.col("id") % 50_000).alias("u"))
    touches = ids.select(
        F.lit(1).cast("bigint").alias("lead_id"), F.format_string("%013x", F.col("u")).alias("crm_id"),
        F.lit("CPA").alias("utm_source"), F.lit(None).cast("string").alias("utm_campaign"),
        F.lit(None).cast("string").alias("utm_term"), F.lit(None).cast("double").alias("payout"),
        F.lit(None).cast("string").alias("currency"), F.lit("login").alias("action"),
        F.lit("01-03-2025 09:00:00").alias("created_at"), F.lit("135_1").alias("affid"),
        F.lit("mx").alias("country"), F.lit(None).cast("string").alias("utm_adgroup"),
        F.monotonically_increasing_id().alias("export_row"),
    )
    assert [(f.name, f.dataType) for f in touches.schema] == [(f.name, f.dataType) for f in schema_of("touches")]
    _check(touches)


def test_small_groups_are_exact_even_with_a_coarse_sketch(spark, data_dir):
    touches = read_source(spark, f"{data_dir}/sf0.001", "touches")
    exact = {(r["partner_id"], r["country"]): r["lead_users"] for r in unique_leads_by_partner(touches).collect()}
    got = unique_leads_approx(touches, lg_k=4, exact_up_to=1000).collect()
    assert {(r["partner_id"], r["country"]): r["lead_users_approx"] for r in got} == exact
