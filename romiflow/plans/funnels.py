"""How far newly registered users come: log in, click an offer, buy, in that order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romiflow.functions.times import wall_micros
from romiflow.operators.medians import exact_median
from romiflow.plans.attribution import owners
from romiflow.plans.cohorts import registration_cohorts
from romiflow.plans.reference_sql import OWNERS, POOLED, TOUCH_TIME
from romiflow.plans.staging import K, cpa_sales_rows
from romiflow.sources.typed import touch_log

DAY = 86_400_000_000  # in microseconds


def _next_step(events: DataFrame, before: DataFrame, step: str) -> DataFrame:
    """Each user's earliest event (``user, at``) at or after the last step in ``before`` (``user, at``)."""
    since = before.select("user", F.col("at").alias("since"))
    return events.join(since, "user").where("at >= since").groupBy("user").agg(F.min("at").alias("at")).withColumn("step", F.lit(step))


def partner_lead_funnel(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """``partner_id, country, registered, logged_in, clicked, bought, median_days_to_sale`` by the users' owner.

    A step is the earliest touch or CPA sale of its kind at or after the step before, whatever partner or source it
    carries; a user without one step reaches no later one. Users without an owner or a parseable registration, and
    owners without a country, are left out. Every step is one minimum per user, so repeated rows change nothing and
    a busy user's rows are collapsed before they are shuffled for the next step.
    """
    log = touch_log(touches).where("crm_id IS NOT NULL AND touch_time IS NOT NULL")
    log = log.select(F.col("crm_id").alias("user"), F.col("touch_time").alias("at"), "action")
    sales = cpa_sales_rows(conversions).where("sub_id_5 IS NOT NULL AND country IS NOT NULL AND created_at IS NOT NULL")
    registered = registration_cohorts(touches).select(F.col("crm_id").alias("user"), F.col("registered_at").alias("at")).withColumn("step", F.lit("registered"))
    logged_in = _next_step(log.where("action = 'login'"), registered, "logged_in")
    clicked = _next_step(log.where("action = 'click_offer'"), logged_in, "clicked")
    bought = _next_step(sales.select(F.col("sub_id_7").alias("user"), F.col("created_at").alias("at")), clicked, "bought")

    reached = registered.unionByName(logged_in).unionByName(clicked).unionByName(bought)
    at = {step: F.max(F.when(F.col("step") == step, wall_micros("at"))) for step in ("registered", "bought")}
    users = reached.groupBy("user").agg(F.count(F.lit(1)).alias("steps"), (at["bought"] - at["registered"]).alias("wait"))
    owned = users.join(owners(touches).withColumnRenamed("crm_id", "user"), "user").where("country IS NOT NULL")
    counts = owned.groupBy(*K).agg(*(F.count_if(F.col("steps") >= k).alias(c) for k, c in enumerate(("registered", "logged_in", "clicked", "bought"), 1)))
    waits = exact_median(owned, K, "wait", DAY, "wait")
    return counts.join(waits, [*K], "left").select(*counts.columns, (F.col("wait") / DAY).alias("median_days_to_sale"))


PARTNER_LEAD_FUNNEL = f"""
WITH {OWNERS}, log AS (
    SELECT crm_id, action, {TOUCH_TIME} AS t FROM touches
), registered AS (
    SELECT crm_id, min(t) AS t FROM log WHERE action = 'registration' AND t IS NOT NULL AND crm_id IS NOT NULL GROUP BY crm_id
), logged_in AS (
    SELECT crm_id, min(l.t) AS t FROM registered r JOIN log l USING (crm_id) WHERE action = 'login' AND l.t >= r.t GROUP BY crm_id
), clicked AS (
    SELECT crm_id, min(l.t) AS t FROM logged_in r JOIN log l USING (crm_id) WHERE action = 'click_offer' AND l.t >= r.t GROUP BY crm_id
), bought AS (
    SELECT crm_id, min(created_at) AS t FROM clicked JOIN conversions ON sub_id_7 = crm_id
    WHERE sub_id_4 = 'CPA' AND status = 'sale' AND {POOLED} AND sub_id_5 IS NOT NULL AND conversions.country IS NOT NULL AND created_at >= t
    GROUP BY crm_id
)
SELECT partner_id, country, count(*) AS registered, count(l.t) AS logged_in, count(c.t) AS clicked, count(b.t) AS bought,
       median(epoch_us(b.t) - epoch_us(r.t)) / {DAY} AS median_days_to_sale
FROM registered r JOIN owners USING (crm_id) LEFT JOIN logged_in l USING (crm_id) LEFT JOIN clicked c USING (crm_id) LEFT JOIN bought b USING (crm_id)
WHERE country IS NOT NULL GROUP BY partner_id, country
"""
