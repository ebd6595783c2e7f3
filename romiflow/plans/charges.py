"""Approved network charges that no newly registered user stands behind, to dispute before paying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from romiflow.functions.keys import partner_key
from romiflow.plans.attribution import owners
from romiflow.plans.cohorts import registration_cohorts
from romiflow.plans.reference_sql import OWNERS, TOUCH_TIME
from romiflow.plans.staging import K


def unbacked_charges(acquisitions: DataFrame, touches: DataFrame) -> DataFrame:
    """``id, partner_id, country, created_at, cost`` of every approved charge that finds no user.

    Within a partner and country, each charge in order of time and id uses up one user who registered on or before
    its day. How many users the charges of earlier days used up follows from running sums: it is their number, less
    the most by which charges ever ran ahead of registrations. So the running window holds one row per day of a
    partner, and only the charges of days on which users run out are put in order, one day at a time.
    Charges without a partner, country or time match nobody.
    """
    charges = acquisitions.where("status = 1").select(
        "id", partner_key("network_id", "affiliates_params5").alias("partner_id"), "country", "created_at",
        F.col("revenue").alias("cost"), F.to_date("created_at").alias("day"),
    )
    users = registration_cohorts(touches).join(owners(touches), "crm_id").select(*K, F.to_date("registered_at").alias("day"))

    counts = charges.groupBy(*K, "day").agg(F.count(F.lit(1)).alias("charges"), F.lit(0).cast("long").alias("users"))
    counts = counts.unionByName(users.groupBy(*K, "day").agg(F.lit(0).cast("long").alias("charges"), F.count(F.lit(1)).alias("users")))
    days = counts.where("partner_id IS NOT NULL AND country IS NOT NULL AND day IS NOT NULL").groupBy(*K, "day").agg(F.sum("charges").alias("charges"), F.sum("users").alias("users"))

    so_far = Window.partitionBy(*K).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*K, "day", "charges", F.sum("charges").over(so_far).alias("all_charges"), F.sum("users").over(so_far).alias("all_users"))
    ahead = F.least(F.lit(0), F.coalesce(F.min(F.col("all_users") - F.col("all_charges")).over(before), F.lit(0)))
    free = F.col("all_users") - (F.col("all_charges") - F.col("charges") + ahead)
    short = days.select(*K, "day", "charges", free.alias("free")).where("charges > free").drop("charges")

    place = F.row_number().over(Window.partitionBy(*K, "day").orderBy("created_at", "id"))
    late = charges.join(short, [*K, "day"]).withColumn("place", place).where("place > free")
    nobody = charges.where("partner_id IS NULL OR country IS NULL OR day IS NULL")
    columns = ["id", *K, "created_at", "cost"]
    return late.select(columns).unionByName(nobody.select(columns))


UNBACKED_CHARGES = rf"""
WITH {OWNERS}, registered AS (
    SELECT crm_id, CAST(min(t) AS DATE) AS day FROM (SELECT crm_id, action, {TOUCH_TIME} AS t FROM touches)
    WHERE action = 'registration' AND t IS NOT NULL GROUP BY crm_id
), users AS (
    SELECT partner_id, country, day FROM registered JOIN owners USING (crm_id)
), charges AS (
    SELECT id, network_id || '_' || coalesce(regexp_replace(affiliates_params5, '\.0$', ''), '') AS partner_id, country, created_at, revenue AS cost
    FROM acquisitions WHERE status = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partner_id, country ORDER BY created_at, id) AS place FROM charges
), spare AS (
    SELECT c.id, c.partner_id, c.country, c.created_at, c.cost, count(u.day) - any_value(c.place) AS spare
    FROM numbered c LEFT JOIN users u ON u.partner_id = c.partner_id AND u.country = c.country AND u.day <= CAST(c.created_at AS DATE)
    GROUP BY ALL
)
SELECT id, partner_id, country, created_at, cost FROM spare
QUALIFY partner_id IS NULL OR country IS NULL OR spare < least(0, coalesce(min(spare) OVER (
    PARTITION BY partner_id, country ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
"""
