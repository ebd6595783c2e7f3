"""Which partners really earn or lose money on new users, and which have too few users to tell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romiflow.functions.money import as_double, money_total, zero_if_null
from romiflow.plans.reference_sql import ACQUISITION_COST, NEW_USER_SALES, POOLED, total
from romiflow.plans.staging import K, acquisition_base, cpa_sales_rows, sales_base

# Half the width of a 95% interval, in standard errors.
Z = 1.96


def partner_profit_confidence(touches: DataFrame, conversions: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """``partner_id, country, users, profit, profit_low, profit_high, verdict`` per partner with registered users.

    The interval follows from how much the revenue of single users spreads in the whole country, since a small
    partner's own users say little about that. Users are reduced to one row per partner first, so repeated touches
    and busy users neither change the result nor fill a task.
    """
    registered = touches.where("action = 'registration' AND crm_id IS NOT NULL AND affid IS NOT NULL AND country IS NOT NULL")
    registered = registered.select(F.col("affid").alias("partner_id"), "country", F.col("crm_id").alias("user")).distinct()
    bought = cpa_sales_rows(conversions).where("sub_id_5 IS NOT NULL AND country IS NOT NULL AND sub_id_7 IS NOT NULL")
    bought = bought.groupBy(F.col("sub_id_5").alias("partner_id"), "country", F.col("sub_id_7").alias("user")).agg(money_total("revenue").alias("value"))
    users = registered.join(bought, [*K, "user"], "left").select(*K, as_double(zero_if_null("value")).alias("value"))

    spread = users.groupBy("country").agg(F.stddev_pop("value").alias("spread"))
    partners = users.groupBy(*K).agg(F.count(F.lit(1)).alias("users")).join(spread, "country")
    partners = partners.join(sales_base(conversions), [*K], "left").join(acquisition_base(acquisitions), [*K], "left")
    profit = as_double(zero_if_null("revenue") - zero_if_null("cost_cpa"))
    margin = F.lit(Z) * F.col("spread") * F.sqrt("users")
    out = partners.select(*K, "users", profit.alias("profit"), (profit - margin).alias("profit_low"), (profit + margin).alias("profit_high"))
    return out.withColumn("verdict", F.when(F.col("profit_low") > 0, "earning").when(F.col("profit_high") < 0, "losing").otherwise("unclear"))


PARTNER_PROFIT_CONFIDENCE = f"""
WITH registered AS (
    SELECT DISTINCT affid AS partner_id, country, crm_id FROM touches
    WHERE action = 'registration' AND crm_id IS NOT NULL AND affid IS NOT NULL AND country IS NOT NULL
), bought AS (
    SELECT sub_id_5 AS partner_id, country, sub_id_7 AS crm_id, CAST({total("revenue")} AS DOUBLE) AS value FROM conversions
    WHERE sub_id_4 = 'CPA' AND status = 'sale' AND {POOLED} GROUP BY ALL
), users AS (
    SELECT partner_id, country, coalesce(value, 0) AS value FROM registered LEFT JOIN bought USING (partner_id, country, crm_id)
), spreads AS (
    SELECT country, stddev_pop(value) AS spread FROM users GROUP BY country
), partners AS (
    SELECT partner_id, country, count(*) AS users FROM users GROUP BY ALL
), bounds AS (
    SELECT partner_id, country, users, CAST(coalesce(CAST(revenue AS DECIMAL(20, 7)), 0) - coalesce(CAST(cost_cpa AS DECIMAL(20, 7)), 0) AS DOUBLE) AS profit,
           {Z} * spread * sqrt(users) AS margin
    FROM partners JOIN spreads USING (country) LEFT JOIN ({NEW_USER_SALES}) USING (partner_id, country) LEFT JOIN ({ACQUISITION_COST}) USING (partner_id, country)
)
SELECT partner_id, country, users, profit, profit - margin AS profit_low, profit + margin AS profit_high,
       CASE WHEN profit - margin > 0 THEN 'earning' WHEN profit + margin < 0 THEN 'losing' ELSE 'unclear' END AS verdict
FROM bounds
"""
