"""CPA sales as they were known when each month closed, beside what later updates made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from romiflow.functions.money import as_double, money_total
from romiflow.plans.reference_sql import POOLED, total
from romiflow.plans.staging import cpa_sales_rows

# The newest version of a conversion is the greatest in these columns, in this order, NULL lowest.
VERSION_ORDER = ("updated_at", "status", "revenue", "click_id", "created_at", "country", "sub_id_5", "sub_id_4", "campaign_group", "ts")


def month_close_restatement(conversions: DataFrame) -> DataFrame:
    """``month, partner_id, country``, closed and current sales and revenue, and ``revenue_change``.

    A version of a conversion was current when a month closed if it came before the next month's first midnight and
    the following version did not. So one look at the next version of every version gives the table as it was known
    at every month's end. Rows without a conversion id or creation time are ignored, repeated rows count once, and
    months, partners and countries without a counting sale in either state have no row.
    """
    versions = conversions.where("conversion_id IS NOT NULL AND created_at IS NOT NULL").groupBy("conversion_id", *VERSION_ORDER).agg(F.lit(1).alias("one"))
    following = F.lead("updated_at").over(Window.partitionBy("conversion_id").orderBy(*VERSION_ORDER))
    month = F.trunc(F.to_date("created_at"), "month")
    close = F.concat(F.add_months(month, 1).cast("string"), F.lit(" 00:00:00"))
    known = versions.select("*", month.alias("month"), close.alias("close"), following.alias("following"))
    known = known.withColumn("is_closed", (F.col("updated_at") < F.col("close")) & (F.col("following").isNull() | (F.col("following") >= F.col("close"))))
    counting = cpa_sales_rows(known.where("is_closed OR following IS NULL")).where("sub_id_5 IS NOT NULL")

    closed, current = F.col("is_closed"), F.col("following").isNull()
    sums = counting.groupBy("month", F.col("sub_id_5").alias("partner_id"), "country").agg(
        F.count_if(closed).alias("closed_sales"), money_total(F.when(closed, F.col("revenue"))).alias("closed"),
        F.count_if(current).alias("current_sales"), money_total(F.when(current, F.col("revenue"))).alias("current"),
    )
    return sums.select(
        "month", "partner_id", "country", "closed_sales", as_double(F.col("closed")).alias("closed_revenue"),
        "current_sales", as_double(F.col("current")).alias("current_revenue"), as_double(F.col("current") - F.col("closed")).alias("revenue_change"),
    )


_NEWEST = "ORDER BY " + ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER)
_COUNTS = f"sub_id_4 = 'CPA' AND status = 'sale' AND {POOLED} AND sub_id_5 IS NOT NULL"

MONTH_CLOSE_RESTATEMENT = f"""
WITH versions AS (
    SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM conversions WHERE conversion_id IS NOT NULL AND created_at IS NOT NULL
), months AS (SELECT DISTINCT month AS closing FROM versions),
closing AS (
    SELECT * FROM months JOIN versions ON updated_at < strftime(closing + INTERVAL 1 MONTH, '%Y-%m-%d 00:00:00')
    QUALIFY row_number() OVER (PARTITION BY closing, conversion_id {_NEWEST}) = 1
), latest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY conversion_id {_NEWEST}) = 1
), both_states AS (
    SELECT month, sub_id_5, country, revenue, TRUE AS closed FROM closing WHERE month = closing AND {_COUNTS}
    UNION ALL SELECT month, sub_id_5, country, revenue, FALSE FROM latest WHERE {_COUNTS}
), sums AS (
    SELECT month, sub_id_5 AS partner_id, country, count(*) FILTER (closed) AS closed_sales, count(*) FILTER (NOT closed) AS current_sales,
           {total("CASE WHEN closed THEN revenue END")} AS a, {total("CASE WHEN NOT closed THEN revenue END")} AS b
    FROM both_states GROUP BY ALL
)
SELECT month, partner_id, country, closed_sales, CAST(a AS DOUBLE) AS closed_revenue, current_sales, CAST(b AS DOUBLE) AS current_revenue,
       CAST(b - a AS DOUBLE) AS revenue_change
FROM sums
"""
