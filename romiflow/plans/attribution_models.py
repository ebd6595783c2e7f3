"""Retention revenue per traffic source under three rules of credit.

The report shows what the last-touch rule decides: how much each source would earn if its
first touch counted, or if all touches before a sale shared the credit evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from romiflow.functions.money import money_total
from romiflow.operators.history import history_backward
from romiflow.operators.hot import hot_keys
from romiflow.plans.attribution import retention_candidates
from romiflow.plans.reference_sql import POOLED, RETENTION_IN, TOUCH_TIME
from romiflow.sources.typed import touch_log


def attribution_model_comparison(conversions: DataFrame, touches: DataFrame, hot: list[str] | None = None) -> DataFrame:
    """``utm_source, touched_sales, first_touch, last_touch, shared_touch``, money in USD.

    The touches of a sale are all its user's touches up to its time. Sales of one user and moment are added up
    first; each then meets the sources of its user, with running counts instead of the touches themselves.
    Sales without touches are left out; a NULL source is a source of its own. ``hot`` names users with very many
    rows; they are looked up if it is not given.
    """
    sales = retention_candidates(conversions).where("sub_id_7 IS NOT NULL AND created_at IS NOT NULL")
    sales = sales.groupBy(F.col("sub_id_7").alias("user"), F.col("created_at").alias("at")).agg(F.count(F.lit(1)).alias("sales"), money_total("revenue").alias("revenue"))
    log = touch_log(touches).where("crm_id IS NOT NULL AND touch_time IS NOT NULL")
    log = log.select(F.col("crm_id").alias("user"), F.col("touch_time").alias("at"), "utm_source", "export_row")
    if hot is None:
        hot = hot_keys(touches.select("crm_id"))

    sources = log.groupBy("user", "utm_source").agg(F.min("at").alias("since"))
    asked = sales.join(sources, "user").where("since <= at").drop("since")
    seen = history_backward(asked, log, keys=["user", "utm_source"], time="at", order="export_row", hot=hot)
    sale = Window.partitionBy("user", "at")
    revenue = F.col("revenue").cast("double")
    credit = seen.select(
        "utm_source",
        "sales",
        F.when(F.col("first") == F.min("first").over(sale), F.col("revenue")).alias("first_touch"),
        F.when(F.col("last") == F.max("last").over(sale), F.col("revenue")).alias("last_touch"),
        (revenue * F.col("seen") / F.sum("seen").over(sale)).alias("shared_touch"),
    )
    return credit.groupBy("utm_source").agg(
        F.sum("sales").alias("touched_sales"),
        money_total("first_touch").cast("double").alias("first_touch"),
        money_total("last_touch").cast("double").alias("last_touch"),
        F.sum("shared_touch").alias("shared_touch"),
    )


ATTRIBUTION_MODEL_COMPARISON = f"""
WITH sales AS (
    SELECT row_number() OVER () AS sale, sub_id_7, created_at AS sold_at, coalesce(revenue, 0) AS revenue FROM conversions
    WHERE sub_id_4 IN {RETENTION_IN} AND status = 'sale' AND {POOLED}
), pairs AS (
    SELECT sale, revenue, utm_source,
           row_number() OVER (PARTITION BY sale ORDER BY touched_at, export_row) AS place,
           count(*) OVER (PARTITION BY sale) AS touches
    FROM sales JOIN (SELECT crm_id, {TOUCH_TIME} AS touched_at, utm_source, export_row FROM touches)
      ON crm_id = sub_id_7 AND touched_at <= sold_at
)
SELECT utm_source, CAST(count(DISTINCT sale) AS BIGINT) AS touched_sales,
       CAST(coalesce(sum(revenue) FILTER (place = 1), 0) AS DOUBLE) AS first_touch,
       CAST(coalesce(sum(revenue) FILTER (place = touches), 0) AS DOUBLE) AS last_touch,
       sum(revenue / touches) AS shared_touch
FROM pairs GROUP BY utm_source
"""
