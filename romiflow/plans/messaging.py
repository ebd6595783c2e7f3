"""What messages to users cost and bring: returns per scenario, and sales in the days around a message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romiflow.config import CPA, UAH_PER_USD
from romiflow.functions.campaigns import pooled_allow_list
from romiflow.functions.money import as_double, money_total
from romiflow.operators.asof import asof_backward
from romiflow.operators.hot import hot_keys
from romiflow.plans.attribution import credit, price_sends, retention_candidates
from romiflow.plans.cohorts import registration_cohorts
from romiflow.plans.reference_sql import OWNERS, POOLED, SEND_DATE, TOUCH_TIME, card, total, touch_pick
from romiflow.sources.typed import send_log

CHANNELS = ("email", "sms", "push")
# Days before and after a message that the response curve shows.
REACH = 14


def scenario_returns(messages: DataFrame, touches: DataFrame, conversions: DataFrame, email_rates: DataFrame, sms_rates: DataFrame) -> DataFrame:
    """``has_send, action, scenario_name, sends, cost_usd, sales, revenue, profit, romi`` per messaging scenario.

    Sends and retention sales count if the user's last touch before them is CPA and the user has an owner. A sale
    belongs to the scenario of the user's latest such send in its own channel, however old; sales that no send
    precedes are listed per channel with ``has_send`` false. Pushes and sends without a rate cost nothing.
    """
    sends = send_log(messages).where(F.col("action").isin(*CHANNELS))
    sends = sends.select(F.col("action").alias("kind"), "id", F.col("subid").alias("user"), F.col("send_date").alias("event_time"), "scenario_name")
    sends = credit(sends, touches)
    sales = retention_candidates(conversions).where(F.col("sub_id_4").isin(*CHANNELS))
    sales = sales.select(F.col("sub_id_4").alias("kind"), F.col("sub_id_7").alias("user"), F.col("created_at").alias("event_time"), "revenue")
    channel = F.concat("kind", F.lit(":"), "user").alias("channel")
    sales, sent = credit(sales, touches).select("kind", "event_time", "revenue", channel), sends.select("id", "event_time", "scenario_name", channel)
    placed = asof_backward(
        sales, sent, left_key="channel", right_key="channel", left_time="event_time", right_time="event_time",
        right_order=["id"], payload=["scenario_name"], prefix="sent_", matched="has_send", hot=hot_keys(sent.select("channel"), sales.select("channel")),
    )

    none = F.lit(0).cast("double")
    costs = price_sends(sends, email_rates, sms_rates).select(
        F.lit(True).alias("has_send"), F.col("kind").alias("action"), "scenario_name", F.lit(1).alias("sends"),
        F.col("email_usd").alias("usd"), F.col("sms_uah").alias("uah"), F.lit(0).alias("sales"), none.alias("revenue"),
    )
    earned = placed.select(
        "has_send", F.col("kind").alias("action"), F.col("sent_scenario_name").alias("scenario_name"), F.lit(0).alias("sends"),
        none.alias("usd"), none.alias("uah"), F.lit(1).alias("sales"), "revenue",
    )
    sums = costs.unionByName(earned).groupBy("has_send", "action", "scenario_name").agg(
        F.sum("sends").alias("sends"), (as_double(money_total("usd")) + as_double(money_total("uah")) / UAH_PER_USD).alias("cost_usd"),
        F.sum("sales").alias("sales"), as_double(money_total("revenue")).alias("revenue"),
    )
    profit = F.col("revenue") - F.col("cost_usd")
    return sums.select("*", profit.alias("profit"), F.when(F.col("cost_usd") != 0, 100 * profit / F.col("cost_usd")).alias("romi"))


def message_response_curve(messages: DataFrame, touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """``action, day_offset, sends, sales, revenue, revenue_per_send`` for each day from 14 before to 14 after a message.

    A delivered message counts if all these days lie within the time that sales are known for and after its user's
    registration. Sales of all channels count, once for every message they are near to. Messages and sales are first
    counted per user and day, and meet in spans of 29 days, so a user's messages are never paired with all their sales.
    """
    sales = conversions.where((F.col("status") == "sale") & pooled_allow_list() & F.col("created_at").isNotNull())
    sales = sales.select(F.col("sub_id_7").alias("user"), F.to_date("created_at").alias("sale_day"), "revenue")
    first, last = (F.lit(day).cast("date") for day in sales.agg(F.min("sale_day"), F.max("sale_day")).first())
    sales = sales.where("user IS NOT NULL").groupBy("user", "sale_day").agg(F.count(F.lit(1)).alias("sales"), money_total("revenue").alias("revenue"))

    sent = send_log(messages).where(F.col("action").isin(*CHANNELS) & (F.col("status") == "success") & F.col("subid").isNotNull())
    sent = sent.select("action", "id", F.col("subid").alias("user"), F.to_date("send_date").alias("day"))
    sent = sent.where((F.date_sub("day", REACH) >= first) & (F.date_add("day", REACH) <= last)).distinct()
    sent = sent.groupBy("action", "user", "day").agg(F.count(F.lit(1)).alias("sends"))
    registered = registration_cohorts(touches).select(F.col("crm_id").alias("user"), F.to_date("registered_at").alias("registered"))
    sent = sent.join(registered, "user").where(F.col("registered") < F.date_sub("day", REACH)).drop("registered")

    def span(day: Column) -> Column:
        return F.floor(F.unix_date(day) / (2 * REACH + 1))

    spans = F.explode(F.sequence(span(F.date_sub("day", REACH)), span(F.date_add("day", REACH)))).alias("span")
    near = sent.select("*", spans).join(sales.withColumn("span", span(F.col("sale_day"))), ["user", "span"])
    near = near.withColumn("day_offset", F.date_diff("sale_day", "day")).where(F.abs("day_offset") <= REACH)
    sums = near.groupBy("action", "day_offset").agg(
        F.sum(F.col("sends") * F.col("sales")).alias("sales"), F.sum(F.col("revenue") * F.col("sends").cast("decimal(10,0)")).alias("revenue")
    )
    curve = sent.groupBy("action").agg(F.sum("sends").alias("sends")).select("*", F.explode(F.sequence(F.lit(-REACH), F.lit(REACH))).alias("day_offset"))
    curve = curve.join(sums, ["action", "day_offset"], "left").fillna(0, ["sales"])
    revenue = F.coalesce(as_double(F.col("revenue")), F.lit(0.0))
    return curve.select("action", "day_offset", "sends", "sales", revenue.alias("revenue"), (revenue / F.col("sends")).alias("revenue_per_send"))


_CHANNELS = "('email', 'sms', 'push')"

SCENARIO_RETURNS = f"""
WITH {touch_pick()}, {OWNERS}, {card("email_rates", "cost_usd", False)}, {card("sms_rates", "cost_uah", True)},
sends AS (
    SELECT id, action, scenario_name, subid, country, send_date
    FROM (SELECT id, action, scenario_name, subid, {SEND_DATE} AS send_date FROM messages WHERE action IN {_CHANNELS}) JOIN owners ON subid = crm_id
), gated AS (
    SELECT s.* FROM sends s ASOF JOIN touch_pick t ON s.subid = t.crm_id AND s.send_date >= t.touch_time WHERE t.utm_source = '{CPA}'
), priced AS (
    SELECT g.action, g.scenario_name, CASE WHEN c.dt_to IS NULL OR g.send_date < c.dt_to THEN c.cost END AS usd, NULL AS uah
    FROM (FROM gated WHERE action = 'email') g ASOF LEFT JOIN email_rates_card c ON CAST(g.send_date AS DATE) >= c.dt_from
    UNION ALL
    SELECT g.action, g.scenario_name, NULL, CASE WHEN c.dt_to IS NULL OR g.send_date < c.dt_to THEN c.cost END
    FROM (FROM gated WHERE action = 'sms') g ASOF LEFT JOIN sms_rates_card c ON g.country = c.country AND CAST(g.send_date AS DATE) >= c.dt_from
    UNION ALL
    SELECT action, scenario_name, NULL, NULL FROM gated WHERE action = 'push'
), sold AS (
    SELECT sub_id_4 AS action, sub_id_7 AS subid, created_at, revenue FROM conversions JOIN owners ON sub_id_7 = crm_id
    WHERE sub_id_4 IN {_CHANNELS} AND status = 'sale' AND {POOLED}
), credited AS (
    SELECT s.* FROM sold s ASOF JOIN touch_pick t ON s.subid = t.crm_id AND s.created_at >= t.touch_time WHERE t.utm_source = '{CPA}'
), latest AS (
    FROM gated QUALIFY row_number() OVER (PARTITION BY subid, action, send_date ORDER BY id DESC) = 1
), stacked AS (
    SELECT TRUE AS has_send, action, scenario_name, 1 AS send, usd, uah, 0 AS sale, NULL AS revenue FROM priced
    UNION ALL
    SELECT l.id IS NOT NULL, s.action, l.scenario_name, 0, NULL, NULL, 1, s.revenue
    FROM credited s ASOF LEFT JOIN latest l ON s.subid = l.subid AND s.action = l.action AND s.created_at >= l.send_date
), sums AS (
    SELECT has_send, action, scenario_name, CAST(sum(send) AS BIGINT) AS sends,
           CAST({total("usd")} AS DOUBLE) + CAST({total("uah")} AS DOUBLE) / {UAH_PER_USD} AS cost_usd,
           CAST(sum(sale) AS BIGINT) AS sales, CAST({total("revenue")} AS DOUBLE) AS revenue
    FROM stacked GROUP BY ALL
)
SELECT *, revenue - cost_usd AS profit, CASE WHEN cost_usd <> 0 THEN 100 * (revenue - cost_usd) / cost_usd END AS romi FROM sums
"""

MESSAGE_RESPONSE_CURVE = f"""
WITH sales AS (
    SELECT sub_id_7, CAST(created_at AS DATE) AS sale_day, revenue FROM conversions WHERE status = 'sale' AND {POOLED} AND created_at IS NOT NULL
), registered AS (
    SELECT crm_id, min(t) AS t FROM (SELECT crm_id, action, {TOUCH_TIME} AS t FROM touches)
    WHERE action = 'registration' AND t IS NOT NULL GROUP BY crm_id
), sent AS (
    SELECT DISTINCT action, id, subid, CAST({SEND_DATE} AS DATE) AS day FROM messages WHERE action IN {_CHANNELS} AND status = 'success'
), counting AS (
    SELECT sent.* FROM sent JOIN registered ON subid = crm_id
    WHERE t < day - {REACH} AND day - {REACH} >= (SELECT min(sale_day) FROM sales) AND day + {REACH} <= (SELECT max(sale_day) FROM sales)
), near AS (
    SELECT action, sale_day - day AS day_offset, count(*) AS sales, CAST({total("revenue")} AS DOUBLE) AS revenue
    FROM counting JOIN sales ON subid = sub_id_7 AND sale_day BETWEEN day - {REACH} AND day + {REACH} GROUP BY ALL
)
SELECT action, CAST(day_offset AS INTEGER) AS day_offset, sends, coalesce(sales, 0) AS sales, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0) / sends AS revenue_per_send
FROM (SELECT action, count(*) AS sends, unnest(range(-{REACH}, {REACH} + 1)) AS day_offset FROM counting GROUP BY action)
LEFT JOIN near USING (action, day_offset)
"""
