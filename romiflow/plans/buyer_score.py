"""Scores every new user's chance of buying from their first week in the CRM.

Sales come weeks after registration. The score shows weak partner traffic earlier: average it per partner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romiflow.plans.cohorts import registration_cohorts
from romiflow.sources.typed import touch_log

# Days of touches a score may see, and days after these in which a purchase counts.
SEEN, AWAITED = 7, 60
# The model learns from users registered before this day.
LEARN_BEFORE = dt.date(2025, 12, 1)
FEATURES = ("touches", "logins", "offer_clicks", "other_clicks", "active_days")


def _after(days: int) -> Column:
    return F.col("registered_at") + F.expr(f"INTERVAL '{days}' DAY")


def first_week(touches: DataFrame) -> DataFrame:
    """Per registered user: ``registered_at`` and what they did from then until 7 days later."""
    log = touch_log(touches).where("crm_id IS NOT NULL AND touch_time IS NOT NULL")
    seen = log.join(registration_cohorts(touches), "crm_id").where((F.col("touch_time") >= F.col("registered_at")) & (F.col("touch_time") < _after(SEEN)))

    def times(*actions: str) -> Column:
        return F.count_if(F.col("action").isin(*actions))

    # One row per user and day first, so that a busy user's touches are collapsed early.
    daily = seen.groupBy("crm_id", "registered_at", F.to_date("touch_time").alias("day")).agg(
        F.count(F.lit(1)).alias("touches"), times("login").alias("logins"), times("click_offer").alias("offer_clicks"), times("click_sms", "click_email").alias("other_clicks")
    )
    return daily.groupBy("crm_id", "registered_at").agg(*(F.sum(c).alias(c) for c in FEATURES[:-1]), F.count(F.lit(1)).alias("active_days"))


def with_outcome(users: DataFrame, conversions: DataFrame) -> DataFrame:
    """Adds ``bought``: a sale of any channel in the 60 days after the first week; NULL where these aren't over."""
    sales = conversions.where("status = 'sale' AND sub_id_7 IS NOT NULL").select(F.col("sub_id_7").alias("crm_id"), F.col("created_at").alias("sold_at"))
    buyers = sales.join(users.select("crm_id", "registered_at"), "crm_id").where((F.col("sold_at") >= _after(SEEN)) & (F.col("sold_at") < _after(SEEN + AWAITED)))
    buyers = buyers.select("crm_id").distinct().withColumn("is_buyer", F.lit(True))
    known_until = F.lit(conversions.agg(F.max("created_at").cast("string")).first()[0]).cast("timestamp_ntz")
    bought = F.when(_after(SEEN + AWAITED) <= known_until, F.coalesce("is_buyer", F.lit(False)))
    return users.join(buyers, "crm_id", "left").withColumn("bought", bought).drop("is_buyer")


def fit(users: DataFrame) -> Column:
    """The chance of buying as an expression over FEATURES, by logistic regression on users with a known outcome.

    Users with equal features are learned as one weighted row. With too few outcomes to tell buyers apart, everyone
    gets the share of buyers.
    """
    logs = [F.log1p(c).alias(c) for c in FEATURES]
    counts = users.where("bought IS NOT NULL").groupBy(*FEATURES, F.col("bought").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    counts = counts.checkpoint()
    total = dict(counts.groupBy("label").agg(F.sum("weight")).collect())
    if min(total.get(0.0, 0), total.get(1.0, 0)) < 10:
        return F.lit((total.get(1.0, 0) + 1) / (sum(total.values()) + 2))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(counts.select(*logs, "label", "weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(rows)
    terms = [F.log1p(c) * float(w) for c, w in zip(FEATURES, model.coefficients, strict=True)]
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))


def new_user_buyer_score(touches: DataFrame, conversions: DataFrame, learn_before: dt.date = LEARN_BEFORE) -> DataFrame:
    """``crm_id, registered_at, bought, score`` for every user with a registration whose time parses.

    ``score`` is the chance of a sale in the 60 days after the first week. It is learned from users registered before
    ``learn_before`` and uses touches of the first week alone. ``bought`` tells what happened, NULL if still open.
    """
    users = with_outcome(first_week(touches), conversions)
    chance = fit(users.where(F.col("registered_at") < F.lit(learn_before).cast("timestamp_ntz")))
    return users.select("crm_id", "registered_at", "bought", chance.alias("score"))
