"""Last-touch attribution of sends and retention conversions.

Two rules decide who earns a retention event:

* the **owner** of a user is the first touch row in file order (smallest
  ``export_row``) that carries a partner key; it gives the partner (and, for
  sends, the country) and is unrelated to time;
* the **last touch** of an event is the user's latest touch at or before the
  event time (ties to the greatest ``export_row``), whatever its action or
  source. The event is credited only when that touch's source is ``CPA``.

Sends are dated by day and compared at midnight, so a touch later that day is
not seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romiflow.config import CPA, RETENTION_CHANNELS, UAH_PER_USD
from romiflow.functions.campaigns import pooled_allow_list
from romiflow.operators.asof import asof_backward
from romiflow.operators.firsts import first_per_key
from romiflow.operators.hot import hot_keys
from romiflow.operators.rates import effective_rate
from romiflow.sources.typed import send_log, touch_log

SEND_ACTIONS = ("email", "sms")
RETENTION = "retention"


def owners(touches: DataFrame) -> DataFrame:
    """``crm_id, partner_id, country`` of each user's first partner-carrying touch row."""
    carrying = touches.where(F.col("crm_id").isNotNull() & F.col("affid").isNotNull())
    first = first_per_key(carrying, ["crm_id"], ["export_row"], ["affid", "country"])
    return first.select("crm_id", F.col("affid").alias("partner_id"), "country")


def last_touch(
    events: DataFrame,
    touches: DataFrame,
    *,
    user: str,
    time: str,
    sources: Sequence[str] | None = None,
    source_col: str = "last_source",
    row_col: str = "last_export_row",
    matched: str | None = "has_touch",
) -> DataFrame:
    """Add the source and ``export_row`` of each event's last touch.

    ``sources`` restricts the candidate touches (e.g. to recognised traffic
    sources). Touches with a NULL or unparseable time are ignored.
    """
    log = touch_log(touches)
    if sources is not None:
        log = log.where(F.col("utm_source").isin(*sources))
    out = asof_backward(
        events,
        log,
        left_key=user,
        right_key="crm_id",
        left_time=time,
        right_time="touch_time",
        right_order=["export_row"],
        payload=["utm_source", "export_row"],
        prefix="_lt_",
        matched=matched,
        hot=hot_keys(touches.select("crm_id"), events.select(user)),
    )
    return out.withColumnRenamed("_lt_utm_source", source_col).withColumnRenamed("_lt_export_row", row_col)


def retention_candidates(conversions: DataFrame, allow: Column | None = None) -> DataFrame:
    """Retention-channel sales whose campaign labels pass the allow-list."""
    allow = pooled_allow_list() if allow is None else allow
    return conversions.where(
        F.col("sub_id_4").isin(*RETENTION_CHANNELS) & (F.col("status") == "sale") & allow
    )


def attribution_events(
    messages: DataFrame | None = None,
    conversions: DataFrame | None = None,
    *,
    allow: Column | None = None,
    send_actions: Sequence[str] | None = SEND_ACTIONS,
) -> DataFrame:
    """Sends and retention sales as one event frame, so they are attributed in one pass.

    Columns: ``kind`` (send action or ``retention``), ``event_id``, ``user``,
    ``event_time``, ``event_country`` and ``revenue`` (conversions only).
    ``send_actions`` selects the send channels; ``None`` keeps every send.
    """
    parts = []
    if messages is not None:
        sends = send_log(messages)
        if send_actions is not None:
            sends = sends.where(F.col("action").isin(*send_actions))
        parts.append(
            sends.select(
                F.col("action").alias("kind"),
                F.col("id").alias("event_id"),
                F.col("subid").alias("user"),
                F.col("send_date").alias("event_time"),
                F.lit(None).cast("string").alias("event_country"),
                F.lit(None).cast("double").alias("revenue"),
            )
        )
    if conversions is not None:
        sales = retention_candidates(conversions, allow)
        parts.append(
            sales.select(
                F.lit(RETENTION).alias("kind"),
                F.col("conversion_id").alias("event_id"),
                F.col("sub_id_7").alias("user"),
                F.col("created_at").alias("event_time"),
                F.col("country").alias("event_country"),
                F.col("revenue"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _owner_columns(touches: DataFrame) -> DataFrame:
    return owners(touches).select(
        F.col("crm_id").alias("_owner_user"),
        F.col("partner_id").alias("owner_partner"),
        F.col("country").alias("owner_country"),
    )


def attribute(events: DataFrame, touches: DataFrame, *, sources: Sequence[str] | None = None) -> DataFrame:
    """Add last touch, owner and the ``credited`` flag to an event frame."""
    touched = last_touch(events, touches, user="user", time="event_time", sources=sources)
    own = _owner_columns(touches)
    joined = touched.join(own, touched["user"] == own["_owner_user"], "left").drop("_owner_user")
    credited = F.coalesce((F.col("last_source") == CPA) & F.col("owner_partner").isNotNull(), F.lit(False))
    return joined.withColumn("credited", credited)


def credit(events: DataFrame, touches: DataFrame, *, sources: Sequence[str] | None = None) -> DataFrame:
    """The credited events only, with last touch and owner; others are dropped before the owner join."""
    touched = last_touch(events, touches, user="user", time="event_time", sources=sources)
    touched = touched.where(F.col("last_source") == CPA)
    own = _owner_columns(touches)
    return touched.join(own, touched["user"] == own["_owner_user"], "inner").drop("_owner_user")


def price_sends(attributed: DataFrame, email_rates: DataFrame, sms_rates: DataFrame) -> DataFrame:
    """Add ``email_usd`` to email sends and ``sms_uah`` to SMS sends (NULL when unpriced).

    Email sends use the email card; SMS sends the card of the owner's country.
    """
    priced = effective_rate(
        attributed, email_rates, event_date="event_time", card_from="dt_from", card_to="dt_to",
        cost="cost_usd", out="email_usd", applies=F.col("kind") == "email",
    )
    return effective_rate(
        priced, sms_rates, event_date="event_time", card_from="dt_from", card_to="dt_to",
        cost="cost_uah", out="sms_uah", event_key="owner_country", card_key="country",
        applies=F.col("kind") == "sms",
    )


def send_cost_usd() -> Column:
    """USD cost of a priced send: the email rate, or the SMS rate at the fixed UAH rate."""
    return F.when(F.col("kind") == "email", F.col("email_usd")).when(
        F.col("kind") == "sms", F.col("sms_uah") / F.lit(float(UAH_PER_USD))
    )
