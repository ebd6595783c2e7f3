"""Attributed staging tables, one row per ``(partner_id, country)``.

Rows with a NULL partner or country are dropped before grouping. Money is
summed exactly (see ``romiflow.functions.money``) and turned into double on
output; a group whose values are all NULL sums to 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romiflow.config import AD_IMPRESSION, CPA, LEAD_ACTIONS, NOT_SET_PARTNER, UAH_PER_USD
from romiflow.functions.campaigns import pooled_allow_list
from romiflow.functions.money import MONEY, as_double, money, money_total
from romiflow.operators.rates import effective_rate
from romiflow.plans.attribution import (
    RETENTION,
    SEND_ACTIONS,
    attribution_events,
    credit,
)

K = ("partner_id", "country")

# Staging table name -> its measure columns, in output order.
STAGING_MEASURES: dict[str, tuple[str, ...]] = {
    "leads_by_partner": ("registrations", "all_leads"),
    "new_user_sales": ("sales", "revenue"),
    "retention_revenue": ("retention_revenue",),
    "acquisition_cost": ("cost_cpa",),
    "email_cost": ("cost_email",),
    "sms_cost": ("cost_sms",),
    "ad_revenue": ("adsense_revenue",),
}


def lead_rows(touches: DataFrame) -> DataFrame:
    return touches.where(F.col("action").isin(*LEAD_ACTIONS))


def lead_counts(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """``registrations`` and ``all_leads`` per group: rows, not users."""
    return rows.groupBy(*keys).agg(
        F.count_if(F.col("action") == "registration").alias("registrations"),
        F.count(F.lit(1)).alias("all_leads"),
    )


def leads_base(touches: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Lead counts per partner and country, and per any extra ``by`` columns."""
    rows = lead_rows(touches).where(F.col("affid").isNotNull() & F.col("country").isNotNull())
    return lead_counts(rows, [*by, F.col("affid").alias("partner_id"), "country"])


def leads_by_partner(touches: DataFrame) -> DataFrame:
    """Registrations and all lead rows (registration or login) per partner and country."""
    return leads_base(touches)


def cpa_sales_rows(conversions: DataFrame, allow: Column | None = None) -> DataFrame:
    allow = pooled_allow_list() if allow is None else allow
    return conversions.where((F.col("sub_id_4") == CPA) & (F.col("status") == "sale") & allow)


def sales_base(conversions: DataFrame, allow: Column | None = None, by: Sequence[Column] = ()) -> DataFrame:
    """Exact-decimal ``revenue`` and ``sales`` per partner and country (and ``by``)."""
    rows = cpa_sales_rows(conversions, allow).where(
        F.col("sub_id_5").isNotNull() & F.col("country").isNotNull()
    )
    return rows.groupBy(*by, F.col("sub_id_5").alias("partner_id"), "country").agg(
        F.count("conversion_id").alias("sales"), money_total("revenue").alias("revenue")
    )


def new_user_sales(conversions: DataFrame, allow: Column | None = None) -> DataFrame:
    """CPA sales (non-NULL conversion ids) and revenue passing the campaign allow-list."""
    b = sales_base(conversions, allow)
    return b.select(*K, "sales", as_double(F.col("revenue")).alias("revenue"))


def acquisition_base(acquisitions: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    rows = acquisitions.where(
        (F.col("status") == 1) & F.col("partner_full_id").isNotNull() & F.col("country").isNotNull()
    )
    return rows.groupBy(*by, F.col("partner_full_id").alias("partner_id"), "country").agg(
        money_total("revenue").alias("cost_cpa")
    )


def acquisition_cost(acquisitions: DataFrame) -> DataFrame:
    """Approved (status 1) network charges per partner and country: our acquisition cost."""
    b = acquisition_base(acquisitions)
    return b.select(*K, as_double(F.col("cost_cpa")).alias("cost_cpa"))


def ad_base(ad_events: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    rows = ad_events.where(
        (F.col("event_name") == AD_IMPRESSION)
        & (F.col("aff_id") != NOT_SET_PARTNER)
        & F.col("country").isNotNull()
    )
    return rows.groupBy(*by, F.col("aff_id").alias("partner_id"), "country").agg(
        money_total("total_revenue").alias("adsense_revenue")
    )


def ad_revenue(ad_events: DataFrame) -> DataFrame:
    """Ad-impression revenue per partner and country, the not-set partner excluded."""
    b = ad_base(ad_events)
    return b.select(*K, as_double(F.col("adsense_revenue")).alias("adsense_revenue"))


def credited_events(
    touches: DataFrame,
    messages: DataFrame | None = None,
    conversions: DataFrame | None = None,
    email_rates: DataFrame | None = None,
    sms_rates: DataFrame | None = None,
    *,
    allow: Column | None = None,
    sources: Sequence[str] | None = None,
    send_actions: Sequence[str] = SEND_ACTIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Credited sends and retention sales per kind, partner, country and day (``event_time``), and ``by``.

    Retention sales take the conversion's country; sends take the owner's. Sends are
    counted first and priced after, so the rate cards meet only one row per group:
    ``events`` is the number of rows, ``email_usd`` and ``sms_uah`` the price of one send.
    """
    events = attribution_events(messages, conversions, allow=allow, send_actions=send_actions)
    country = F.when(F.col("kind") == RETENTION, F.col("event_country")).otherwise(F.col("owner_country"))
    rows = credit(events, touches, sources=sources).select(
        *by, "kind", F.col("owner_partner").alias("partner_id"), country.alias("country"),
        F.to_date("event_time").cast("timestamp_ntz").alias("event_time"), "revenue",
    )
    daily = rows.where(F.col("country").isNotNull()).groupBy(*by, "kind", *K, "event_time").agg(
        F.count(F.lit(1)).alias("events"), F.sum(money("revenue")).alias("revenue")
    )
    no_price = F.lit(None).cast("double")
    if email_rates is None:
        daily = daily.withColumn("email_usd", no_price)
    else:
        daily = effective_rate(
            daily, email_rates, event_date="event_time", card_from="dt_from", card_to="dt_to",
            cost="cost_usd", out="email_usd", applies=F.col("kind") == "email",
        )
    if sms_rates is None:
        return daily.withColumn("sms_uah", no_price)
    return effective_rate(
        daily, sms_rates, event_date="event_time", card_from="dt_from", card_to="dt_to",
        cost="cost_uah", out="sms_uah", event_key="country", card_key="country", applies=F.col("kind") == "sms",
    )


def times_events(price: Column | str) -> Column:
    """An exact price times the number of events; the count is narrowed so that all 7 decimals stay."""
    return money(price) * F.col("events").cast("decimal(10,0)")


def attributed_base(credited: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Retention revenue, email cost and SMS cost (in UAH) per partner and country.

    ``n_*`` count contributing rows, so each staging table keeps only its own keys.
    """
    kind = F.col("kind")

    def total(when_kind: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(kind == when_kind, value)).cast("decimal(30,7)"), F.lit(0).cast(MONEY))

    def rows(when_kind: str) -> Column:
        return F.coalesce(F.sum(F.when(kind == when_kind, F.col("events"))), F.lit(0).cast("bigint"))

    return credited.groupBy(*by, *K).agg(
        total(RETENTION, F.col("revenue")).alias("retention_revenue"),
        rows(RETENTION).alias("n_retention"),
        total("email", times_events("email_usd")).alias("cost_email"),
        rows("email").alias("n_email"),
        total("sms", times_events("sms_uah")).alias("sms_uah"),
        rows("sms").alias("n_sms"),
    )


def sms_usd(uah: Column) -> Column:
    """A UAH total in USD at the fixed rate, unrounded."""
    return uah.cast("double") / F.lit(float(UAH_PER_USD))


def retention_revenue(
    conversions: DataFrame, touches: DataFrame, *, allow: Column | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Retention-channel sale revenue credited to the owner when the last touch is CPA."""
    base = attributed_base(credited_events(touches, conversions=conversions, allow=allow, sources=sources))
    return base.where(F.col("n_retention") > 0).select(
        *K, as_double(F.col("retention_revenue")).alias("retention_revenue")
    )


def email_cost(messages: DataFrame, touches: DataFrame, email_rates: DataFrame) -> DataFrame:
    """USD cost of CPA-attributed email sends per owner partner and country."""
    base = attributed_base(credited_events(touches, messages, None, email_rates, send_actions=("email",)))
    return base.where(F.col("n_email") > 0).select(*K, as_double(F.col("cost_email")).alias("cost_email"))


def sms_cost(messages: DataFrame, touches: DataFrame, sms_rates: DataFrame) -> DataFrame:
    """USD cost (at the fixed UAH rate) of CPA-attributed SMS sends per owner partner and country."""
    base = attributed_base(credited_events(touches, messages, None, None, sms_rates, send_actions=("sms",)))
    return base.where(F.col("n_sms") > 0).select(*K, sms_usd(F.col("sms_uah")).alias("cost_sms"))
