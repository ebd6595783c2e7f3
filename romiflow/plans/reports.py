"""Dashboard pages, filters, drill-down, date ranges and trends over the mart.

Pages and filters read the finished mart (one row per partner and country).
Drill-down totals re-aggregate the exact base measures and recompute every
ratio. Date-ranged and trend views filter or bucket each source by its own
time before aggregating, while attribution still sees the full touch history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from romiflow.functions.keys import network_of
from romiflow.functions.money import as_double
from romiflow.operators.rates import effective_rate
from romiflow.plans.mart import BASE_MEASURES, COUNT_MEASURES, MART_COLUMNS, MONEY_MEASURES, derived_columns, join_on_spine
from romiflow.plans.staging import (
    K,
    acquisition_base,
    ad_base,
    attributed_base,
    credited_events,
    lead_rows,
    leads_base,
    sales_base,
    sms_usd,
    times_events,
)
from romiflow.sources.tables import PART_COL
from romiflow.sources.typed import send_date, touch_time

PAGES = {
    "leads": ("registrations", "all_leads", "unique_pct", "cr_pct", "epl_primary", "epl_total"),
    "sales_retention": (
        "sales", "revenue", "cost_cpa", "profit", "romi_new_user", "retention_revenue", "cost_email",
        "cost_sms", "retention_cost", "retention_profit", "romi_retention",
    ),
    "ads": ("all_leads", "adsense_revenue", "revenue_tot"),
    "overview": ("revenue_tot", "cost_tot", "profit_tot", "gpm_pct", "romi_tot"),
}


def report_page(mart: DataFrame, page: str) -> DataFrame:
    """One dashboard page: key, network and the page's columns, values unchanged."""
    return mart.select(*K, network_of("partner_id").alias("network_id"), *PAGES[page])


def with_network(mart: DataFrame) -> DataFrame:
    """The mart with ``network_id`` as second column, for export."""
    cols = list(mart.columns)
    return mart.select(cols[0], network_of("partner_id").alias("network_id"), *cols[1:])


def top_partners_by_profit(mart: DataFrame, n: int = 10) -> DataFrame:
    """Per country, the ``n`` partners with the highest total profit (ties by partner id)."""
    w = Window.partitionBy("country").orderBy(F.desc("profit_tot"), F.asc("partner_id"))
    ranked = mart.select("country", "partner_id", "profit_tot", "romi_tot").withColumn(
        "rank", F.row_number().over(w).cast("bigint")
    )
    return ranked.where(F.col("rank") <= n).select("country", "rank", "partner_id", "profit_tot", "romi_tot")


def mart_slice(
    mart: DataFrame,
    countries: Iterable[str] = (),
    networks: Iterable[str] = (),
    partners: Iterable[str] = (),
) -> DataFrame:
    """Mart rows for the chosen countries, networks and partners; an empty choice is no filter."""
    out = mart
    countries, networks, partners = list(countries), list(networks), list(partners)
    if countries:
        out = out.where(F.col("country").isin(*countries))
    if networks:
        out = out.where(network_of("partner_id").isin(*networks))
    if partners:
        out = out.where(F.col("partner_id").isin(*partners))
    return out


ROLLUP_LEVELS = {0: "partner", 1: "network", 3: "country", 7: "total"}


def mart_rollup(base: DataFrame) -> DataFrame:
    """Totals by country, network and partner, ratios recomputed from summed base measures."""
    b = base.withColumn("network_id", network_of("partner_id"))
    sums = [F.sum(c).alias(c) for c in COUNT_MEASURES] + [
        F.sum(c).cast("decimal(30,7)").alias(c) for c in MONEY_MEASURES
    ]
    agg = b.rollup("country", "network_id", "partner_id").agg(*sums, F.grouping_id().alias("_g"))
    level = F.element_at(F.create_map(*[x for k, v in ROLLUP_LEVELS.items() for x in (F.lit(k), F.lit(v))]), F.col("_g"))
    derived = derived_columns(agg.withColumn("level", level).drop("_g"))
    rest = [c for c in MART_COLUMNS if c not in K]
    return derived.select("level", "country", "network_id", "partner_id", *rest)


def _lit_ts(d: dt.date | str) -> Column:
    return F.lit(str(d)).cast("date").cast("timestamp_ntz")


def mart_date_range(
    touches: DataFrame,
    messages: DataFrame,
    conversions: DataFrame,
    acquisitions: DataFrame,
    ad_events: DataFrame,
    email_rates: DataFrame,
    sms_rates: DataFrame,
    start: dt.date | str = "2025-07-01",
    end: dt.date | str = "2026-01-01",
) -> DataFrame:
    """The mart over ``[start, end)``, each source filtered on its own time.

    The spine is every key with a lead row timed before ``end``; last touches
    and owners still use the whole touch history.
    """
    lo, hi = _lit_ts(start), _lit_ts(end)

    def in_range(t: Column) -> Column:
        return (t >= lo) & (t < hi)

    def range_months(df: DataFrame, upper_only: bool = False) -> DataFrame:
        # On a month-partitioned layer, keep only the months the range touches (prunes folders).
        if PART_COL not in df.columns:
            return df
        m = F.col(PART_COL)
        below = m < hi.cast("date")
        return df.where(below if upper_only else below & (m >= F.trunc(lo.cast("date"), "month")))

    t_time = touch_time(touches)
    spine = (
        lead_rows(range_months(touches, upper_only=True))
        .where((t_time < hi) & F.col("affid").isNotNull() & F.col("country").isNotNull())
        .select(F.col("affid").alias("partner_id"), "country")
        .distinct()
    )
    leads = leads_base(range_months(touches).where(in_range(t_time)))
    sends = range_months(messages).where(in_range(send_date(messages)))
    sales_rows = range_months(conversions).where(in_range(F.col("created_at")))
    credited = credited_events(touches, sends, sales_rows, email_rates, sms_rates)
    parts = [
        leads,
        sales_base(sales_rows),
        attributed_base(credited).select(*K, "retention_revenue", "cost_email", "sms_uah"),
        acquisition_base(range_months(acquisitions).where(in_range(F.col("created_at")))),
        ad_base(range_months(ad_events).where(in_range(F.col("date").cast("timestamp_ntz")))),
    ]
    return derived_columns(join_on_spine(spine, parts))


def _bucketed_measures(parts: Sequence[DataFrame], bucket: str, measures: Sequence[str]) -> DataFrame:
    """Sum per (bucket, key) the measures of several partial tables; absent measures are 0."""
    wide = []
    for p in parts:
        wide.append(
            p.select(
                bucket, *K,
                *[
                    (F.col(m) if m in p.columns else F.lit(0).cast("bigint" if m in COUNT_MEASURES else "decimal(30,7)")).alias(m)
                    for m in measures
                ],
            )
        )
    out = wide[0]
    for w in wide[1:]:
        out = out.unionByName(w)
    sums = [
        (F.sum(m) if m in COUNT_MEASURES else F.sum(m).cast("decimal(30,7)")).alias(m) for m in measures
    ]
    return out.groupBy(bucket, *K).agg(*sums)


def mart_monthly(
    touches: DataFrame,
    messages: DataFrame,
    conversions: DataFrame,
    acquisitions: DataFrame,
    ad_events: DataFrame,
    email_rates: DataFrame,
    sms_rates: DataFrame,
) -> DataFrame:
    """Monthly base measures per partner and country, each source bucketed by its own time."""

    def month(t: Column) -> Column:
        return F.trunc(F.to_date(t), "month")

    touch_month = month(touch_time(touches))
    credited = credited_events(touches, messages, conversions, email_rates, sms_rates)
    credited = credited.withColumn("month", month(F.col("event_time"))).where(F.col("month").isNotNull())
    parts = [
        leads_base(touches.where(touch_month.isNotNull()), by=[touch_month.alias("month")]),
        sales_base(conversions.where(F.col("created_at").isNotNull()), by=[month(F.col("created_at")).alias("month")]),
        attributed_base(credited, by=["month"]).select("month", *K, "retention_revenue", "cost_email", "sms_uah"),
        acquisition_base(acquisitions.where(F.col("created_at").isNotNull()), by=[month(F.col("created_at")).alias("month")]),
        ad_base(ad_events.where(F.col("date").isNotNull()), by=[month(F.col("date")).alias("month")]),
    ]
    m = _bucketed_measures(parts, "month", BASE_MEASURES)
    return m.select(
        "month", *K, "registrations", "all_leads", "sales",
        *[as_double(F.col(c)).alias(c) for c in ("revenue", "retention_revenue", "cost_cpa", "cost_email")],
        sms_usd(F.col("sms_uah")).alias("cost_sms"),
        as_double(F.col("adsense_revenue")).alias("adsense_revenue"),
    )


def daily_base(touches: DataFrame, conversions: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Exact daily leads, CPA sales, revenue and acquisition cost per partner and country."""
    touch_day = F.to_date(touch_time(touches))
    parts = [
        leads_base(touches.where(touch_day.isNotNull()), by=[touch_day.alias("day")]),
        sales_base(conversions.where(F.col("created_at").isNotNull()), by=[F.to_date("created_at").alias("day")]),
        acquisition_base(acquisitions.where(F.col("created_at").isNotNull()), by=[F.to_date("created_at").alias("day")]),
    ]
    return _bucketed_measures(parts, "day", ["registrations", "all_leads", "sales", "revenue", "cost_cpa"])


def partner_daily_metrics(touches: DataFrame, conversions: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Daily leads, CPA sales, revenue and acquisition cost per partner and country."""
    m = daily_base(touches, conversions, acquisitions)
    return m.select("day", *K, "registrations", "all_leads", "sales",
                    as_double(F.col("revenue")).alias("revenue"), as_double(F.col("cost_cpa")).alias("cost_cpa"))


def sms_cost_fx(messages: DataFrame, touches: DataFrame, sms_rates: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """SMS cost per owner converted with the day's UAH per USD rate instead of the fixed one.

    The FX rate is the USD row with the latest ``rate_date`` on or before the
    send date. Sends with no card rate or no FX rate add 0.
    """
    priced = credited_events(touches, messages, None, None, sms_rates, send_actions=("sms",))
    fx = fx_rates.where(F.col("currency") == "USD").withColumn("_no_end", F.lit(None).cast("date"))
    converted = effective_rate(
        priced, fx, event_date="event_time", card_from="rate_date", card_to="_no_end",
        cost="uah_per_usd", out="_uah_per_usd",
    )
    usd = times_events("sms_uah").cast("decimal(24,7)") / F.col("_uah_per_usd").cast("decimal(14,7)")
    return converted.groupBy(*K).agg(as_double(F.coalesce(F.sum(usd), F.lit(0))).alias("cost_sms"))
