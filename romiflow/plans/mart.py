"""The partner mart: leads, sales, revenue, costs, profit and returns per partner and country.

The spine is the lead table: keys with money but no leads are not in the mart
(``lost_mart_keys`` lists them). Six staging aggregates are left-joined on
``(partner_id, country)`` and zero-filled. All staging tables are already
aggregated to the key, so every join is between small tables and AQE can turn
each into a broadcast join from runtime sizes.

Arithmetic is exact: money stays decimal, and because SMS cost is a UAH total
over 41, every quantity touching it is carried multiplied by 41 so that sums,
differences and ratios remain exact decimals. Values are then rounded to 4
places, halves to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romiflow.config import UAH_PER_USD
from romiflow.functions.money import MONEY, as_double, div_exact, round4
from romiflow.plans.staging import (
    K,
    acquisition_base,
    ad_base,
    attributed_base,
    credited_events,
    leads_base,
    sales_base,
)

MART_COLUMNS = (
    "partner_id", "country", "registrations", "all_leads", "unique_pct", "epl_primary", "epl_total",
    "sales", "cr_pct", "revenue", "cost_cpa", "profit", "romi_new_user", "retention_revenue",
    "cost_email", "cost_sms", "retention_cost", "retention_profit", "romi_retention",
    "adsense_revenue", "revenue_tot", "cost_tot", "profit_tot", "gpm_pct", "romi_tot",
)

# Base measures a mart row is derived from; these are what roll-ups sum.
COUNT_MEASURES = ("registrations", "all_leads", "sales")
MONEY_MEASURES = ("revenue", "cost_cpa", "retention_revenue", "cost_email", "sms_uah", "adsense_revenue")
BASE_MEASURES = COUNT_MEASURES + MONEY_MEASURES


def join_on_spine(spine: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """Left-join each keyed part onto the spine and zero-fill the base measures."""
    out = spine
    for p in parts:
        out = out.join(p, list(K), "left")
    fills = {}
    for c in COUNT_MEASURES:
        if c in out.columns:
            fills[c] = F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    for c in MONEY_MEASURES:
        fills[c] = F.coalesce(F.col(c), F.lit(0).cast(MONEY)) if c in out.columns else F.lit(0).cast(MONEY)
    for c in COUNT_MEASURES:
        if c not in out.columns:
            fills[c] = F.lit(0).cast("bigint")
    return out.withColumns(fills).select(*K, *BASE_MEASURES)


def mart_base(
    touches: DataFrame,
    messages: DataFrame,
    conversions: DataFrame,
    acquisitions: DataFrame,
    ad_events: DataFrame,
    email_rates: DataFrame,
    sms_rates: DataFrame,
) -> DataFrame:
    """Exact base measures per mart key (before any derived metric)."""
    credited = credited_events(touches, messages, conversions, email_rates, sms_rates)
    attributed = attributed_base(credited).select(*K, "retention_revenue", "cost_email", "sms_uah")
    parts = [sales_base(conversions), attributed, acquisition_base(acquisitions), ad_base(ad_events)]
    return join_on_spine(leads_base(touches), parts)


def derived_columns(base: DataFrame, *, rounded: bool = True, leads_name: str = "all_leads") -> DataFrame:
    """The 25 mart columns from base measures.

    ``rounded`` rounds every double to 4 places (halves to even); otherwise they
    are divided as doubles and left unrounded.
    """
    k = F.lit(UAH_PER_USD).cast("decimal(2,0)")
    c = F.col
    reg, leads, sales = c("registrations"), c("all_leads"), c("sales")
    rev, cpa, rr, email, uah, ads = (c(m) for m in MONEY_MEASURES)

    # Quantities with an SMS share, times 41, stay exact decimals.
    ret_cost41 = email * k + uah
    ret_profit41 = rr * k - ret_cost41
    rev_tot = rev + rr + ads
    rev_tot41 = rev_tot * k
    cost_tot41 = cpa * k + ret_cost41
    profit_tot41 = rev_tot41 - cost_tot41
    profit = rev - cpa

    def per41(x: Column) -> Column:
        return x.cast("decimal(24,7)") / k if rounded else x.cast("double") / k.cast("double")

    def ratio(num: Column, den: Column, factor: int = 1) -> Column:
        if rounded:
            return div_exact(num, den, factor)
        return F.when(den != 0, num.cast("double") * factor / den.cast("double"))

    out = as_double if not rounded else round4
    cols = {
        "unique_pct": ratio(reg, leads, 100),
        "epl_primary": ratio(rev, leads),
        "epl_total": ratio(rev_tot, leads),
        "cr_pct": ratio(sales, leads, 100),
        "revenue": rev,
        "cost_cpa": cpa,
        "profit": profit,
        "romi_new_user": ratio(profit, cpa, 100),
        "retention_revenue": rr,
        "cost_email": email,
        "cost_sms": per41(uah),
        "retention_cost": per41(ret_cost41),
        "retention_profit": per41(ret_profit41),
        "romi_retention": ratio(ret_profit41, ret_cost41, 100),
        "adsense_revenue": ads,
        "revenue_tot": rev_tot,
        "cost_tot": per41(cost_tot41),
        "profit_tot": per41(profit_tot41),
        "gpm_pct": ratio(profit_tot41, rev_tot41, 100),
        "romi_tot": ratio(profit_tot41, cost_tot41, 100),
    }
    selected = []
    for name in MART_COLUMNS:
        if name in cols:
            selected.append(out(cols[name]).alias(name))
        elif name == "all_leads":
            selected.append(leads.alias(leads_name))
        else:
            selected.append(c(name))
    extra = [x for x in base.columns if x not in BASE_MEASURES and x not in K]
    return base.select(*[c(x) for x in extra], *selected)


def partner_mart(
    touches: DataFrame,
    messages: DataFrame,
    conversions: DataFrame,
    acquisitions: DataFrame,
    ad_events: DataFrame,
    email_rates: DataFrame,
    sms_rates: DataFrame,
) -> DataFrame:
    """The 25-column attributed mart, rounded to 4 places."""
    base = mart_base(touches, messages, conversions, acquisitions, ad_events, email_rates, sms_rates)
    return derived_columns(base)


NEW_USER_COLUMNS = ("partner_id", "country", "all_leads", "sales", "revenue", "cost_cpa", "profit", "romi_new_user")


def new_user_romi(touches: DataFrame, conversions: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """New-user profit and return on acquisition spend per partner and country.

    The lead spine with CPA sales and acquisition cost only; no attribution is
    needed. Money and ratios are rounded to 4 places, halves to even.
    """
    base = join_on_spine(leads_base(touches), [sales_base(conversions), acquisition_base(acquisitions)])
    rev, cpa = F.col("revenue"), F.col("cost_cpa")
    return base.select(
        *K, "all_leads", "sales", round4(rev).alias("revenue"), round4(cpa).alias("cost_cpa"),
        round4(rev - cpa).alias("profit"), round4(div_exact(rev - cpa, cpa, 100)).alias("romi_new_user"),
    )
