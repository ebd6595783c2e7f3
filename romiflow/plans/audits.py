"""Data-quality audits and attribution diagnostics over the sources.

These explain where money and rows go: unusable CRM rows, repeated export
lines, conversions that can never be attributed, rate-card problems, label
mismatches, users with several partners, sends by attribution outcome, and
money that silently drops out of the mart.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from romiflow.config import CPA, LEAD_ACTIONS, NOT_SET_PARTNER
from romiflow.functions.campaigns import labels_match_country, pooled_allow_list
from romiflow.functions.keys import affiliate_of, network_of, partner_key
from romiflow.functions.money import as_double, money_total
from romiflow.functions.times import parse_day_first_date, parse_day_first_timestamp
from romiflow.operators.asof import asof_backward
from romiflow.plans.attribution import attribute, attribution_events, last_touch, retention_candidates
from romiflow.plans.lookups import priced_send_rows
from romiflow.plans.staging import K, STAGING_MEASURES


def table_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of every table, with the columns that it has now."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("bigint").alias("column_count")
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Total, distinct and repeated rows per table; touches compare without ``export_row``.

    One aggregation per table: group by every column (NULL equals NULL), then
    count groups and rows. Partial aggregation collapses repeats before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if not (name == "touches" and c == "export_row")]
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return _union(parts)


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def invalid_source_rows(touches: DataFrame, messages: DataFrame) -> DataFrame:
    """CRM rows attribution cannot use, with the first reason that applies."""

    def reasons(df: DataFrame, table: str, user: str, time: str, row_id: str, parsed: Column) -> DataFrame:
        reason = (
            F.when(_blank(user), "missing_user")
            .when(_blank(time), "missing_time")
            .when(parsed.isNull(), "bad_time")
        )
        return df.select(
            F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"), reason.alias("reason"),
            F.col(time).alias("raw_time"),
        ).where(F.col("reason").isNotNull())

    t = reasons(touches, "touches", "crm_id", "created_at", "export_row", parse_day_first_timestamp("created_at"))
    m = reasons(messages, "messages", "subid", "date", "id", parse_day_first_date("date"))
    return t.unionByName(m)


def orphan_conversions(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    """Conversions whose user key no touch carries, by channel and country."""
    users = touches.where(F.col("crm_id").isNotNull()).select("crm_id").distinct()
    orphans = conversions.where(F.col("sub_id_7").isNotNull()).join(
        users, conversions["sub_id_7"] == users["crm_id"], "left_anti"
    )
    return orphans.groupBy("sub_id_4", "country").agg(
        F.count(F.lit(1)).alias("orphan_rows"), as_double(money_total("revenue")).alias("orphan_revenue")
    )


def campaign_label_mismatch(conversions: DataFrame) -> DataFrame:
    """Per country, rows passing the pooled allow-list and those carrying another country's labels."""
    allowed = conversions.where(pooled_allow_list())
    mismatch = ~labels_match_country()
    return allowed.groupBy("country").agg(
        F.count(F.lit(1)).alias("allowed_rows"),
        F.count_if(mismatch).alias("mismatched_rows"),
        as_double(money_total(F.when(mismatch, F.col("revenue")))).alias("mismatched_revenue"),
    )


def multi_partner_users(touches: DataFrame) -> DataFrame:
    """Users whose touches carry two or more partner keys, with owner and latest partner."""
    rows = touches.where(F.col("crm_id").isNotNull() & F.col("affid").isNotNull())
    per_user = rows.groupBy("crm_id").agg(
        F.count_distinct("affid").alias("partner_count"),
        F.min(F.struct("export_row", "affid")).alias("_first"),
        F.max(F.struct("export_row", "affid")).alias("_last"),
    )
    return per_user.where(F.col("partner_count") >= 2).select(
        "crm_id", "partner_count", F.col("_first.affid").alias("owner_partner"),
        F.col("_last.affid").alias("last_partner"),
    )


def partner_key_build(acquisitions: DataFrame) -> DataFrame:
    """Each charge's partner key rebuilt from network and affiliate ids, checked against the export."""
    key = partner_key("network_id", "affiliates_params5")
    return acquisitions.select(
        "id", key.alias("partner_key"), "partner_full_id",
        F.when(key.isNotNull() & F.col("partner_full_id").isNotNull(), key == F.col("partner_full_id")).alias(
            "agrees"
        ),
    )


def partner_dimension(touches, conversions, acquisitions, ad_events) -> DataFrame:
    """Every partner key seen, split into network and affiliate, with the sources it appears in."""
    flags = ["in_touches", "in_conversions", "in_acquisitions", "in_ad_events"]
    sources = [
        (touches, "affid", None),
        (conversions, "sub_id_5", None),
        (acquisitions, "partner_full_id", None),
        (ad_events, "aff_id", F.col("aff_id") != NOT_SET_PARTNER),
    ]
    parts = []
    for i, (df, col, cond) in enumerate(sources):
        rows = df.where(F.col(col).isNotNull())
        if cond is not None:
            rows = rows.where(cond)
        parts.append(
            rows.select(F.col(col).alias("partner_id")).distinct().select(
                "partner_id", *[F.lit(j == i).alias(f) for j, f in enumerate(flags)]
            )
        )
    keys = _union(parts).groupBy("partner_id").agg(*[F.max(f).alias(f) for f in flags])
    return keys.select(
        "partner_id", network_of("partner_id").alias("network_id"), affiliate_of("partner_id").alias("affiliate_id"),
        *flags,
    )


def _lead_user_rows(touches: DataFrame) -> DataFrame:
    return touches.where(
        F.col("action").isin(*LEAD_ACTIONS)
        & F.col("crm_id").isNotNull() & F.col("affid").isNotNull() & F.col("country").isNotNull()
    )


def unique_leads_by_partner(touches: DataFrame) -> DataFrame:
    """Distinct users with a registration, and with any lead action, per partner and country.

    Rows are first reduced to distinct (partner, country, user) with a
    registration flag, so a user with many rows costs one row in the shuffle.
    """
    per_user = _lead_user_rows(touches).groupBy(F.col("affid").alias("partner_id"), "country", "crm_id").agg(
        F.max(F.col("action") == "registration").alias("_registered")
    )
    return per_user.groupBy(*K).agg(
        F.count_if(F.col("_registered")).alias("registered_users"), F.count(F.lit(1)).alias("lead_users")
    )


def unique_leads_approx(touches: DataFrame, lg_k: int = 14, exact_up_to: int = 100) -> DataFrame:
    """Approximate distinct lead users per partner and country from HLL sketches.

    Sketches keep a relative error near 1% at ``lg_k`` 14. In groups of up to ``exact_up_to`` users
    two equal hashes would show, so the users of groups that small are counted.
    """
    rows = _lead_user_rows(touches).select(F.col("affid").alias("partner_id"), "country", "crm_id")
    estimates = rows.groupBy(*K).agg(F.hll_sketch_estimate(F.hll_sketch_agg("crm_id", lg_k)).alias("estimate"))
    small = estimates.where(F.col("estimate") <= exact_up_to * 1.1).select(*K)
    counts = rows.join(small, [*K], "left_semi").distinct().groupBy(*K).agg(F.count(F.lit(1)).alias("users"))
    return estimates.join(counts, [*K], "left").select(*K, F.coalesce("users", "estimate").alias("lead_users_approx"))


def send_attribution_summary(messages: DataFrame, touches: DataFrame) -> DataFrame:
    """Sends of every channel by attribution outcome."""
    att = attribute(attribution_events(messages, None, send_actions=None), touches)
    outcome = (
        F.when(F.col("owner_partner").isNull(), "no_owner")
        .when(~F.col("has_touch"), "no_touch")
        .when(F.col("last_source").isNull(), "null_source")
        .when(F.col("last_source") == CPA, "cpa")
        .otherwise("other_source")
    )
    return att.groupBy(F.col("kind").alias("action"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("sends")
    )


def retention_by_last_source(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    """Candidate retention sales grouped by the source of their last touch."""
    cand = retention_candidates(conversions).select("sub_id_7", "created_at", "revenue")
    touched = last_touch(cand, touches, user="sub_id_7", time="created_at")
    return touched.groupBy("has_touch", "last_source").agg(
        F.count(F.lit(1)).alias("conversions"), as_double(money_total("revenue")).alias("revenue")
    )


def unpriced_sends(messages, touches, email_rates, sms_rates) -> DataFrame:
    """Credited sends no rate card prices, by channel and owner country."""
    rows = priced_send_rows(messages, touches, email_rates, sms_rates)
    unpriced = rows.where(
        F.when(F.col("kind") == "email", F.col("email_usd")).otherwise(F.col("sms_uah")).isNull()
    )
    return unpriced.groupBy(F.col("kind").alias("action"), F.col("owner_country").alias("country")).agg(
        F.count(F.lit(1)).alias("unpriced"),
        F.min("event_time").alias("first_date"),
        F.max("event_time").alias("last_date"),
    )


def rate_card_check(email_rates: DataFrame, sms_rates: DataFrame) -> DataFrame:
    """Flag overlapping periods, gaps after a period and repeated lines in the rate cards.

    Periods are compared in start order within each (card, country) with
    running windows, and coverage of a period's end day is an as-of lookup of
    the running maximum end, so no pair of rows is ever formed.
    """
    end_of_time = F.lit("9999-12-31").cast("date")
    rows = email_rates.select(
        F.lit("email").alias("card"), F.lit(None).cast("string").alias("country"), "dt_from", "dt_to",
        F.col("cost_usd").alias("cost"),
    ).unionByName(
        sms_rates.select(F.lit("sms").alias("card"), "country", "dt_from", "dt_to", F.col("cost_uah").alias("cost"))
    ).withColumn("_rid", F.monotonically_increasing_id()).withColumn(
        "_end", F.coalesce(F.col("dt_to"), end_of_time)
    ).withColumn("_gk", F.concat_ws("\u0001", F.col("card"), F.coalesce(F.col("country"), F.lit("\u0000"))))

    live = rows.where(F.col("dt_from") < F.col("_end"))
    w = Window.partitionBy("_gk").orderBy("dt_from", "_end", "_rid")
    ordered = live.select(
        "_rid",
        (
            (F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1)) > F.col("dt_from"))
            | (F.lead("dt_from").over(w) < F.col("_end"))
        ).alias("_ov"),
    )

    starts = live.groupBy("_gk", "dt_from").agg(F.max("_end").alias("_e"))
    reach = starts.withColumn(
        "_reach", F.max("_e").over(Window.partitionBy("_gk").orderBy("dt_from").rowsBetween(Window.unboundedPreceding, 0))
    )
    ends = rows.where(F.col("dt_to").isNotNull()).select("_rid", "_gk", "dt_to")
    covered = asof_backward(
        ends, reach, left_key="_gk", right_key="_gk",
        left_time=F.col("dt_to").cast("timestamp_ntz"), right_time=F.col("dt_from").cast("timestamp_ntz"),
        right_order=["_reach"], payload=["_reach"], prefix="_c",
    ).select("_rid", (F.col("_c_reach").isNull() | (F.col("_c_reach") <= F.col("dt_to"))).alias("_gap"))

    same = ["card", "country", "dt_from", "dt_to", "cost"]
    reps = rows.groupBy(*same).agg(F.count(F.lit(1)).alias("_copies")).select(
        *[F.col(c).alias(f"_r_{c}") for c in same], "_copies"
    )
    cond = F.lit(True)
    for c in same:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    out = (
        rows.join(reps, cond, "left")
        .select(*same, "_rid", "_copies")
        .join(ordered, "_rid", "left")
        .join(covered, "_rid", "left")
    )
    return out.select(
        *same,
        F.coalesce(F.col("_ov"), F.lit(False)).alias("overlaps"),
        F.coalesce(F.col("_gap"), F.lit(False)).alias("gap_after"),
        (F.col("_copies") > 1).alias("repeated"),
    )


def _long(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """One row per key and measure."""
    return _union([df.select(*K, F.lit(m).alias("measure"), v.alias("_v")) for m, v in measures.items()])


def lost_mart_keys(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Keys with money in a staging table but no leads, so absent from the mart.

    ``staging`` maps staging table names to their (double-valued) tables.
    """
    money_cols = ["revenue", "retention_revenue", "cost_cpa", "cost_email", "cost_sms", "adsense_revenue"]
    parts = []
    for name, measures in STAGING_MEASURES.items():
        if name == "leads_by_partner":
            continue
        df = staging[name]
        parts.append(df.select(*K, *[(F.col(c) if c in measures else F.lit(0.0)).alias(c) for c in money_cols]))
    keyed = _union(parts).groupBy(*K).agg(*[F.sum(c).alias(c) for c in money_cols])
    leads = staging["leads_by_partner"].select(*K)
    return keyed.join(leads, list(K), "left_anti")


RECONCILED = {
    "registrations": ("leads_by_partner", "leads_direct"),
    "all_leads": ("leads_by_partner", "leads_direct"),
    "sales": ("new_user_sales", "sales_direct"),
    "revenue": ("new_user_sales", "sales_direct"),
    "retention_revenue": ("retention_revenue", "retention_revenue_direct"),
    "cost_email": ("email_cost", "email_cost_direct"),
    "cost_sms": ("sms_cost", "sms_cost_direct"),
}


def mode_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Attributed against direct value per key and measure; a missing or NULL value is 0.

    ``tables`` maps the attributed and direct staging names to their tables.
    Keys with a NULL partner or country are left out.
    """
    parts = []
    for measure, (attributed, direct) in RECONCILED.items():
        for name, side in ((attributed, "a"), (direct, "d")):
            df = tables[name].where(F.col("partner_id").isNotNull() & F.col("country").isNotNull())
            v = F.coalesce(F.col(measure).cast("double"), F.lit(0.0))
            parts.append(df.select(
                *K, F.lit(measure).alias("measure"),
                (v if side == "a" else F.lit(0.0)).alias("attributed"),
                (v if side == "d" else F.lit(0.0)).alias("direct"),
            ))
    out = _union(parts).groupBy(*K, "measure").agg(F.sum("attributed").alias("attributed"), F.sum("direct").alias("direct"))
    return out.withColumn("difference", F.col("direct") - F.col("attributed"))
