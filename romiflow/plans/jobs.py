"""Jobs: each reads the source tables it needs from a folder and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds one
``{name}.parquet`` per source table, and returns a lazy DataFrame.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from romiflow.config import KNOWN_SOURCES
from romiflow.functions.campaigns import strict_allow_list
from romiflow.plans import (
    anomalies, attribution_models, audits, buyer_score, charges, cohorts, direct, funnels, layers, lookups, mart, messaging,
    profit_confidence, reports, restatements, staging, upserts,
)
from romiflow.session import job_dir
from romiflow.streaming import aggregates as stream_aggregates
from romiflow.streaming import incremental, mart_stream
from romiflow.sources.exports import read_exports
from romiflow.sources.tables import MART_SOURCES, SOURCES, read_source, schema_of, source_path
from romiflow.sources.typed import typed_messages, typed_touches
from romiflow.versions import VersionedTable


def _src(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, folder, n) for n in names]


def _mart_sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    return _src(spark, folder, *MART_SOURCES)


def _written(spark: SparkSession, folder: str, job: str, df: DataFrame) -> DataFrame:
    """Writes a new version of a job's table and returns the written rows; earlier results stay readable."""
    return VersionedTable(spark, job_dir(spark, job, folder)).write(df)


def leads_by_partner(spark: SparkSession, folder: str) -> DataFrame:
    return staging.leads_by_partner(*_src(spark, folder, "touches"))


def new_user_sales(spark: SparkSession, folder: str) -> DataFrame:
    return staging.new_user_sales(*_src(spark, folder, "conversions"))


def acquisition_cost(spark: SparkSession, folder: str) -> DataFrame:
    return staging.acquisition_cost(*_src(spark, folder, "acquisitions"))


def ad_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return staging.ad_revenue(*_src(spark, folder, "ad_events"))


def retention_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return staging.retention_revenue(*_src(spark, folder, "conversions", "touches"))


def email_cost(spark: SparkSession, folder: str) -> DataFrame:
    return staging.email_cost(*_src(spark, folder, "messages", "touches", "email_rates"))


def sms_cost(spark: SparkSession, folder: str) -> DataFrame:
    return staging.sms_cost(*_src(spark, folder, "messages", "touches", "sms_rates"))


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart as the sources give it now, not written; a report computes only the columns it shows."""
    return mart.partner_mart(*_mart_sources(spark, folder))


def partner_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "partner_mart", _mart(spark, folder))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.retention_cohorts(*_src(spark, folder, "conversions", "touches"))


def cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_payback(*_src(spark, folder, "touches", "conversions", "acquisitions"))


def cohort_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_revenue_forecast(*_src(spark, folder, "touches", "conversions", "acquisitions"))


def attribution_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return attribution_models.attribution_model_comparison(*_src(spark, folder, "conversions", "touches"))


def new_user_buyer_score(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_score.new_user_buyer_score(*_src(spark, folder, "touches", "conversions"))


def partner_lead_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnels.partner_lead_funnel(*_src(spark, folder, "touches", "conversions"))


def partner_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.partner_anomalies(*_src(spark, folder, "touches", "conversions", "acquisitions"))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.month_close_restatement(*_src(spark, folder, "conversions"))


def unbacked_charges(spark: SparkSession, folder: str) -> DataFrame:
    return charges.unbacked_charges(*_src(spark, folder, "acquisitions", "touches"))


def partner_profit_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return profit_confidence.partner_profit_confidence(*_src(spark, folder, "touches", "conversions", "acquisitions"))


def scenario_returns(spark: SparkSession, folder: str) -> DataFrame:
    return messaging.scenario_returns(*_src(spark, folder, "messages", "touches", "conversions", "email_rates", "sms_rates"))


def message_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    return messaging.message_response_curve(*_src(spark, folder, "messages", "touches", "conversions"))


def user_owner(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.user_owner(*_src(spark, folder, "touches"))


def last_touch_for_sends(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.last_touch_for_sends(*_src(spark, folder, "messages", "touches"))


def last_touch_known_sources(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.last_touch_known_sources(*_src(spark, folder, "messages", "touches"))


def last_touch_for_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.last_touch_for_conversions(*_src(spark, folder, "conversions", "touches"))


def email_rate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.email_rate_lookup(*_src(spark, folder, "messages", "email_rates"))


def sms_rate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.sms_rate_lookup(*_src(spark, folder, "messages", "touches", "sms_rates"))


def priced_sends(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.priced_sends(*_src(spark, folder, "messages", "touches", "email_rates", "sms_rates"))


def retention_attribution_detail(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.retention_attribution_detail(*_src(spark, folder, "conversions", "touches"))


def leads_direct(spark: SparkSession, folder: str) -> DataFrame:
    return direct.leads_direct(*_src(spark, folder, "touches"))


def sales_direct(spark: SparkSession, folder: str) -> DataFrame:
    return direct.sales_direct(*_src(spark, folder, "conversions"))


def retention_revenue_direct(spark: SparkSession, folder: str) -> DataFrame:
    return direct.retention_revenue_direct(*_src(spark, folder, "conversions", "touches"))


def email_cost_direct(spark: SparkSession, folder: str) -> DataFrame:
    return direct.email_cost_direct(*_src(spark, folder, "messages", "touches", "email_rates"))


def sms_cost_direct(spark: SparkSession, folder: str) -> DataFrame:
    return direct.sms_cost_direct(*_src(spark, folder, "messages", "touches", "sms_rates"))


def email_rate_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    return direct.email_rate_interval_join(*_src(spark, folder, "messages", "email_rates"))


def partner_mart_direct(spark: SparkSession, folder: str) -> DataFrame:
    return direct.partner_mart_direct(*_mart_sources(spark, folder))


def _tables(spark: SparkSession, folder: str, names=SOURCES) -> dict[str, DataFrame]:
    return {n: read_source(spark, folder, n) for n in names}


def touches_typed(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "touches_typed", typed_touches(*_src(spark, folder, "touches")))


def messages_typed(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "messages_typed", typed_messages(*_src(spark, folder, "messages")))


def table_audit(spark: SparkSession, folder: str) -> DataFrame:
    given = {n: spark.read.parquet(source_path(folder, n)) for n in SOURCES}
    return _written(spark, folder, "table_audit", audits.table_audit(given))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_rows_report(_tables(spark, folder))


def invalid_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "invalid_source_rows", audits.invalid_source_rows(*_src(spark, folder, "touches", "messages")))


def orphan_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_conversions(*_src(spark, folder, "conversions", "touches"))


def campaign_label_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.campaign_label_mismatch(*_src(spark, folder, "conversions"))


def multi_partner_users(spark: SparkSession, folder: str) -> DataFrame:
    return audits.multi_partner_users(*_src(spark, folder, "touches"))


def partner_key_build(spark: SparkSession, folder: str) -> DataFrame:
    return audits.partner_key_build(*_src(spark, folder, "acquisitions"))


def partner_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return audits.partner_dimension(*_src(spark, folder, "touches", "conversions", "acquisitions", "ad_events"))


def unique_leads_by_partner(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unique_leads_by_partner(*_src(spark, folder, "touches"))


def unique_leads_approx(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unique_leads_approx(*_src(spark, folder, "touches"))


def send_attribution_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.send_attribution_summary(*_src(spark, folder, "messages", "touches"))


def retention_by_last_source(spark: SparkSession, folder: str) -> DataFrame:
    return audits.retention_by_last_source(*_src(spark, folder, "conversions", "touches"))


def unpriced_sends(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unpriced_sends(*_src(spark, folder, "messages", "touches", "email_rates", "sms_rates"))


def rate_card_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rate_card_check(*_src(spark, folder, "email_rates", "sms_rates"))


def attributed_staging(spark: SparkSession, folder: str, job: str) -> dict[str, DataFrame]:
    """The seven attributed staging tables by name, from one attribution pass that ``job`` writes."""
    run_dir = f"{job_dir(spark, job, folder)}/run-{uuid.uuid4().hex}"
    exact = layers.staging_tables(_tables(spark, folder, MART_SOURCES), run_dir)

    def measure(name: str) -> Column:
        if name == "cost_sms":
            return staging.sms_usd(F.col("sms_uah")).alias(name)
        return F.col(name) if name in mart.COUNT_MEASURES else F.col(name).cast("double").alias(name)

    return {n: df.select(*staging.K, *map(measure, staging.STAGING_MEASURES[n])) for n, df in exact.items()}


def lost_mart_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.lost_mart_keys(attributed_staging(spark, folder, "lost_mart_keys"))


def mode_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t, m, c, a, ad, e, s = _mart_sources(spark, folder)
    tables = attributed_staging(spark, folder, "mode_reconciliation")
    tables.update({
        "leads_direct": direct.leads_direct(t),
        "sales_direct": direct.sales_direct(c),
        "retention_revenue_direct": direct.retention_revenue_direct(c, t),
        "email_cost_direct": direct.email_cost_direct(m, t, e),
        "sms_cost_direct": direct.sms_cost_direct(m, t, s),
    })
    return audits.mode_reconciliation(tables)


def sales_strict(spark: SparkSession, folder: str) -> DataFrame:
    return staging.new_user_sales(*_src(spark, folder, "conversions"), allow=strict_allow_list())


def retention_revenue_strict(spark: SparkSession, folder: str) -> DataFrame:
    return staging.retention_revenue(*_src(spark, folder, "conversions", "touches"), allow=strict_allow_list())


def retention_revenue_known_sources(spark: SparkSession, folder: str) -> DataFrame:
    return staging.retention_revenue(*_src(spark, folder, "conversions", "touches"), sources=KNOWN_SOURCES)


def report_leads_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_page(_mart(spark, folder), "leads")


def report_sales_retention_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_page(_mart(spark, folder), "sales_retention")


def report_ads_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_page(_mart(spark, folder), "ads")


def report_overview_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_page(_mart(spark, folder), "overview")


def top_partners_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_partners_by_profit(_mart(spark, folder))


def mart_slice(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_slice(_mart(spark, folder), countries=("mx", "co"))


def mart_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_rollup(mart.mart_base(*_mart_sources(spark, folder)))


def mart_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_date_range(*_mart_sources(spark, folder), start="2025-07-01", end="2026-01-01")


def mart_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_monthly(*_mart_sources(spark, folder))


def partner_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.partner_daily_metrics(*_src(spark, folder, "touches", "conversions", "acquisitions"))


def sms_cost_fx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sms_cost_fx(*_src(spark, folder, "messages", "touches", "sms_rates", "fx_rates"))


def raw_layer_load(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "raw_layer_load", folder)
    return layers.raw_layer_load(spark, _tables(spark, folder), f"{out}/raw")


def export_layered_run(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """The layered run (raw, staging, mart, export) starting from the raw semicolon exports.

    ``paths`` maps each of the seven mart sources to its export file or folder.
    The exports are scanned once into the persisted raw layer; every later
    layer reads Parquet.
    """
    return layers.layered_run(spark, read_exports(spark, paths), export_run_dir(spark, paths))


def export_run_dir(spark: SparkSession, paths: Mapping[str, str]) -> str:
    """The output folder of ``export_layered_run`` for these export paths."""
    return job_dir(spark, "export_layered_run", ";".join(f"{name}={paths[name]}" for name in sorted(paths)))


def staging_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "staging_layer_build", folder)
    return layers.staging_layer_build(_tables(spark, folder, MART_SOURCES), f"{out}/staging")


def staging_preview(spark: SparkSession, folder: str) -> DataFrame:
    return layers.staging_preview(attributed_staging(spark, folder, "staging_preview"))


def dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "dashboard_export", folder)
    return layers.dashboard_export(_mart(spark, folder), f"{out}/export")


def layered_run(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "layered_run", folder)
    return layers.layered_run(spark, _tables(spark, folder, MART_SOURCES), out)


def conversions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    table = upserts.ConversionTable(spark, job_dir(spark, "conversions_upsert", folder))
    # Merging rows again changes nothing, so every run merges whatever the folder holds by now.
    table.merge(read_source(spark, folder, "conversions"), batch_id=uuid.uuid4().hex)
    return table.current()


def stream_touches_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return stream_aggregates.touches_ingest(spark, folder, job_dir(spark, "stream_touches_ingest", folder))


def stream_conversions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return stream_aggregates.conversions_upsert(spark, folder, job_dir(spark, "stream_conversions_upsert", folder))


def stream_new_user_sales(spark: SparkSession, folder: str) -> DataFrame:
    return stream_aggregates.new_user_sales(spark, folder, job_dir(spark, "stream_new_user_sales", folder))


def stream_ad_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return stream_aggregates.ad_revenue(spark, folder, job_dir(spark, "stream_ad_revenue", folder))


def _incremental(spark: SparkSession, folder: str, job: str, names) -> incremental.IncrementalMart:
    cards = _src(spark, folder, "email_rates", "sms_rates")
    return mart_stream.run_incremental_stream(spark, folder, job_dir(spark, job, folder), names, *cards)


def stream_retention_revenue(spark: SparkSession, folder: str) -> DataFrame:
    inc = _incremental(spark, folder, "stream_retention_revenue", ("touches", "conversions"))
    return incremental.retention_table(inc)


def stream_send_cost(spark: SparkSession, folder: str) -> DataFrame:
    inc = _incremental(spark, folder, "stream_send_cost", ("touches", "messages"))
    return incremental.send_cost_table(inc)


def stream_partner_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental(spark, folder, "stream_partner_mart", incremental.STREAMED).mart()


def _file_labels(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """Path of every file of a source by a label that changes with the file."""
    meta = spark.read.parquet(source_path(folder, name)).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return {f"{name} {path} {size} {time}": path for path, size, time in meta.distinct().collect()}


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The mart kept current by applying the files that arrived since the last run.

    Other rate cards, or a file that changed or vanished, alter rows that were
    applied before, so they start a new state from all files.
    """
    root = job_dir(spark, "incremental_mart_refresh", folder)
    cards = [label for n in ("email_rates", "sms_rates") for label in _file_labels(spark, folder, n)]
    files = {n: _file_labels(spark, folder, n) for n in incremental.STREAMED}
    now = {label for labels in files.values() for label in labels}

    def state(*basis: str) -> tuple[incremental.IncrementalMart, set[str]]:
        tag = hashlib.sha1("\n".join(sorted(basis)).encode()).hexdigest()[:12]
        inc = incremental.IncrementalMart(spark, f"{root}/state-{tag}", *_src(spark, folder, "email_rates", "sms_rates"))
        return inc, {label for batch in inc.applied_batches() for label in json.loads(batch)}

    inc, applied = state(*cards)
    if applied - now:
        inc, applied = state(*cards, *now)
    new = {n: [path for label, path in labels.items() if label not in applied] for n, labels in files.items()}
    if any(new.values()):
        batch = {n: spark.read.schema(schema_of(n)).parquet(*paths) for n, paths in new.items() if paths}
        inc.apply(batch, batch_id=json.dumps(sorted(now - applied)))
    return inc.mart()
