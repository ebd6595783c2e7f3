"""The eight source tables and their declared schemas.

Sources are read with these schemas, never inferred. A folder holds one
``{name}.parquet`` per source. Text times stay text here; ``typed`` parses them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "touches": (
        "lead_id bigint, crm_id string, utm_source string, utm_campaign string, utm_term string, "
        "payout double, currency string, action string, created_at string, affid string, "
        "country string, utm_adgroup string, export_row bigint"
    ),
    "messages": (
        "lead_id bigint, subid string, id bigint, scenario_name string, status string, "
        "action string, postback_status string, date string"
    ),
    "conversions": (
        "conversion_id bigint, created_at timestamp_ntz, updated_at string, status string, "
        "sub_id_4 string, sub_id_5 string, sub_id_7 string, ts string, campaign_group string, "
        "country string, revenue double, currency string, click_id string"
    ),
    "acquisitions": (
        "id bigint, created_at timestamp_ntz, updated_at string, status bigint, offer_id bigint, "
        "country string, currency string, revenue double, payouts double, network_id string, "
        "affiliates_params5 string, partner_full_id string"
    ),
    "ad_events": (
        "date date, country string, aff_id string, event_name string, transactions bigint, "
        "ad_revenue double, total_revenue double"
    ),
    "email_rates": "dt_from date, dt_to date, cost_usd double",
    "sms_rates": "country string, dt_from date, dt_to date, cost_uah double",
    "fx_rates": "rate_date date, currency string, uah_per_usd double",
}

SOURCES = tuple(SCHEMAS)

# The seven sources the mart is built from (the FX table is only for historical conversion).
MART_SOURCES = (
    "touches", "messages", "conversions", "acquisitions", "ad_events", "email_rates", "sms_rates",
)


# The raw layer is partitioned by the first day of each fact row's own month
# (from this column), so date-ranged jobs over it read only their months' folders.
PART_COL = "part_month"
PART_SOURCES = {
    "touches": "created_at",
    "messages": "date",
    "conversions": "created_at",
    "acquisitions": "created_at",
    "ad_events": "date",
}


def column_names(name: str) -> list[str]:
    """Column names of a source, in order (no session needed)."""
    return [part.strip().split(" ")[0] for part in SCHEMAS[name].split(",")]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``folder`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(source_path(folder, name))


def read_sources(spark: SparkSession, folder: str, names: Iterable[str] = SOURCES) -> dict[str, DataFrame]:
    return {n: read_source(spark, folder, n) for n in names}
