"""Reading the raw semicolon-separated exports of the CRM, tracker, network, analytics and rate cards.

The exports are ``;``-separated text with a header row, and an empty field is
NULL. A field may be quoted, with a quote inside written twice. A field may not
hold a line break: each line is one row, which keeps a large export splittable
across tasks (multi-line parsing would read each file in a single task). Each file is scanned with an all-text schema named by the export's own
header; Spark checks every file's header against it and fails fast on a
malformed line. One ``select`` then renames and casts into the declared source
schema of ``tables``, so the result can feed every job exactly like the Parquet
sources. Day-first CRM times stay text here, as they do in the Parquet sources;
``typed`` parses them.

The touch export has no row number, but owner attribution depends on file order,
so ``export_row`` is derived from the file position of each line (see
``with_file_position``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from romiflow.sources.tables import SCHEMAS

# Header line of each export, as the source systems write it.
EXPORT_HEADERS: dict[str, str] = {
    "touches": "lead_id;crm_id;utm_source;utm_campaign;utm_term;payout;currency;action;created_at;affid;country;utm_adgroup",
    "messages": "lead_id;subid;id;scenario_name;status;action;postback_status;date",
    "conversions": (
        "conversion_id;created_at;updated_at;status;sub_id_4;sub_id_5;sub_id_7;ts;campaign_group;country;"
        "revenue;currency;click_id"
    ),
    "acquisitions": (
        "id;created_at;updated_at;status;offer_id;country;currency;revenue;payouts;partner.id;"
        "affiliates_params5;partner_full_id"
    ),
    "ad_events": "date;country;aff_id;event_name;transactions;ad_revenue;total_revenue",
    "email_rates": "dt_from (>=);dt_to (<);cost_usd",
    "sms_rates": "country;dt_from (>=);dt_to (<);cost_uah",
    "fx_rates": "rate_date;currency;uah_per_usd",
}

# Export header names that differ from the source column they fill.
HEADER_RENAMES = {"partner.id": "network_id", "dt_from (>=)": "dt_from", "dt_to (<)": "dt_to"}

# Sources whose file order is data: the derived line position column.
POSITION_COLUMNS = {"touches": "export_row"}

# Largest per-split offset table, in rows (one per file split), that is broadcast
# to the scan tasks; beyond it the offsets are joined with a shuffle.
BROADCAST_SPLITS = 1_000_000


def export_columns(name: str) -> list[str]:
    return EXPORT_HEADERS[name].split(";")


def export_schema(name: str) -> StructType:
    """All-text schema named by the export header."""
    return StructType([StructField(c, StringType(), True) for c in export_columns(name)])


def _declared_types(name: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in SCHEMAS[name].split(",")]


def scan_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan the export text at ``path`` (a file, folder or glob) as named text columns."""
    return (
        spark.read.schema(export_schema(name))
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def with_file_position(df: DataFrame, column: str) -> DataFrame:
    """Add the 1-based position of each row in file order (files by path, lines as written).

    Spark scans each file split as one contiguous run of lines within a task, so
    a row's position is the number of rows in earlier splits plus its offset in
    its own split. The per-split table has one row per split (bounded by input
    bytes over the split size, not by rows), so the running sum over it is
    cheap; the rows themselves are never sorted or gathered. Rescanning a split
    after a lost executor yields the same ids, so the positions are stable.

    When the session has a checkpoint folder, the offset table is checkpointed
    there (one pass over the input) and counted; it is broadcast to the scan
    tasks when it has at most ``BROADCAST_SPLITS`` rows, so the rows are never
    shuffled. Otherwise Spark chooses the join from measured sizes. The offsets
    and the rows come from two scans of the same files, so the split settings
    (``spark.sql.files.maxPartitionBytes``, ``openCostInBytes``) must not change
    between building the DataFrame and running it.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = tagged.groupBy("_file", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    offsets = splits.select(
        "_file",
        "_block",
        "_first",
        (F.sum("_rows").over(Window.orderBy("_file", "_block")) - F.col("_rows")).alias("_before"),
    )
    if df.sparkSession.sparkContext.getCheckpointDir():
        offsets = offsets.checkpoint(eager=True)
        if offsets.count() <= BROADCAST_SPLITS:
            offsets = F.broadcast(offsets)
    return tagged.join(offsets, ["_file", "_block"]).select(
        *df.columns, (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias(column)
    )


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One source read from its raw export, in the declared source schema.

    Numbers, ISO dates and ISO times are cast with Spark's own casts, so under
    ANSI mode (the default) a malformed value fails the job instead of turning
    into NULL, matching the fail-fast scan.
    """
    raw = scan_export(spark, path, name)
    position = POSITION_COLUMNS.get(name)
    if position:
        raw = with_file_position(raw, position)
    source_of = {HEADER_RENAMES.get(c, c): c for c in export_columns(name)}
    cols = []
    for target, dtype in _declared_types(name):
        if target == position:
            cols.append(F.col(target))
            continue
        src = F.col(f"`{source_of[target]}`")
        cols.append((src if dtype == "string" else src.cast(dtype)).alias(target))
    return raw.select(*cols)


def read_exports(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Every source named in ``paths`` (source name to export path) read from its export."""
    return {name: read_export(spark, path, name) for name, path in paths.items()}
