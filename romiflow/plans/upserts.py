"""Newest-version-wins merge of tracker conversions into a keyed table.

Tracker exports repeat conversions as their status changes (a ``lead``
later becomes a ``sale``). The merged table keeps, per non-NULL
``conversion_id``, the version with the greatest ``updated_at``; ties go to
the greatest status text, then revenue (NULL lowest), then click id, then the
remaining columns, so the result never depends on batch split, order or
replays.

The table is stored as immutable versions plus a commit log. A merge reads the
current version, writes the merged rows to a new folder and then appends a log
row naming it and the batch id; a stop before the log row leaves the previous
version current. A batch id already in the log is skipped, so replays change
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romiflow.operators.firsts import latest_per_key
from romiflow.session import read_log
from romiflow.sources.tables import column_names, schema_of

CONVERSION_COLUMNS = column_names("conversions")
VERSION_ORDER = ["updated_at", "status", "revenue", "click_id"]


def newest_conversions(rows: DataFrame) -> DataFrame:
    """One row per non-NULL ``conversion_id``: its newest version."""
    keyed = rows.where(F.col("conversion_id").isNotNull())
    rest = [c for c in CONVERSION_COLUMNS if c not in VERSION_ORDER and c != "conversion_id"]
    picked = latest_per_key(keyed, ["conversion_id"], [*VERSION_ORDER, *rest], CONVERSION_COLUMNS)
    return picked.select(*CONVERSION_COLUMNS)


class ConversionTable:
    """A conversion table at ``path`` maintained by newest-version-wins merges."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"

    def _log(self) -> list:
        return read_log(self.spark, self.log_path, "version")

    def applied_batches(self) -> set[str]:
        return {r["batch_id"] for r in self._log()}

    def current(self) -> DataFrame:
        log = self._log()
        if not log:
            return self.spark.createDataFrame([], schema_of("conversions"))
        return self.spark.read.schema(schema_of("conversions")).parquet(log[-1]["data"])

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge ``batch`` unless ``batch_id`` was applied; True when it was merged now."""
        log = self._log()
        if batch_id in {r["batch_id"] for r in log}:
            return False
        merged = newest_conversions(self.current().unionByName(batch.select(*CONVERSION_COLUMNS)))
        data = f"{self.path}/data/{uuid.uuid4().hex}"
        merged.write.parquet(data)
        version = (log[-1]["version"] + 1) if log else 1
        entry = self.spark.createDataFrame(
            [(version, batch_id, data)], "version bigint, batch_id string, data string"
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return True
