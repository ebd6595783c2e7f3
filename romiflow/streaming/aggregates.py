"""Streaming jobs whose state is a plain keyed aggregate or a keyed merge.

Each runs as a Structured Streaming query with a checkpoint, so a restart
resumes from the last committed micro-batch; no watermark is set, so nothing
is dropped for lateness. Aggregates are emitted in complete mode (bounded by
the number of keys). Each micro-batch writes its full result to a new folder
and then records it in a small log; readers see the newest recorded result, so
a stop part-way through a write never exposes a partial table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romiflow.functions.money import as_double
from romiflow.plans.staging import K, ad_base, sales_base
from romiflow.plans.upserts import ConversionTable
from romiflow.session import read_log
from romiflow.sources.typed import typed_touches
from romiflow.streaming.sources import read_stream


def _run(query) -> None:
    q = query.trigger(availableNow=True).start()
    q.awaitTermination()


class EpochResult:
    """A keyed result replaced by each micro-batch, readable at any time without seeing a partial write.

    A batch (also one re-run after a restart) writes to a fresh folder, then
    appends one log row naming it; the newest logged folder is the result.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def sink(self, batch: DataFrame, epoch: int) -> None:
        data = f"{self.root}/epoch-{epoch}-{uuid.uuid4().hex}"
        batch.write.parquet(data)
        entry = self.spark.createDataFrame(
            [(epoch, time.time_ns(), data)], "epoch bigint, written_ns bigint, data string"
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def current(self, schema) -> DataFrame:
        log = read_log(self.spark, self.log_path, "written_ns")
        if not log:
            return self.spark.createDataFrame([], schema)
        newest = max(log, key=lambda entry: (entry["epoch"], entry["written_ns"]))
        return self.spark.read.schema(schema).parquet(newest["data"])


def touches_ingest(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Append typed touches to ``out_dir/touches`` exactly once per input row."""
    typed = typed_touches(read_stream(spark, folder, "touches"))
    _run(
        typed.writeStream.format("parquet")
        .option("path", f"{out_dir}/touches")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    return spark.read.parquet(f"{out_dir}/touches")


def conversions_upsert(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Merge each micro-batch of conversions into a newest-version-wins table."""
    table = ConversionTable(spark, f"{out_dir}/conversions")

    def merge(batch: DataFrame, epoch: int) -> None:
        table.merge(batch, batch_id=f"epoch-{epoch}")

    _run(
        read_stream(spark, folder, "conversions").writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    return table.current()


def _keyed_result(spark: SparkSession, agg: DataFrame, out_dir: str) -> DataFrame:
    result = EpochResult(spark, f"{out_dir}/results")
    _run(
        agg.writeStream.outputMode("complete").foreachBatch(result.sink)
        .option("checkpointLocation", f"{out_dir}/_results_checkpoint")
    )
    return result.current(agg.schema)


def new_user_sales(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Running CPA sales and revenue per partner and country."""
    agg = sales_base(read_stream(spark, folder, "conversions"))
    out = _keyed_result(spark, agg, out_dir)
    return out.select(*K, "sales", as_double(F.col("revenue")).alias("revenue"))


def ad_revenue(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Running ad-impression revenue per partner and country."""
    agg = ad_base(read_stream(spark, folder, "ad_events"))
    out = _keyed_result(spark, agg, out_dir)
    return out.select(*K, as_double(F.col("adsense_revenue")).alias("adsense_revenue"))
