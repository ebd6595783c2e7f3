"""Attribution-dependent staging tables and the mart maintained over source streams.

All streamed sources are read by one Structured Streaming query (a tagged
union), so each micro-batch is applied to the incremental mart state as one
unit; the query checkpoint and the state's commit log together make a restart
resume without loss or double counting. Rate cards are static tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from romiflow.streaming.incremental import IncrementalMart
from romiflow.streaming.sources import read_stream, split_tagged, tagged_union


def run_incremental_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    names: Sequence[str],
    email_rates: DataFrame,
    sms_rates: DataFrame,
    max_files: int | None = None,
) -> IncrementalMart:
    """Apply every available micro-batch of ``names`` under ``out_dir`` and return the state."""
    inc = IncrementalMart(spark, f"{out_dir}/state", email_rates, sms_rates)
    stream = tagged_union({n: read_stream(spark, folder, n, max_files) for n in names})

    def apply(batch: DataFrame, epoch: int) -> None:
        inc.apply(split_tagged(batch, names), batch_id=f"epoch-{epoch}")

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return inc
