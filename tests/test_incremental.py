"""Incremental and streaming maintenance equal the batch definitions, whatever the arrival order."""

import glob

from pyspark.sql import functions as F

from romiflow.plans import mart
from romiflow.sources.tables import MART_SOURCES, read_source
from romiflow.streaming.mart_stream import run_incremental_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _sources(spark, data_dir):
    folder = f"{data_dir}/odd"
    return {n: read_source(spark, folder, n) for n in MART_SOURCES}


def _batches(src):
    """Three arrival batches: conversions and sends first, most touches later, the earliest touches last.

    Late touches change owners and last touches of rows that arrived before them.
    """
    t = src["touches"]
    late = F.col("export_row") % 3 == 0
    return [
        {"conversions": src["conversions"], "messages": src["messages"], "ad_events": src["ad_events"]},
        {"touches": t.where(~late), "acquisitions": src["acquisitions"]},
        {"touches": t.where(late)},
    ]


def test_epoch_result_never_shows_an_unlogged_write(spark, scratch):
    from romiflow.streaming.aggregates import EpochResult

    schema = "partner_id string, sales bigint"
    res = EpochResult(spark, f"{scratch}/results")
    assert res.current(schema).count() == 0
    res.sink(spark.createDataFrame([("a", 1)], schema), 0)
    # a write interrupted before its log row: files exist but are not the result
    spark.createDataFrame([("a", 99)], schema).write.parquet(f"{scratch}/results/epoch-1-interrupted")
    assert [tuple(r) for r in res.current(schema).collect()] == [("a", 1)]
    res.sink(spark.createDataFrame([("a", 2)], schema), 1)
    res.sink(spark.createDataFrame([("a", 2)], schema), 1)  # the same epoch re-run after a restart
    assert [tuple(r) for r in res.current(schema).collect()] == [("a", 2)]
