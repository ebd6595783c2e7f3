"""Rows that arrive after a first run, and small direct-mode cases traced by hand."""

import datetime as dt

from romiflow.plans import jobs
from romiflow.sources.tables import SOURCES, read_source, schema_of


def _split(spark, source, target, name, part):
    rows = read_source(spark, source, name)
    key = {"touches": "export_row", "conversions": "conversion_id", "messages": "id"}.get(name)
    rows = rows.where(f"coalesce({key}, 0) % 2 = {part}") if key else rows.where(f"{part} = 0")
    rows.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


def test_later_files_are_taken_up(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    for name in SOURCES:
        _split(spark, source, scratch, name, 0)
    first = jobs.conversions_upsert(spark, scratch).count()
    jobs.incremental_mart_refresh(spark, scratch)
    for name in ("touches", "conversions", "messages"):
        _split(spark, source, scratch, name, 1)
    assert jobs.conversions_upsert(spark, scratch).count() > first
    whole = sorted(map(tuple, jobs.partner_mart(spark, scratch).collect()), key=repr)
    for _ in range(2):  # the second run has nothing new
        assert sorted(map(tuple, jobs.incremental_mart_refresh(spark, scratch).collect()), key=repr) == whole


def _rows(spark, name, *rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
