"""The command line runs jobs and layered runs and reports where it wrote."""

import glob

from romiflow.__main__ import folder_jobs, main
from romiflow.plans import jobs


def test_query_command_writes_the_job_result(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    assert {"partner_mart", "leads_by_partner", "retention_cohorts"} <= set(folder_jobs())
    where = main(["query", "leads_by_partner", folder, "--out", f"{scratch}/leads"], spark=spark)
    got = sorted(map(tuple, spark.read.parquet(where).collect()), key=repr)
    assert got == sorted(map(tuple, jobs.leads_by_partner(spark, folder).collect()), key=repr)
    assert spark.range(3).count() == 3  # the session passed in is still running


def test_layered_run_command(spark, data_dir):
    where = main(["layered-run", f"{data_dir}/sf0.001"], spark=spark)
    assert glob.glob(f"{where.removeprefix('file:')}/export/*.csv")


def test_export_run_command_matches_the_parquet_mart(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from romiflow.sources.exports import HEADER_RENAMES
    from romiflow.sources.tables import MART_SOURCES, read_source

    folder = f"{data_dir}/odd"
    export_name = {target: header for header, target in HEADER_RENAMES.items()}
    argv = ["export-run"]
    for name in MART_SOURCES:
        src = read_source(spark, folder, name)
        cols = [F.col(c).cast("string").alias(export_name.get(c, c)) for c in src.columns if c != "export_row"]
        out = src.orderBy("export_row") if name == "touches" else src
        out.select(*cols).write.option("sep", ";").option("escape", "\"").option("header", True).csv(f"{scratch}/{name}")
        argv += [f"--{name.replace('_', '-')}", f"{scratch}/{name}"]
    where = main(argv, spark=spark)
    got = sorted(map(tuple, spark.read.parquet(f"{where}/mart").collect()), key=repr)
    assert got == sorted(map(tuple, jobs.partner_mart(spark, folder).collect()), key=repr)
