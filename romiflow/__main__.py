"""Command line for scheduled runs.

    spark-submit romiflow/__main__.py layered-run /data/sources
    spark-submit romiflow/__main__.py export-run --touches /data/crm/lead_params/ --messages ... --sms-rates ...
    spark-submit romiflow/__main__.py query partner_mart /data/sources --out /data/mart

``layered-run`` and ``export-run`` persist the raw, staging, mart and export
layers under the session's ``spark.checkpoint.dir`` and print where. ``query``
runs any job of ``romiflow.plans.jobs`` that takes ``(spark, folder)`` and
writes its result as Parquet to ``--out``, replacing earlier output.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from romiflow.plans import jobs
from romiflow.session import job_dir
from romiflow.sources.tables import MART_SOURCES


def folder_jobs() -> dict[str, object]:
    """Jobs of ``romiflow.plans.jobs`` whose parameters are exactly ``(spark, folder)``."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return out


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="romiflow", description="Affiliate attribution and profitability jobs.")
    sub = p.add_subparsers(dest="command", required=True)
    lr = sub.add_parser("layered-run", help="sources folder to raw, staging, mart and export layers")
    lr.add_argument("folder")
    er = sub.add_parser("export-run", help="raw semicolon exports to raw, staging, mart and export layers")
    for name in MART_SOURCES:
        er.add_argument(f"--{name.replace('_', '-')}", required=True, dest=name, metavar="PATH")
    q = sub.add_parser("query", help="run one job over a sources folder and write its result")
    q.add_argument("name", choices=sorted(folder_jobs()))
    q.add_argument("folder")
    q.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    """Run one command; return the folder written. A session passed in is left running."""
    args = _parser().parse_args(argv)
    own = spark is None
    spark = spark or SparkSession.builder.appName(f"romiflow-{args.command}").getOrCreate()
    try:
        if args.command == "layered-run":
            rows = jobs.layered_run(spark, args.folder).count()
            where = job_dir(spark, "layered_run", args.folder)
        elif args.command == "export-run":
            paths = {name: getattr(args, name) for name in MART_SOURCES}
            rows = jobs.export_layered_run(spark, paths).count()
            where = jobs.export_run_dir(spark, paths)
        else:
            folder_jobs()[args.name](spark, args.folder).write.mode("overwrite").parquet(args.out)
            where = args.out
            rows = spark.read.parquet(where).count()
        print(f"{args.command}: {rows} rows, written under {where}")
        return where
    finally:
        if own:
            spark.stop()


if __name__ == "__main__":
    main()
