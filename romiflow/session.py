"""Where jobs keep what they persist.

Jobs that write layers or state put them under the shared folder the cluster
names in ``spark.checkpoint.dir``; it is read from the session, never assumed.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession


def output_root(spark: SparkSession) -> str:
    """The shared output folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that persist output")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, sources: str) -> str:
    """A stable output folder for ``job`` over the source folder ``sources``."""
    tag = hashlib.sha1(sources.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/romiflow/{job}/{tag}"


def read_log(spark: SparkSession, path: str, order: str) -> list[Row]:
    """The rows of a commit log in order; none if it was never written. Any other read error is raised."""
    try:
        return spark.read.parquet(path).orderBy(order).collect()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []
