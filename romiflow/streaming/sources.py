"""Source tables read as streams."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romiflow.sources.tables import column_names, schema_of

SOURCE_COL = "_source"


def stream_path(folder: str, name: str) -> str:
    """A pattern matching ``{folder}/{name}.parquet``, whether it is one file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """One source as a stream with its declared schema; new files become new micro-batches."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(folder, name))


def tagged_union(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Several source streams as one, columns prefixed by source, so one query sees them together."""
    parts = [
        df.select(F.lit(name).alias(SOURCE_COL), *[F.col(c).alias(f"{name}__{c}") for c in df.columns])
        for name, df in streams.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def split_tagged(batch: DataFrame, names: Iterable[str]) -> dict[str, DataFrame]:
    """The rows of each source in a micro-batch of a tagged union."""
    return {
        n: batch.where(F.col(SOURCE_COL) == n).select(*[F.col(f"{n}__{c}").alias(c) for c in column_names(n)])
        for n in names
    }
