"""Prepares a training corpus: each stage takes what the one before it kept and writes it for the next.

    spark-submit corpus_pipeline.py /data/tables

The folder holds documents.parquet (doc_id, text, lang, source, n_chars),
labels.parquet (doc_id, toxic) and benchmark.parquet (item_id, text).
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from romiflow.llm import decontaminate, exact_dedup, near_dedup, packing, toxicity
from romiflow.llm.words import small_batches


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects toxic documents with a model fitted to the labelled ones among them."""
    small_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit(toxicity.training_sample(docs, labels)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the longest of texts that are equal but for white space."""
    small_batches(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    small_batches(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that hold a passage of the benchmark."""
    small_batches(spark)
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every remaining document in training sequences of 2048 tokens."""
    small_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; what each keeps is written under spark.checkpoint.dir."""
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    out = f"{shared}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).groupBy().count().show()
