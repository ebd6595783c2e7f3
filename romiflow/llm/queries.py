"""The corpus operators over a folder of tables (documents, labels, benchmark, pages), with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from romiflow.llm import binary_packing, decontaminate, exact_dedup, importance, license_search, near_dedup, packing, pii, toxicity, url_rules
from romiflow.llm.words import small_batches

# URL rules: host, beginning of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _held_out() -> Column:
    """A quarter of the documents, by their id, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn for likeness to those labelled as good; as large a share as the labels call good."""
    docs, labels = _documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    good = labels.agg(F.avg("quality")).first()[0] or 0.0
    return importance.resample(docs, importance.target_sample(docs, labels), good)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    return url_rules.judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), url_rules.rule_table(spark, URL_RULES))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(_documents(spark, sf_dir), 2048)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_search.find_licenses(_documents(spark, sf_dir))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_dedup.near_duplicates(_documents(spark, sf_dir))


def exact_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for every text, with group sizes and checksums."""
    return exact_dedup.duplicate_report(_documents(spark, sf_dir))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item."""
    return decontaminate.contaminated(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, spans, and a checksum of the spans found by form."""
    found = pii.find_personal_data(_documents(spark, sf_dir))
    counts = [pii.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in pii.FORMS]
    base = F.filter("spans", lambda s: s["kind"] != pii.CONTEXT)
    return found.select("doc_id", *counts, F.sha2(pii.joined(base), 256).alias("base_sha256"), pii.joined(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs, labels = _documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(toxicity.training_sample(docs, labels.where(~_held_out())))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, model).select("doc_id", _held_out().alias("held_out"), "score", predicted, "toxic_sentences")


def binary_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as training sequences of 1 to 4096 tokens, all powers of two, in batches of one length."""
    return binary_packing.binary_sequences(_documents(spark, sf_dir))
