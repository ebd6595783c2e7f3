"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the beginning of a path; it covers the host's subdomains too.
Each URL is expanded into the expressions that a rule for it could have. They are
joined to the rules on a short hash prefix, confirmed by the full digest, and the
longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from romiflow.llm.skew import join_groups

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hexadecimal digits of the digest that rules are looked up by.
PREFIX = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(host, path, verdict) triples as a table."""
    rows = [F.struct(*(F.lit(x).alias(n) for x, n in zip(rule, ("host", "path", "verdict"), strict=True))) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every row's URL: id, host, path, rule (null if none fits) and verdict.

    `rules` has the columns host, path and verdict. Of the fitting rules the longest
    decides; of equal ones the first verdict in alphabetical order. URLs without a rule,
    null ones too, get `default`. Each distinct host and path beginning is judged once,
    however many rows have it; repeated rows are returned each, and an empty table gives
    no rows. Other columns are ignored.
    """
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("path").alias("path_length"), "verdict")
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())  # at most as many as a URL has characters
    rules = rules.groupBy("rule").agg(F.min("verdict").alias("verdict")).withColumn("digest", F.sha2("rule", 256))
    rules = rules.withColumn("prefix", F.left("digest", F.lit(PREFIX)))

    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    head = F.substring("path", 1, max(lengths, default=0))
    rows = rows.withColumn("target", F.concat("host", head))
    targets = rows.groupBy("target").agg(F.count("*").alias("rows"), F.first("host").alias("host"), F.first(head).alias("head"))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat_ws(".", F.slice(labels, k, F.size(labels))))
    starts = F.array_distinct(F.array(*(F.substring("head", 1, n) for n in lengths))) if lengths else F.array(F.lit(""))
    expressions = targets.select("target", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
    expressions = expressions.select("target", "suffix", F.explode("starts").alias("start"))
    expressions = expressions.select("target", F.sha2(F.concat("suffix", "start"), 256).alias("full")).withColumn("prefix", F.left("full", F.lit(PREFIX)))
    fitting = expressions.join(rules, "prefix").where("full = digest")
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict"))
    decided = fitting.groupBy("target").agg(best.alias("best"))
    judged = targets.select("target", "rows").join(decided, "target", "left")
    judged = judged.select("target", "rows", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    return join_groups(rows, judged, "target", "rows", pages.count()).select(F.col("id").alias(id_col), "host", "path", "rule", "verdict")
