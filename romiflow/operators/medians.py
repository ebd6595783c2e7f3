"""Exact medians of large groups.

Spark's own median gathers all values of a group in one task. Here each group's values are first counted in
ranges; only the range or two that hold its middle are then looked at value by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(rows: DataFrame, keys: Sequence[str], value: str, width: float, name: str = "median") -> DataFrame:
    """``keys`` and the median of ``value``, the mean of the middle two for an even number.

    ``width`` is the size of the ranges that values are counted in first; any gives the same result.
    NULL values are ignored and ``keys`` must not be NULL.
    """
    ranged = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"), F.floor(F.col(value) / width).alias("_range"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    ranges = ranges.select(*keys, "_range", "_n", F.sum("_n").over(upto).alias("_upto"), F.sum("_n").over(group).alias("_all"))
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = ranges.where((F.col("_upto") >= low) & (F.col("_upto") - F.col("_n") < high))
    middle = middle.select(*keys, "_range", (F.col("_upto") - F.col("_n")).alias("_before"), low.alias("_low"), high.alias("_high"))
    values = ranged.join(middle, [*keys, "_range"]).groupBy(*keys, "_range", "_value", "_before", "_low", "_high").agg(F.count(F.lit(1)).alias("_n"))
    within = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumn("_rank", F.sum("_n").over(within) + F.col("_before"))
    lower, upper = (F.min(F.when(F.col("_rank") >= F.col(c), F.col("_value"))) for c in ("_low", "_high"))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias(name))
