"""Finds the few keys that hold so many rows that one task should not take them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A window task can sort this many rows of one key with some spilling; keys with more rows are split.
HOT_ROWS = 1_000_000
# At most this many keys are called hot, each with this part of all rows or more.
HOT_KEYS = 10_000


def hot_keys(*key_columns: DataFrame, rows: int | None = None) -> list[str]:
    """Keys, as text, with at least ``rows`` rows over all the given one-column tables.

    A mergeable sketch counts them in one pass without a shuffle. Counts are estimates, so use
    the list only to choose a plan, never a result.
    """
    keys = reduce(DataFrame.unionAll, [t.select(F.col(t.columns[0]).cast("string").alias("key")) for t in key_columns])
    top = F.expr(f"approx_top_k(key, {HOT_KEYS}, {10 * HOT_KEYS})")
    total, found = keys.where("key IS NOT NULL").agg(F.count(F.lit(1)), top).first()
    least = max(HOT_ROWS if rows is None else rows, total // HOT_KEYS)
    return [item["item"] for item in found or [] if item["count"] >= least]


def is_hot(key: Column, hot: list[str]) -> Column:
    return key.isin(hot) if hot else F.lit(False)
