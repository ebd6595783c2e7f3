"""Joins rows to per-key facts when a few keys hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the rows, so there are at most 1 / HOT_SHARE hot keys.
HOT_SHARE = 0.001
# Parts that the rows of a hot key are dealt into.
SALTS = 64


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of rows to one row per key; `size` counts a key's rows, `total` all rows.

    The rows of a hot key are dealt over SALTS parts, each of which meets its own copy
    of the key's facts, so no task receives all of them.
    """
    hot = [r[0] for r in groups.where(F.col(size) >= max(1000.0, total * HOT_SHARE)).select(key).collect()]
    if not hot:
        return rows.join(groups, key)
    is_hot = F.col(key).isin(hot)
    spread = F.when(is_hot, F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS))).otherwise(0).alias("salt")
    last = F.when(is_hot, SALTS - 1).otherwise(0).cast("long")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("salt")
    return rows.select("*", spread).join(groups.select("*", copies), [key, "salt"]).drop("salt")
