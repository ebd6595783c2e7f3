"""First and latest row per key, as aggregates.

``min``/``max`` over a struct whose first fields are the ordering columns picks
one row per key with a partial (map-side) aggregate, so a key holding a third
of all rows is collapsed before the shuffle instead of landing whole in one
task, as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], fn) -> DataFrame:
    order = [c for c in order if c not in keys]
    rest = [c for c in values if c not in order and c not in keys]
    picked = fn(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_pick")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in values if c not in keys])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order`` tuple."""
    return _pick(df, keys, order, values, F.min)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order`` tuple (NULL lowest)."""
    return _pick(df, keys, order, values, F.max)
