"""What had happened before: for every left row, the right rows of the same keys up to its time.

Pairing each left row with its earlier right rows is quadratic in a busy user's rows. Counts, first
and last rows are instead carried along in time order by running windows, as in the as-of join. A hot
key is split into time buckets; each bucket inherits what the earlier ones add up to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from romiflow.operators.asof import time_bucket
from romiflow.operators.hot import is_hot


def history_backward(
    left: DataFrame, right: DataFrame, *, keys: Sequence[str], time: str, order: str, hot: list[str], bucket_seconds: int = 3600
) -> DataFrame:
    """Adds ``seen``, ``first`` and ``last`` to every left row; the last two are (``time``, ``order``) of right rows.

    Both sides have the columns ``keys`` and ``time``; the first key and the time are never NULL, NULL
    in other keys matches NULL. ``seen`` is 0 where no right row has the keys and a time up to the left row's.
    ``hot`` lists values of the first key, as text, whose rows are split.
    """
    split = is_hot(F.col(keys[0]).cast("string"), hot)
    bucket = F.when(split, time_bucket(F.col(time), bucket_seconds)).otherwise(F.lit(0).cast("long")).alias("_bucket")
    at = F.struct(F.col(time).alias("time"), F.col(order).alias("order"))
    events = left.select("*", bucket, F.col(time).alias("_at"), F.lit(2).alias("_side"))
    rows = right.select(*keys, bucket, F.col(time).alias("_at"), F.lit(1).alias("_side"), F.lit(1).cast("long").alias("_n"), at.alias("_first"), at.alias("_last"))
    together = events.unionByName(rows, allowMissingColumns=True)
    if hot:
        totals = rows.where(split).groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        asked = events.where(split).select(*keys, "_bucket").distinct()
        steps = totals.withColumn("_side", F.lit(1)).unionByName(asked.withColumn("_side", F.lit(0)), allowMissingColumns=True)
        earlier = Window.partitionBy(*keys).orderBy("_bucket", "_side").rowsBetween(Window.unboundedPreceding, 0)
        inherited = steps.select(
            *keys, "_bucket", "_side", F.sum("_n").over(earlier).alias("_n"), F.min("_first").over(earlier).alias("_first"), F.max("_last").over(earlier).alias("_last")
        ).where("_side = 0 AND _n > 0")
        together = together.unionByName(inherited, allowMissingColumns=True)  # no time, so they come first
    until = Window.partitionBy(*keys, "_bucket").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    found = together.select(
        *left.columns, "_side", F.coalesce(F.sum("_n").over(until), F.lit(0)).alias("seen"),
        F.min("_first").over(until).alias("first"), F.max("_last").over(until).alias("last"),
    )
    return found.where("_side = 2").drop("_side")
