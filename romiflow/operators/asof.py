"""Keyed backward as-of join.

For every left row, take the right row with the same key whose time is at or
before the left row's time, the greatest such time winning and ties going to
the greatest ``right_order``. Left rows are kept one for one; no match gives
NULL payload.

Spark has no as-of join, and an inequality join followed by ranking is
quadratic per key. Instead both sides are unioned and a running
``last(..., ignorenulls)`` window carries the latest right row forward in
time order, which is linear.

A single window partitioned by key would put a hot key (a monitoring account
can own a third of all rows) into one task, and AQE does not split windows.
So the window is partitioned by ``(key, time bucket)``, an hour of wall-clock
time by default. Where the caller names the hot keys, only these are split. The right row that a
bucket inherits from earlier buckets is found on a much smaller table, the
latest right row per ``(key, bucket)``, and injected at the head of the
bucket as a synthetic row. Every shuffle is then bounded by the rows of one
key in one bucket, or by the number of buckets of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from romiflow.operators.hot import is_hot

# Left rows that cannot match (NULL key or time) are spread over this many
# partitions instead of piling up under the NULL key.
_UNMATCHABLE_SPREAD = 1024


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(t: Column, bucket_seconds: int) -> Column:
    # Wall-clock seconds since 1970-01-01 00:00, independent of the session zone
    # (to_date of a timestamp_ntz is its wall-clock date), so buckets follow time order.
    wall = (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86400)
        + F.hour(t) * F.lit(3600) + F.minute(t) * F.lit(60) + F.second(t)
    )
    return F.floor(wall / F.lit(bucket_seconds)).cast("long")


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: Column | str,
    right_key: Column | str,
    left_time: Column | str,
    right_time: Column | str,
    right_order: Sequence[Column | str],
    payload: Sequence[str],
    prefix: str,
    matched: str | None = None,
    bucket_seconds: int = 3600,
    hot: list[str] | None = None,
) -> DataFrame:
    """Add ``prefix + name`` for each ``payload`` column of the matching right row.

    ``right_order`` breaks ties on equal time (greatest wins). ``matched``, if
    given, names a boolean column that is true when a right row was found.
    Right rows with a NULL key or time are ignored; left rows with a NULL key
    or time get no match. ``bucket_seconds`` is the width of the time buckets
    the running window is split into; any width gives the same result. ``hot``
    lists the keys (as text) to split; all are split if it is not given.
    """
    left_cols = left.columns
    lk, lt = _as_col(left_key), _as_col(left_time)
    valid = lk.isNotNull() & lt.isNotNull()

    def bucket(key: Column, time: Column) -> Column:
        whole = time_bucket(time, bucket_seconds)
        return whole if hot is None else F.when(is_hot(key.cast("string"), hot), whole).otherwise(F.lit(0).cast("long"))

    spread = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in left_cols]), F.lit(_UNMATCHABLE_SPREAD))
    lhs = left.select(
        *[F.col(c) for c in left_cols],
        F.when(valid, lk.cast("string")).alias("_ak"),
        F.when(valid, bucket(lk, lt)).otherwise(spread).alias("_ab"),
        F.when(valid, lt.cast("timestamp_ntz")).alias("_at"),
        F.lit(1).alias("_as"),
    )

    rk, rt = _as_col(right_key), _as_col(right_time)
    # A single tie-break column sorts as a primitive; several sort as a struct.
    if len(right_order) == 1:
        order = _as_col(right_order[0])
    else:
        order = F.struct(*[_as_col(c).alias(f"_o{i}") for i, c in enumerate(right_order)])
    rhs = right.where(rk.isNotNull() & rt.isNotNull()).select(
        rk.cast("string").alias("_ak"),
        bucket(rk, rt).alias("_ab"),
        rt.cast("timestamp_ntz").alias("_at"),
        order.alias("_ao"),
        F.struct(*[F.col(c) for c in payload]).alias("_ap"),
    )
    rec = F.struct("_at", "_ao", "_ap")

    touches = rhs.select("_ak", "_ab", "_at", F.lit(0).alias("_as"), F.col("_ao"), rec.alias("_rec"))
    unioned = lhs.unionByName(touches, allowMissingColumns=True)
    if hot is None or hot:
        # Latest right row per (key, bucket), carried to the later buckets that hold left rows.
        split = F.lit(True) if hot is None else is_hot(F.col("_ak"), hot)
        right_buckets = rhs.where(split).groupBy("_ak", "_ab").agg(F.max(rec).alias("_m"))
        left_buckets = lhs.where(F.col("_ak").isNotNull() & split).select("_ak", "_ab").distinct()
        per_bucket = right_buckets.select("_ak", "_ab", F.lit(1).alias("_s"), "_m").unionByName(
            left_buckets.select("_ak", "_ab", F.lit(0).alias("_s")), allowMissingColumns=True
        )
        w_carry = Window.partitionBy("_ak").orderBy("_ab", "_s").rowsBetween(Window.unboundedPreceding, 0)
        carried = (
            per_bucket.withColumn("_c", F.last("_m", ignorenulls=True).over(w_carry))
            .where((F.col("_s") == 0) & F.col("_c").isNotNull())
            .select("_ak", "_ab", F.lit(None).cast("timestamp_ntz").alias("_at"), F.lit(-1).alias("_as"),
                    F.col("_c").alias("_rec"))
        )
        unioned = unioned.unionByName(carried, allowMissingColumns=True)
    w = Window.partitionBy("_ak", "_ab").orderBy("_at", "_as", "_ao").rowsBetween(Window.unboundedPreceding, 0)
    hit = F.last("_rec", ignorenulls=True).over(w)
    out = unioned.withColumn("_hit", hit).where(F.col("_as") == 1)
    extra = [F.col(f"_hit._ap.{c}").alias(prefix + c) for c in payload]
    if matched:
        extra.append(F.col("_hit").isNotNull().alias(matched))
    return out.select(*[F.col(c) for c in left_cols], *extra)
