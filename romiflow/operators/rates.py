"""Effective-dated rate cards.

A card row prices the days ``dt_from <= d < dt_to`` (NULL ``dt_to`` never
ends), optionally per key such as a country.

``effective_rate`` is the lookup used for costing: among the key's rows with
``dt_from <= d``, the one with the greatest ``dt_from`` (ties: highest cost)
prices the day unless ``d >= dt_to``; an older row never stands in. Clipping
each row's end at the next row's start makes the periods disjoint, so every
day has at most one price.

``interval_join`` is the plain inner interval join: every containing row
matches, misses drop, overlaps repeat.

Cards are listed day by day and joined on key and day, so no event is compared
with a whole card, and Spark chooses the kind of join from the sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from romiflow.operators.firsts import latest_per_key


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key(c: Column | str | None) -> Column:
    return F.lit("") if c is None else _as_col(c).cast("string")


def _card(card: DataFrame, card_key, card_from: str, card_to: str, cost: str) -> DataFrame:
    return card.select(
        _key(card_key).alias("_rk"),
        F.col(card_from).cast("date").alias("_rf"),
        F.col(card_to).cast("date").alias("_rt"),
        F.col(cost).alias("_rc"),
    ).where(F.col("_rk").isNotNull() & F.col("_rf").isNotNull())


def _by_day(periods: DataFrame, end: str) -> DataFrame:
    """One row per day of each period, as ``_rd``."""
    return periods.where(F.col("_rf") < F.col(end)).withColumn("_rd", F.explode(F.sequence("_rf", F.date_sub(end, 1))))


def effective_rate(
    events: DataFrame,
    card: DataFrame,
    *,
    event_date: str,
    card_from: str,
    card_to: str,
    cost: str,
    out: str,
    event_key: Column | str | None = None,
    card_key: Column | str | None = None,
    applies: Column | None = None,
) -> DataFrame:
    """Add column ``out``: the cost effective on ``event_date``, NULL when unpriced.

    Rows where ``applies`` is false are left unpriced.
    """
    rows = _card(card, card_key, card_from, card_to, cost).withColumn(
        "_open", F.col("_rt").isNull()
    )
    day = F.to_date(F.col(event_date))
    ev_key = _key(event_key)
    if applies is not None:
        ev_key = F.when(applies, ev_key)
    # One row per (key, start): the highest cost wins, then the longest period.
    starts = latest_per_key(rows, ["_rk", "_rf"], ["_rc", "_open", "_rt"], ["_rc", "_rt"])
    nxt = F.lead("_rf").over(Window.partitionBy("_rk").orderBy("_rf"))
    clipped = starts.withColumn("_re", F.least(F.col("_rt"), nxt))
    days = _by_day(clipped, "_re").select("_rk", "_rd", "_rc")
    joined = events.withColumn("_ek", ev_key).withColumn("_ed", day)
    joined = joined.join(days, (F.col("_ek") == F.col("_rk")) & (F.col("_ed") == F.col("_rd")), "left")

    # A key's last period may have no end; its price then holds from its start on.
    last = clipped.where(F.col("_re").isNull()).select(F.col("_rk").alias("_lk"), F.col("_rf").alias("_lf"), F.col("_rc").alias("_lc"))
    if event_key is None and card_key is None:
        only = last.select("_lf", "_lc").first() or (None, None)
        since, then = F.lit(only[0]).cast("date"), F.lit(only[1]).cast(card.schema[cost].dataType)
    else:
        joined = joined.join(last, F.col("_ek") == F.col("_lk"), "left")
        since, then = F.col("_lf"), F.col("_lc")
    later = F.when(F.col("_ek").isNotNull() & (F.col("_ed") >= since), then)
    return joined.select(*[F.col(c) for c in events.columns], F.coalesce("_rc", later).alias(out))


def interval_join(
    events: DataFrame,
    card: DataFrame,
    *,
    event_date: str,
    card_from: str,
    card_to: str,
    card_cols: list[str],
    event_key: Column | str | None = None,
    card_key: Column | str | None = None,
) -> DataFrame:
    """Inner join of events to every card row with ``dt_from <= date < dt_to``.

    A NULL ``dt_to`` never matches.
    """
    rows = card.select(
        _key(card_key).alias("_rk"),
        F.col(card_from).cast("date").alias("_rf"),
        F.col(card_to).cast("date").alias("_rt"),
        *[F.col(c).alias(f"_card_{c}") for c in card_cols],
    ).where(F.col("_rk").isNotNull() & F.col("_rf").isNotNull() & F.col("_rt").isNotNull())
    day = F.to_date(F.col(event_date))
    ev = events.withColumn("_ed", day).withColumn("_ek", _key(event_key))
    joined = ev.join(_by_day(rows, "_rt"), (F.col("_ek") == F.col("_rk")) & (F.col("_ed") == F.col("_rd")), "inner")
    return joined.select(
        *[F.col(c) for c in events.columns],
        F.col("_rf").alias(card_from),
        F.col("_rt").alias(card_to),
        *[F.col(f"_card_{c}").alias(c) for c in card_cols],
    )
