"""Typed views of the CRM exports, whose times arrive as day-first text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romiflow.functions.times import parse_day_first_date, parse_day_first_timestamp


def _is_text(df: DataFrame, col: str) -> bool:
    return dict(df.dtypes)[col] == "string"


def typed_touches(touches: DataFrame) -> DataFrame:
    """Every touch row with ``created_at`` parsed as ``dd-MM-yyyy HH:mm:ss`` (else NULL)."""
    if not _is_text(touches, "created_at"):
        return touches
    return touches.withColumn("created_at", parse_day_first_timestamp("created_at"))


def typed_messages(messages: DataFrame) -> DataFrame:
    """Every send row with ``date`` parsed as ``dd-MM-yyyy`` at midnight (else NULL)."""
    if not _is_text(messages, "date"):
        return messages
    return messages.withColumn("date", parse_day_first_date("date"))


def touch_time(touches: DataFrame) -> Column:
    """The parsed touch time, whether ``touches`` holds export text or typed rows."""
    return parse_day_first_timestamp("created_at") if _is_text(touches, "created_at") else F.col("created_at")


def send_date(messages: DataFrame) -> Column:
    """The parsed send date (midnight), whether ``messages`` holds export text or typed rows."""
    return parse_day_first_date("date") if _is_text(messages, "date") else F.col("date")


def touch_log(touches: DataFrame) -> DataFrame:
    """The touch columns attribution needs, with the parsed time as ``touch_time``."""
    return touches.select(
        "crm_id",
        touch_time(touches).alias("touch_time"),
        "export_row",
        "utm_source",
        "affid",
        "country",
        "action",
    )


def send_log(messages: DataFrame) -> DataFrame:
    """Sends with the parsed send date (midnight) as ``send_date``."""
    return messages.withColumn("send_date", send_date(messages))
