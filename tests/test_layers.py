"""Persisted layers, the locale export and the conversion merge."""

import datetime as dt
import glob

from pyspark.sql import functions as F
from romiflow.plans.upserts import ConversionTable, newest_conversions
from romiflow.sources.tables import  schema_of


def test_conversion_merge_ignores_split_order_and_replays(spark, scratch):
    rows = [
        (1, dt.datetime(2025, 1, 1), "2025-01-01 10:00:00", "lead", "CPA", "p_1", "u", "Broker MX", "Finance MX", "mx", 5.0, "USD", "a"),
        (1, dt.datetime(2025, 1, 1), "2025-01-02 10:00:00", "sale", "CPA", "p_1", "u", "Broker MX", "Finance MX", "mx", 5.0, "USD", "a"),
        (1, dt.datetime(2025, 1, 1), "2025-01-02 10:00:00", "lead", "CPA", "p_1", "u", "Broker MX", "Finance MX", "mx", 9.0, "USD", "a"),
        (2, dt.datetime(2025, 1, 3), "2025-01-03 10:00:00", "sale", "sms", None, "v", "Broker CO", "Finance CO", "co", None, "USD", "b"),
        (2, dt.datetime(2025, 1, 3), "2025-01-03 10:00:00", "sale", "sms", None, "v", "Broker CO", "Finance CO", "co", 1.0, "USD", "b"),
        (None, dt.datetime(2025, 1, 3), "2025-01-09 10:00:00", "sale", "sms", None, "v", "Broker CO", "Finance CO", "co", 1.0, "USD", "c"),
    ]
    df = spark.createDataFrame(rows, schema_of("conversions"))
    want = sorted(tuple(r) for r in newest_conversions(df).collect())
    assert [(r[0], r[3], r[10]) for r in want] == [(1, "sale", 5.0), (2, "sale", 1.0)]
    table = ConversionTable(spark, f"{scratch}/conv")
    late_first = df.where(F.col("status") == "sale")
    assert table.merge(late_first, "b1")
    assert table.merge(df.where(F.col("status") != "sale"), "b2")
    assert not table.merge(late_first, "b1")
    assert sorted(tuple(r) for r in table.current().collect()) == want
