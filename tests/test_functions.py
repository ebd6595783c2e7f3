import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from romiflow.functions.keys import affiliate_of, network_of, partner_key
from romiflow.functions.money import div_exact, round4
from romiflow.functions.times import parse_day_first_date, parse_day_first_timestamp


def test_day_first_timestamp_is_strict(spark):
    rows = [("15-03-2025 10:15:00",), ("31-02-2025 10:15:00",), ("2025-03-15 10:15:00",), ("n/a",), (None,),
            ("",), ("5-3-2025 10:15:00",), ("15-03-2025 24:00:00",), ("15-03-2025 10:60:00",),
            ("15-03-2025 10:15:60",), (" 15-03-2025 10:15:00",), ("29-02-2024 23:59:59",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_day_first_timestamp("s")).collect()]
    assert got == [dt.datetime(2025, 3, 15, 10, 15), None, None, None, None, None, None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_day_first_date_is_midnight_and_strict(spark):
    rows = [("02-01-2025",), ("2025-01-02",), ("31-02-2025",), (None,), ("NA",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_day_first_date("s")).collect()]
    assert got == [dt.datetime(2025, 1, 2), None, None, None, None]


def test_partner_key_parts(spark):
    rows = [("538", None), ("104", "56.0"), ("274", "9480065135784776.0"), (None, "5.0"), ("7", "12.0.0")]
    df = spark.createDataFrame(rows, "n string, a string").select(partner_key("n", "a").alias("k"))
    assert [r.k for r in df.collect()] == ["538_", "104_56", "274_9480065135784776", None, "7_12.0"]
    keys = spark.createDataFrame([("538_",), ("104_56",), ("abc",), ("1_2_3",), (None,)], "p string")
    out = keys.select(network_of("p").alias("n"), affiliate_of("p").alias("a")).collect()
    assert [(r.n, r.a) for r in out] == [("538", ""), ("104", "56"), ("abc", ""), ("1", "2_3"), (None, None)]


def test_round4_halves_to_even_on_exact_values(spark):
    vals = ["0.00015", "0.00305", "0.00025", "-0.00015", "1.52625", "2.0"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "x decimal(20,7)")
    assert [r[0] for r in df.select(round4(F.col("x"))).collect()] == [0.0002, 0.003, 0.0002, -0.0002, 1.5262, 2.0]


def test_div_exact_zero_denominator_and_halves(spark):
    df = spark.createDataFrame([(Decimal("12.21"), 8), (Decimal("1"), 0), (Decimal("1"), 3)], "n decimal(20,7), d bigint")
    out = df.select(round4(div_exact(F.col("n"), F.col("d"))).alias("r")).collect()
    # 12.21 / 8 = 1.52625 exactly, a half at the fifth place: rounds to the even 1.5262.
    assert [r.r for r in out] == [1.5262, None, 0.3333]
