"""Reading the raw semicolon exports: header check, NULLs, casts and file positions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from romiflow.sources.exports import EXPORT_HEADERS, read_export, read_exports, with_file_position
from romiflow.sources.tables import MART_SOURCES, column_names, read_source


def _write(path, header, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        for line in lines:
            fh.write(line + "\n")


def _touch_line(i, user, action, when, affid):
    return f"{50 + i};{user};CPA;camp;;;;{action};{when};{affid};co;grp"


def test_touch_export_types_nulls_and_order(spark, scratch):
    folder = f"{scratch}/touches"
    os.makedirs(folder)
    first = [
        _touch_line(1, "00aa11bb22cc3", "registration", "09-08-2031 07:06:05", "901_77001"),
        # odd rows: an empty user key, an empty time, and a repeated line
        _touch_line(2, "", "login", "", ""),
        _touch_line(1, "00aa11bb22cc3", "registration", "09-08-2031 07:06:05", "901_77001"),
    ]
    second = [_touch_line(10 + i, f"{i:013x}", "login", "01-03-2025 09:00:00", "212_") for i in range(40)]
    _write(f"{folder}/part-a.csv", EXPORT_HEADERS["touches"], first)
    _write(f"{folder}/part-b.csv", EXPORT_HEADERS["touches"], second)

    df = read_export(spark, folder, "touches")
    assert df.columns == column_names("touches")
    rows = sorted(df.collect(), key=lambda r: r["export_row"])
    assert [r["export_row"] for r in rows] == list(range(1, 44))
    assert rows[0]["lead_id"] == 51 and rows[0]["created_at"] == "09-08-2031 07:06:05"
    assert rows[1]["crm_id"] is None and rows[1]["created_at"] is None and rows[1]["affid"] is None
    assert rows[1]["payout"] is None and rows[1]["utm_term"] is None
    assert rows[2]["lead_id"] == 51
    assert [r["crm_id"] for r in rows[3:]] == [f"{i:013x}" for i in range(40)]


def test_positions_hold_across_many_splits(spark, scratch):
    path = f"{scratch}/big.csv"
    _write(path, "n;pad", [f"{i};{'x' * (i % 7)}" for i in range(3000)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        raw = spark.read.schema("n string, pad string").option("sep", ";").option("header", True).csv(path)
        assert raw.rdd.getNumPartitions() > 5
        got = with_file_position(raw, "pos").select(F.col("n").cast("int").alias("n"), "pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r["n"] + 1, r["pos"]) for r in got) == [(i, i) for i in range(1, 3001)]


def test_rate_card_and_network_headers_are_renamed_and_typed(spark, scratch):
    _write(f"{scratch}/email.csv", EXPORT_HEADERS["email_rates"], ["2031-02-01;2031-03-01;0.0042", "2031-04-01;;0.0037"])
    _write(
        f"{scratch}/affise.csv",
        EXPORT_HEADERS["acquisitions"],
        ["41;2031-05-06 01:02:03;2031-05-06 01:02:03;1;77;co;USD;3.5;2.5;901;77001.0;901_77001"],
    )
    got = read_exports(spark, {"email_rates": f"{scratch}/email.csv", "acquisitions": f"{scratch}/affise.csv"})
    email = sorted(got["email_rates"].collect())
    assert email[0] == (dt.date(2031, 2, 1), dt.date(2031, 3, 1), 0.0042)
    assert email[1] == (dt.date(2031, 4, 1), None, 0.0037)
    acq = got["acquisitions"].collect()[0]
    assert acq["network_id"] == "901" and acq["affiliates_params5"] == "77001.0"
    assert acq["created_at"] == dt.datetime(2031, 5, 6, 1, 2, 3) and acq["status"] == 1


def test_wrong_header_fails(spark, scratch):
    _write(f"{scratch}/bad.csv", "dt_from;dt_to;cost_usd", ["2031-02-01;2031-03-01;0.1"])
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, f"{scratch}/bad.csv", "email_rates").collect()


def test_round_trip_equals_parquet_sources(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    paths = {}
    for name in MART_SOURCES:
        src = read_source(spark, folder, name)
        renamed = {"network_id": "partner.id", "dt_from": "dt_from (>=)", "dt_to": "dt_to (<)"}
        cols = [F.col(c).cast("string").alias(renamed.get(c, c)) for c in src.columns if c != "export_row"]
        out = src.orderBy("export_row") if name == "touches" else src
        out.select(*cols).coalesce(1).write.option("sep", ";").option("escape", "\"").option("header", True).csv(f"{scratch}/{name}")
        paths[name] = f"{scratch}/{name}"
    back = read_exports(spark, paths)
    for name in MART_SOURCES:
        src = read_source(spark, folder, name)
        if name == "touches":
            # file position of each line once written in export_row order
            position = F.row_number().over(Window.orderBy("export_row")).cast("bigint")
            src = src.withColumn("export_row", position)
        assert sorted(map(tuple, back[name].collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr), name


def test_byte_order_mark_before_header_is_accepted(spark, scratch):
    with open(f"{scratch}/sms.csv", "wb") as fh:
        fh.write(("\ufeff" + EXPORT_HEADERS["sms_rates"] + "\nvn;2031-04-01;2031-05-15;0.77\n").encode("utf-8"))
    assert read_export(spark, f"{scratch}/sms.csv", "sms_rates").collect() == [
        ("vn", dt.date(2031, 4, 1), dt.date(2031, 5, 15), 0.77)
    ]


def test_split_offsets_are_broadcast_not_shuffled(spark, scratch):
    path = f"{scratch}/t.csv"
    _write(path, EXPORT_HEADERS["touches"], [_touch_line(i, f"{i:013x}", "login", "01-03-2025 09:00:00", "1_") for i in range(50)])
    plan = read_export(spark, path, "touches")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quoted_field_with_separator_and_quote(spark, scratch):
    line = '51;00aa11bb22cc3;CPA;camp;"a;b ""c""";;;login;01-03-2025 09:00:00;1_;co;grp'
    _write(f"{scratch}/q.csv", EXPORT_HEADERS["touches"], [line])
    row = read_export(spark, f"{scratch}/q.csv", "touches").collect()[0]
    assert row["utm_term"] == 'a;b "c"' and row["action"] == "login" and row["export_row"] == 1
