"""Zone handling: DST-length days, ambiguous wall clocks, date parsing, session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteoframe.functions.time import (
    local_date,
    local_day_seconds,
    local_midnight,
    local_wall_clock,
    next_local_midnight,
    parse_ymd,
)
from tests.frames import ts

LA = "America/Los_Angeles"


def _one(spark, column):
    return spark.range(1).select(column.alias("v")).collect()[0]["v"]


def test_spring_forward_day_is_23_hours(spark):
    day = F.lit(dt.date(2024, 3, 10))
    assert _one(spark, local_midnight(day, F.lit(LA))) == dt.datetime(2024, 3, 10, 8, 0)
    assert _one(spark, next_local_midnight(day, F.lit(LA))) == dt.datetime(2024, 3, 11, 7, 0)
    assert _one(spark, local_day_seconds(day, F.lit(LA))) == 82800


def test_fall_back_day_is_25_hours(spark):
    day = F.lit(dt.date(2024, 11, 3))
    assert _one(spark, local_midnight(day, F.lit(LA))) == dt.datetime(2024, 11, 3, 7, 0)
    assert _one(spark, next_local_midnight(day, F.lit(LA))) == dt.datetime(2024, 11, 4, 8, 0)
    assert _one(spark, local_day_seconds(day, F.lit(LA))) == 90000


def test_two_instants_share_a_wall_clock_when_dst_ends(spark):
    df = spark.createDataFrame([(ts("2024-11-03 08:30"),), (ts("2024-11-03 09:30"),)], "t timestamp")
    rows = df.select(local_wall_clock("t", F.lit(LA)).alias("w")).collect()
    assert {r["w"] for r in rows} == {dt.datetime(2024, 11, 3, 1, 30)}


def test_local_date_uses_station_zone(spark):
    df = spark.createDataFrame([(ts("2024-08-01 06:59"),)], "t timestamp")
    assert df.select(local_date("t", F.lit(LA))).first()[0] == dt.date(2024, 7, 31)


def test_results_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(ts("2024-03-10 09:15"),)], "t timestamp")
    expr = df.select(local_wall_clock("t", F.lit(LA)).alias("w"), local_date("t", F.lit(LA)).alias("d"))
    before = expr.collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = expr.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_parse_ymd_forms(spark):
    df = spark.createDataFrame([("20240801",), ("2024/08/01",), ("2024-08-01",), ("2024-02-30",),
                                ("Aug 01",), (" 2024-08-01",)], "s string")
    got = [r[0] for r in df.select(parse_ymd("s")).collect()]
    day = dt.date(2024, 8, 1)
    assert got == [day, day, day, None, None, None]
