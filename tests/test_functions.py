"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tests.test_sinks_and_plans import plan_text

from tiplens.functions import (
    clip_upper,
    clock_text,
    code_label,
    parse_clock_time,
    payment_label,
    rate_code_label,
    ride_time_category,
    tip_percentage,
    tip_percentage_decimal,
    weekday_name,
)


def rush_hour_by_rule(ts: dt.datetime) -> str:
    """The weekly schedule written out plainly, as a brute-force check."""
    m = ts.hour * 60 + ts.minute
    day = ts.weekday()
    if day <= 4:
        if 420 <= m <= 600:
            return "weekday morning rush hour"
        if 960 <= m <= 1140:
            return "weekday afternoon rush hour"
        if m >= 1320 or m <= 120:
            return "weekday evening rush hour"
        return "other"
    if m >= 1080 or m <= 120:
        return "weekend evening rush hour"
    return "other"


def test_ride_time_category_every_minute_of_a_week(spark):
    start = dt.datetime(2024, 1, 1)  # a Monday
    times = [start + dt.timedelta(minutes=i, seconds=59) for i in range(7 * 24 * 60)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = {r.ts: r.c for r in df.select("ts", ride_time_category("ts").alias("c")).collect()}
    assert all(got[t] == rush_hour_by_rule(t) for t in times)


def test_ride_time_category_null_and_friday_night(spark):
    df = spark.createDataFrame([(None,), (dt.datetime(2024, 1, 5, 20, 0),), (dt.datetime(2024, 1, 6, 1, 0),)],
                               "ts timestamp_ntz")
    got = [r.c for r in df.select(ride_time_category("ts").alias("c")).collect()]
    assert got == ["other", "other", "weekend evening rush hour"]


def test_clock_text_and_parse_round_trip(spark):
    times = [dt.datetime(2024, 3, 10, h, m) for h in range(24) for m in (0, 7, 59)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    rows = df.select("ts", clock_text("ts").alias("txt")).select(
        "ts", "txt", parse_clock_time("txt").alias("m")).collect()
    for r in rows:
        assert r.txt == r.ts.strftime("%I:%M %p")
        assert r.m == r.ts.hour * 60 + r.ts.minute


def test_parse_clock_time_odd_text(spark):
    texts = ["12:00 AM", "12:59 PM", "7:05 pm", " 07:05 PM ", "13:00 PM", "00:10 AM", "7:5 PM", "noon", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(parse_clock_time("t").alias("m")).collect()]
    assert got == [0, 779, 1145, 1145, None, None, None, None, None, None]


def test_weekday_name(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(7)], "d date")
    got = [r.n for r in df.select(weekday_name("d").alias("n")).collect()]
    assert got == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def test_tip_percentage_examples(spark):
    rows = [(2.0, 3.0), (1.0, 32.0), (0.23, 40.0), (20.0, 5.0), (1.0, 0.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "tip double, fare double")
    out = df.select(tip_percentage("tip", "fare").alias("p"), tip_percentage_decimal("tip", "fare").alias("d")).collect()
    assert [r.p for r in out] == [66.67, 3.13, 0.58, 400.0, None, None]
    assert [r.d for r in out][:4] == [decimal.Decimal("66.67"), decimal.Decimal("3.13"), decimal.Decimal("0.58"),
                                      decimal.Decimal("400.00")]


def test_clip_upper_keeps_missing_values(spark):
    df = spark.createDataFrame([(3.0,), (15.0,), (99.0,), (None,), (float("nan"),)], "v double")
    got = [r.c for r in df.select(clip_upper("v", 15.0).alias("c")).collect()]
    assert got[:4] == [3.0, 15.0, 15.0, None] and got[4] != got[4]
    again = df.select(clip_upper(clip_upper("v", 15.0), 15.0).alias("c")).collect()
    assert [r.c for r in again][:4] == got[:4]


def test_labels_never_null(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (4,), (6,), (7,), (99,), (None,)], "c bigint")
    out = df.select(payment_label("c").alias("p"), rate_code_label("c").alias("r"),
                    code_label("c", {1: "one"}, "dflt").alias("u")).collect()
    assert [r.p for r in out] == ["Flex Fare trip", "Credit card", "Cash", "Dispute", "Voided trip", "Other",
                                  "Other", "Other"]
    assert [r.r for r in out] == ["Other", "stardard_rate", "jfk", "nassau or westchester", "group ride", "Other",
                                  "null/unknown", "Other"]
    assert [r.u for r in out] == ["dflt", "one"] + ["dflt"] * 6


def test_labels_are_native_expressions(spark):
    df = spark.createDataFrame([(1,)], "payment_type bigint")
    plan = plan_text(df.select(payment_label("payment_type"), ride_time_category(F.current_timestamp())))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_null_time_gives_null_clock_text(spark):
    df = spark.sql("SELECT CAST(NULL AS TIMESTAMP_NTZ) AS ts")
    assert df.select(clock_text("ts")).first()[0] is None
