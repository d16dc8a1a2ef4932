"""Results do not move with ANSI mode or the session time zone, and a few
properties hold on generated input."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_for
from tiplens.functions import ride_time_category
from tiplens.plans import insights, tip_summaries
from tiplens.plans.common import raw_yellow
from tiplens.sizing import SHUFFLE_BYTES, apply_scale_settings, scale_settings, shuffle_partitions
from tests.test_functions import rush_hour_by_rule

CASES = [
    (tip_summaries.tips_by_ride_time_payment, tip_summaries.TIPS_BY_RIDE_TIME_PAYMENT_SQL),
    (tip_summaries.prepare_yellow_trips, tip_summaries.PREPARED_YELLOW_TRIPS_SQL),
    (tip_summaries.tip_share_by_payment, tip_summaries.TIP_SHARE_BY_PAYMENT_SQL),
    (insights.tips_by_hour_weekday, insights.TIPS_BY_HOUR_WEEKDAY_SQL),
    (insights.monthly_tip_trend, insights.MONTHLY_TIP_TREND_SQL),
    (insights.speed_by_ride_time, insights.SPEED_BY_RIDE_TIME_SQL),
    (insights.tip_factor_correlations, insights.TIP_FACTOR_CORRELATIONS_SQL),
    (insights.tips_by_band, insights.TIPS_BY_BAND_SQL),
]


@pytest.mark.parametrize("ansi,zone", [("false", "UTC"), ("true", "America/New_York"),
                                       ("false", "Asia/Kolkata")])
def test_settings_do_not_change_results(spark, sf_small, ansi, zone):
    con = duck_for(sf_small)
    before = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", zone)
        for job, sql in CASES:
            assert_same(spark_rows(job(spark, sf_small)), duck_rows(con, sql))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(2019, 1, 1), max_value=dt.datetime(2026, 1, 1)),
                min_size=1, max_size=40))
def test_ride_time_matches_rule_on_random_times(spark, times):
    times = [t.replace(microsecond=0) for t in times]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = [r.c for r in df.select(ride_time_category("ts").alias("c")).collect()]
    assert got == [rush_hour_by_rule(t) for t in times]


def test_cap_rows_takes_distinct_input_rows(spark, sf_small):
    raw = raw_yellow(spark, sf_small)
    every = Counter(tuple(r) for r in raw.collect())
    capped = tip_summaries.cap_raw_rows(spark, sf_small, 1000).collect()
    assert len(capped) == 1000
    left = Counter(every)
    for r in capped:
        key = tuple(r)
        assert left[key] > 0
        left[key] -= 1
    assert tip_summaries.cap_raw_rows(spark, sf_small).count() == raw.count()


def test_shuffle_partitions_follow_the_input():
    assert shuffle_partitions(0, 8) == 16
    assert shuffle_partitions(10 * SHUFFLE_BYTES, 8) == 16
    assert shuffle_partitions(17 * SHUFFLE_BYTES, 8) == 24
    # 100 TB on 8,000 slots: one partition per 256 MiB, in whole waves.
    parts = shuffle_partitions(100 * 10**12, 8000)
    assert parts % 8000 == 0 and parts * SHUFFLE_BYTES >= 100 * 10**12 > (parts - 8000) * SHUFFLE_BYTES
    settings_100tb = scale_settings(100 * 10**12, 8000)
    assert settings_100tb["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(parts)
    assert settings_100tb["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_scale_settings_keep_launch_settings_and_results(spark, sf_small):
    keys = scale_settings(1, 1).keys()
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        applied = apply_scale_settings(spark, 50 * SHUFFLE_BYTES, cores=4)
        # The test session was launched with its own shuffle partition count.
        assert "spark.sql.shuffle.partitions" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert applied["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "52"
        con = duck_for(sf_small)
        job, sql = CASES[0]
        assert_same(spark_rows(job(spark, sf_small)), duck_rows(con, sql))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
