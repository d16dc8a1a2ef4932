"""Cleaning, cohorts, samples, splits and box plots on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tiplens.operators.cleaning import clean_trips, lowercase_columns, quarantine
from tiplens.operators.distributions import box_outliers, box_stats, clip_at_quantile, repeat_rows, tip_quantile
from tiplens.operators.sampling import cap_file_rows, cap_rows, sample_trips, size_matched_cohort, split_train_test
from tiplens.operators.summaries import standard_summaries, tip_summary

SCHEMA = "passenger_count bigint, tip_amount double, fare_amount double, trip_distance double, total_amount double"

# Made-up trips covering each cleaning rule's edges.
EDGE_ROWS = [
    (1, 0.0, 0.0, 0.0, 0.0),          # zeros stay
    (-1, 1.0, 5.0, 1.0, 7.0),         # negative passenger count stays
    (None, 1.0, 5.0, 1.0, 7.0),       # no_passengers
    (0, 1.0, 5.0, 1.0, 7.0),          # no_passengers
    (1, -1.0, 5.0, 1.0, 7.0),         # negative_or_missing
    (1, None, 5.0, 1.0, 7.0),         # negative_or_missing
    (1, 100.0, 250.0, 100.0, 300.0),  # caps are inclusive
    (1, 100.01, 5.0, 1.0, 7.0),       # over_cap
    (1, float("nan"), 5.0, 1.0, 7.0), # over_cap
    (1, 1.0, 5.0, 100.5, 7.0),        # over_cap
]


def test_cleaning_and_quarantine_partition_the_input(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    clean = clean_trips(df)
    q = quarantine(df)
    assert clean.count() == 3
    reasons = [r.reject_reason for r in q.collect()]
    assert reasons == ["no_passengers", "no_passengers", "negative_or_missing", "negative_or_missing",
                       "over_cap", "over_cap", "over_cap"]
    assert clean_trips(clean).count() == clean.count()


def test_lowercase_columns_rejects_clashes(spark):
    df = spark.createDataFrame([(1, 2)], "VendorID int, vendorid int")
    try:
        lowercase_columns(df)
    except ValueError as e:
        assert "vendorid" in str(e)
    else:
        raise AssertionError("clash not reported")


def test_cap_rows_keeps_distinct_input_rows(spark):
    df = spark.range(0, 1000, numPartitions=7)
    capped = cap_rows(df, 250)
    ids = [r.id for r in capped.collect()]
    assert len(ids) == 250 and len(set(ids)) == 250
    assert cap_rows(df, 5000).count() == 1000
    assert cap_rows(df, 0).count() == 0


def test_size_matched_cohort_counts(spark):
    rows = [(1,)] * 40 + [(2,)] * 15 + [(3,)] * 5
    df = spark.createDataFrame(rows, "payment_type bigint").repartition(5)
    pay = F.col("payment_type")
    assert size_matched_cohort(df, pay == 1, pay == 2).count() == 15
    assert size_matched_cohort(df, pay == 3, pay == 1).count() == 5
    assert size_matched_cohort(df, pay == 1, pay == 9).count() == 0


def test_sample_does_not_depend_on_the_scan(spark, scratch_dir):
    spark.range(0, 20000, numPartitions=3).write.parquet(f"{scratch_dir}/ids")
    before, found, splits = spark.conf.get("spark.sql.files.maxPartitionBytes"), [], []
    try:
        for size in ("128m", "8k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            df = spark.read.parquet(f"{scratch_dir}/ids")
            splits.append(df.rdd.getNumPartitions())
            found.append(sorted(r.id for r in sample_trips(df.where("id >= 0"), 0.1, 42).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits[0] != splits[1] and found[0] == found[1]
    assert abs(len(found[0]) - 2000) < 4 * (20000 * 0.09) ** 0.5


def test_split_share_is_exact_and_disjoint(spark):
    df = spark.range(0, 1003, numPartitions=3)
    train, test = split_train_test(df, 0.2)
    tr = {r.id for r in train.collect()}
    te = {r.id for r in test.collect()}
    assert not tr & te and len(tr | te) == 1003
    assert abs(len(te) - 0.2 * 1003) <= 1


def test_quantile_and_clip(spark):
    df = spark.createDataFrame([(float(i),) for i in range(101)], "tip_amount double")
    assert tip_quantile(df, 0.99).first().tip_quantile == 99.0
    clipped = clip_at_quantile(df, "tip_amount", 0.99)
    vals = sorted(r.tip_amount for r in clipped.collect())
    assert len(vals) == 101 and vals[-1] == 99.0 and vals[-2] == 99.0


def test_box_stats_whiskers_and_outliers(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0, 150.0]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 5.0)], "g string, v double")
    stats = {r.g: r for r in box_stats(df, "g", "v", cap=120.0).collect()}
    a = stats["a"]
    assert (a.q1, a.median, a.q3) == (3.25, 5.5, 7.75)
    assert a.lower_whisker == 1.0 and a.upper_whisker == 8.0 and a.n_outliers == 2
    b = stats["b"]
    assert (b.q1, b.q3, b.lower_whisker, b.upper_whisker, b.n_outliers) == (5.0, 5.0, 5.0, 5.0, 0)
    outs = sorted(r.v for r in box_outliers(df, "g", "v", cap=120.0).collect())
    assert outs == [100.0, 120.0]


def test_tip_summary_sample_deviation_null_for_one_row(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0), ("y", 1.0, 2.0), ("y", 3.0, 4.0)],
                               "k string, tip_amount double, trip_distance double")
    out = {r.k: r for r in tip_summary(df, "k").collect()}
    assert out["x"].std_dev_tip_amt is None and out["x"].trip_count == 1
    assert out["y"].avg_tip == 2.0 and abs(out["y"].std_dev_tip_amt - 2 ** 0.5) < 1e-12


def test_standard_summaries_tags_each_grouping(spark):
    df = spark.createDataFrame([
        ("other", "Cash", 1, 0.0, 1.0), ("other", "Credit card", 2, 2.0, 3.0), (None, None, None, 1.0, 1.0)],
        "category_ride_time string, payment_type string, passenger_count bigint, tip_amount double, "
        "trip_distance double")
    out = standard_summaries(df).collect()
    per = {}
    for r in out:
        per.setdefault(r.summary, 0)
        per[r.summary] += r.trip_count
    assert per == {"passengers": 3, "payment": 3, "ride_time_payment": 3, "ride_time_passengers": 3}
    nulls = [r for r in out if r.summary == "payment" and r.payment_type is None]
    assert len(nulls) == 1 and nulls[0].passenger_count is None


def test_timestamps_stay_wall_clock(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        from tiplens.functions import clock_text, ride_time_category
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
        r = df.select(clock_text("ts").alias("t"), ride_time_category("ts").alias("c")).first()
        assert r.t == "02:30 AM" and r.c == "other"
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_cap_reads_only_the_files_it_needs(spark, scratch_dir):
    spark.range(1000).repartition(10).write.parquet(f"{scratch_dir}/parts")
    table = spark.read.parquet(f"{scratch_dir}/parts")
    capped = cap_file_rows(table, 250)
    rows = [r.id for r in capped.collect()]
    assert len(rows) == len(set(rows)) == 250
    assert cap_file_rows(table, 5000).count() == 1000 and cap_file_rows(table, 0).count() == 0
    plan = capped._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().head()
    while "AdaptiveSparkPlan" in scan.nodeName():
        scan = scan.executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() <= 4


def test_repeated_rows_are_written_in_chunks(spark):
    counts = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0), ("d", 3), (None, 6)], "name string, n long")
    repeated = repeat_rows(counts, "n", chunk=3)
    assert repeated.columns == ["name"]
    assert {r["name"]: r["count"] for r in repeated.groupBy("name").count().collect()} == {"a": 7, "b": 1, "d": 3, None: 6}
    # A value with more copies than an array can hold is still told in full.
    many = repeat_rows(spark.createDataFrame([(3_000_000_000,)], "n long").withColumn("v", F.lit(1)), "n")
    assert many.limit(5).count() == 5
