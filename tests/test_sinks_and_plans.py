"""Writes that must be re-runnable, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tests.test_shifts import trip
from tiplens.plans import quality, tip_summaries
from tiplens.plans.common import prepared_yellow, raw_yellow
from tiplens.sources.loader import load_months, loaded_rows, rejected_rows
from tiplens.sources.readers import read_with_schema
from tiplens.sources.schemas import YELLOW_TRIPS


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_load_months_resume_and_reload(spark, sf_small, scratch_dir):
    raw = raw_yellow(spark, sf_small)
    root = f"{scratch_dir}/by_month"
    load_months(spark, raw, root, months=["2021-03-01", "2020-01-01"])
    first = loaded_rows(spark, root).count()
    loaded = load_months(spark, raw, root).count()
    again = load_months(spark, raw, root, months=["2020-01-01"], reload=True)
    expected = raw.where((F.col("tpep_pickup_datetime") >= F.lit("2020-01-01").cast("timestamp_ntz"))
                         & (F.col("tpep_pickup_datetime") < F.lit("2025-01-01").cast("timestamp_ntz")))
    assert 0 < first < loaded
    assert_same(spark_rows(again.drop("pickup_month")), spark_rows(expected))
    assert rejected_rows(spark, root).count() + again.count() == raw.count()


def test_load_months_again_from_changed_data(spark, sf_small, scratch_dir):
    raw, root = raw_yellow(spark, sf_small), f"{scratch_dir}/by_month"
    months = ["2021-03-01", "2021-04-01"]
    march = F.month("tpep_pickup_datetime") == 3
    load_months(spark, raw, root, months)
    doubled = raw.unionByName(raw).where(~march | F.isnull("tpep_pickup_datetime"))
    got = load_months(spark, doubled, root, months, reload=True)
    april = raw.where(F.trunc("tpep_pickup_datetime", "month") == "2021-04-01")
    assert_same(spark_rows(got.drop("pickup_month")), spark_rows(april.unionByName(april)))
    assert rejected_rows(spark, root).count() % 2 == 0


def test_export_writes_each_summary(spark, sf_small, scratch_dir):
    out = f"{scratch_dir}/summaries"
    tip_summaries.export_tip_summaries(spark, sf_small, out)
    try:
        tip_summaries.export_tip_summaries(spark, sf_small, out)
    except Exception as e:
        assert "already exists" in str(e).lower() or "PATH_ALREADY_EXISTS" in str(e)
    else:
        raise AssertionError("existing output was replaced without replace=True")
    tip_summaries.export_tip_summaries(spark, sf_small, out, replace=True)
    for name in ("passengers", "payment", "ride_time_payment", "ride_time_passengers"):
        pq = spark.read.parquet(f"{out}/{name}/parquet")
        csv = spark.read.option("header", "true").csv(f"{out}/{name}/csv")
        assert pq.count() == csv.count() > 0
    total = spark.read.parquet(f"{out}/payment/parquet").agg(F.sum("trip_count")).first()[0]
    assert total == prepared_yellow(spark, sf_small).count()


def test_quarantine_writes_both_tables(spark, sf_small, scratch_dir):
    out = f"{scratch_dir}/validated"
    q = tip_summaries.quarantine_invalid_trips(spark, sf_small, out)
    prepared = spark.read.parquet(f"{out}/prepared")
    counts = {r.reject_reason: r.rows for r in spark.read.parquet(f"{out}/reject_counts").collect()}
    assert q.count() + prepared.count() == raw_yellow(spark, sf_small).count()
    assert counts[None] == prepared.count()
    assert sum(v for k, v in counts.items() if k is not None) == q.count()


def test_dedupe_table_sums_to_input(spark, sf_small, scratch_dir):
    out = quality.dedupe_trips(spark, sf_small, f"{scratch_dir}/dedup")
    assert out.agg(F.sum("n_copies")).first()[0] == raw_yellow(spark, sf_small).count()


def test_reader_names_missing_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "thin")
    spark.createDataFrame([(1, 2.0)], "VendorID int, fare_amount double").write.parquet(path)
    try:
        read_with_schema(spark, path, YELLOW_TRIPS, ["fare_amount", "tip_amount"], "yellow_trips")
    except ValueError as e:
        assert "tip_amount" in str(e) and "fare_amount" not in str(e).split(":")[-1]
    else:
        raise AssertionError("missing column not reported")


def test_preparation_is_one_stage_with_pushed_filters(spark, sf_small):
    plan = plan_text(prepared_yellow(spark, sf_small))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(passenger_count)" in plan


def test_summary_reads_only_needed_columns(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_text(tip_summaries.tips_by_ride_time_payment(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "congestion_surcharge" not in read_schema and "tip_amount" in read_schema


def test_preview_prints_the_first_rows_in_order(spark, capsys):
    from tiplens.sources.sinks import preview_result

    preview_result(spark.range(100, numPartitions=3).withColumn("name", F.concat(F.lit("a long name of trip "), "id")).orderBy(F.desc("id")), ["id"], 4)
    lines = [line.split("|")[1:3] for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    assert [[c.strip() for c in line] for line in lines] == [["id", "name"], *[[str(i), f"a long name of trip {i}"] for i in range(4)]]


def test_emptied_month_is_replaced_and_rejects_follow_loads(spark, sf_small, scratch_dir):
    raw, root = raw_yellow(spark, sf_small), f"{scratch_dir}/by_month"
    months = ["2021-03-01", "2021-04-01"]
    load_months(spark, raw, root, months)
    loads = spark.read.parquet(f"{root}/_rejects").select("load").distinct().count()
    load_months(spark, raw, root, months)
    assert spark.read.parquet(f"{root}/_rejects").select("load").distinct().count() == loads
    # The folder itself holds trips only.
    assert spark.read.parquet(root).where("tpep_pickup_datetime IS NULL").isEmpty()
    without_march = raw.where(F.trunc("tpep_pickup_datetime", "month") != "2021-03-01")
    got = load_months(spark, without_march, root, months, reload=True)
    assert [str(r[0]) for r in got.select("pickup_month").distinct().collect()] == ["2021-04-01"]
    assert load_months(spark, raw.limit(0), f"{root}-empty", months).isEmpty()


def test_collect_result_refuses_large_results(spark):
    from tiplens.sources.sinks import collect_result

    assert len(collect_result(spark.range(10), max_rows=10)) == 10
    try:
        collect_result(spark.range(11), max_rows=10)
    except ValueError as e:
        assert "more than 10 rows" in str(e)
    else:
        raise AssertionError("large result collected")
