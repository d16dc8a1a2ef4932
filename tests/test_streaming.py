"""Streams over a landing folder of small made-up trip files: restarts,
late rows and re-sent copies, compared with the batch answer over all files."""

from __future__ import annotations

import datetime as dt
import os

from tests.compare import assert_same, spark_rows
from tiplens.operators import summaries
from tiplens.operators.cleaning import clean_trips, quarantine
from tiplens.operators.enrich import enrich_trips
from tiplens.sources.schemas import YELLOW_TRIPS
from tiplens.streaming import jobs

# Column names as the publisher spells them.
SOURCE_NAMES = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
                "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
                "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
                "congestion_surcharge", "Airport_fee"]


def trip(pickup: dt.datetime, zone: int, payment: int | None, tip: float, fare: float, passengers=1):
    """A made-up trip row in the source layout."""
    drop = pickup + dt.timedelta(minutes=12)
    return (2, pickup, drop, passengers, 2.5, 1, "N", zone, 100, payment, fare, 1.0, 0.5, tip, 0.0, 1.0,
            fare + tip + 2.5, 2.5, None)


def batches():
    t0 = dt.datetime(2024, 5, 6, 8, 15)
    first = [trip(t0, 132, 1, 3.0, 15.0), trip(t0 + dt.timedelta(hours=1), 132, 2, 0.0, 9.0),
             trip(t0 + dt.timedelta(hours=9), 48, 1, 5.5, 22.0, passengers=0)]
    second = [trip(t0 + dt.timedelta(days=1), 48, 1, 2.0, 11.0), trip(t0 + dt.timedelta(days=1), 48, 1, 2.0, 11.0),
              trip(t0 + dt.timedelta(days=1, hours=2), 230, 4, -1.0, -7.0)]
    # Late: a pickup from the first day, plus re-sent copies of earlier rows.
    third = [trip(t0 + dt.timedelta(minutes=20), 132, None, 1.0, 8.0), first[0], second[0]]
    return [first, second, third]


def write_file(spark, rows, folder: str, name: str) -> None:
    df = spark.createDataFrame(rows, YELLOW_TRIPS).toDF(*SOURCE_NAMES)
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def landing(spark, root: str, upto: int) -> str:
    folder = os.path.join(root, "landing")
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches()[:upto]):
        if not os.path.exists(os.path.join(folder, f"part{i}")):
            write_file(spark, rows, folder, f"part{i}")
    return folder


def all_rows(spark, root):
    """Every row written to the landing folder, read in one batch."""
    return spark.read.schema(YELLOW_TRIPS).option("recursiveFileLookup", "true").parquet(
        os.path.join(root, "landing"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_prepare_and_validate_resume(spark, scratch_dir):
    src = landing(spark, scratch_dir, 2)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    run(jobs.run_prepare(spark, src, out, ckpt, max_files_per_trigger=1))
    landing(spark, scratch_dir, 3)
    run(jobs.run_prepare(spark, src, out, ckpt, max_files_per_trigger=1))
    run(jobs.run_prepare(spark, src, out, ckpt, max_files_per_trigger=1))
    raw = all_rows(spark, scratch_dir)
    expected = enrich_trips(clean_trips(raw))
    assert_same(spark_rows(jobs.prepared_table(spark, out)), spark_rows(expected))
    assert_same(spark_rows(jobs.quarantine_table(spark, out)), spark_rows(quarantine(raw)))
    total = jobs.prepared_table(spark, out).count() + jobs.quarantine_table(spark, out).count()
    assert total == raw.count() == 9


def test_running_tip_summary_counts_late_rows(spark, scratch_dir):
    src = landing(spark, scratch_dir, 3)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    run(jobs.run_tip_summary(spark, src, out, ckpt, max_files_per_trigger=1))
    raw = all_rows(spark, scratch_dir)
    expected = summaries.tips_by_ride_time_payment(enrich_trips(clean_trips(raw)))
    assert_same(spark_rows(jobs.tip_summary_table(spark, out)), spark_rows(expected))


def test_hourly_pickups_update_old_hours(spark, scratch_dir):
    src = landing(spark, scratch_dir, 2)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    run(jobs.run_hourly_pickups(spark, src, out, ckpt, max_files_per_trigger=1))
    landing(spark, scratch_dir, 3)
    run(jobs.run_hourly_pickups(spark, src, out, ckpt, max_files_per_trigger=1))
    got = {(r.hour_start, r.pulocationid): r.pickups for r in jobs.pickup_counts_table(spark, out).collect()}
    assert got[(dt.datetime(2024, 5, 6, 8, 0), 132)] == 3
    assert got[(dt.datetime(2024, 5, 7, 8, 0), 48)] == 3
    assert sum(got.values()) == 9


def test_dedupe_across_restarts(spark, scratch_dir):
    src = landing(spark, scratch_dir, 2)
    out, ckpt = f"{scratch_dir}/deduped", f"{scratch_dir}/ckpt"
    run(jobs.run_dedupe(spark, src, out, ckpt, max_files_per_trigger=1))
    landing(spark, scratch_dir, 3)
    run(jobs.run_dedupe(spark, src, out, ckpt, max_files_per_trigger=1))
    got = spark.read.parquet(out)
    raw = all_rows(spark, scratch_dir)
    assert_same(spark_rows(got.select(*raw.columns)), spark_rows(raw.distinct()))
    assert got.count() == 6


def test_watermark_drops_late_rows_and_bounds_state(spark, scratch_dir):
    day, folder = dt.datetime(2024, 5, 6, 8, 15), f"{scratch_dir}/landing"
    arriving = [[trip(day, 132, 1, 3.0, 15.0)], [trip(day + dt.timedelta(days=4), 48, 1, 3.0, 15.0)], [trip(day + dt.timedelta(days=5), 48, 1, 3.0, 15.0)],
                # One trip is five days late, one only half a day.
                [trip(day + dt.timedelta(minutes=5), 132, 2, 0.0, 9.0), trip(day + dt.timedelta(days=4, hours=12), 48, 2, 0.0, 9.0)]]
    for i, rows in enumerate(arriving):
        write_file(spark, rows, folder, f"part{i}")
    out = f"{scratch_dir}/out"
    query = jobs.run_windowed_pickups(spark, folder, out, f"{scratch_dir}/ckpt", max_files_per_trigger=1)
    run(query)
    got = {(r.hour_start, r.pulocationid): r.pickups for r in jobs.pickup_counts_table(spark, out).collect()}
    hour = dt.datetime(2024, 5, 6, 8)
    assert got == {(hour, 132): 1, (hour + dt.timedelta(days=4), 48): 1, (hour + dt.timedelta(days=4, hours=12), 48): 1, (hour + dt.timedelta(days=5), 48): 1}
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] <= 3


def test_dedupe_keeps_no_state_and_replays_safely(spark, scratch_dir):
    src, out = landing(spark, scratch_dir, 3), f"{scratch_dir}/deduped"
    query = jobs.run_dedupe(spark, src, out, f"{scratch_dir}/ckpt", max_files_per_trigger=1)
    run(query)
    assert all(not p["stateOperators"] for p in query.recentProgress)
    # A stream that lost its progress sends the same batches again.
    run(jobs.run_dedupe(spark, src, out, f"{scratch_dir}/new-ckpt", max_files_per_trigger=1))
    raw = all_rows(spark, scratch_dir)
    assert_same(spark_rows(spark.read.parquet(out).select(*raw.columns)), spark_rows(raw.distinct()))


def test_watermarked_hours_follow_the_wall_clock(spark, scratch_dir):
    src = landing(spark, scratch_dir, 1)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        run(jobs.run_windowed_pickups(spark, src, out, ckpt))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    got = {(r.hour_start, r.pulocationid): r.pickups for r in jobs.pickup_counts_table(spark, out).collect()}
    assert got == {(dt.datetime(2024, 5, 6, 8, 0), 132): 1, (dt.datetime(2024, 5, 6, 9, 0), 132): 1,
                   (dt.datetime(2024, 5, 6, 17, 0), 48): 1}


def test_compaction_keeps_the_current_counts(spark, scratch_dir):
    src = landing(spark, scratch_dir, 2)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    run(jobs.run_hourly_pickups(spark, src, out, ckpt, max_files_per_trigger=1))
    before = {(r.hour_start, r.pulocationid): r.pickups for r in jobs.pickup_counts_table(spark, out).collect()}
    upto = jobs.compact_pickup_counts(spark, out)
    assert upto is not None
    assert {(r.hour_start, r.pulocationid): r.pickups for r in jobs.pickup_counts_table(spark, out).collect()} == before
    landing(spark, scratch_dir, 3)
    run(jobs.run_hourly_pickups(spark, src, out, ckpt, max_files_per_trigger=1))
    got = {(r.hour_start, r.pulocationid): r.pickups for r in jobs.pickup_counts_table(spark, out).collect()}
    assert got[(dt.datetime(2024, 5, 6, 8, 0), 132)] == 3 and sum(got.values()) == 9
    assert jobs.compact_pickup_counts(spark, out) > upto


def test_merging_batches_keeps_the_rows(spark, scratch_dir):
    src = landing(spark, scratch_dir, 2)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    run(jobs.run_prepare(spark, src, out, ckpt, max_files_per_trigger=1))
    before = spark_rows(jobs.prepared_table(spark, out))
    merged = jobs.compact_routed_trips(spark, out)
    assert merged == {"clean": 1, "quarantine": 1}
    assert_same(spark_rows(jobs.prepared_table(spark, out)), before)
    # A merge left unfinished (folder written, never indexed) is not read.
    spark.read.parquet(f"{out}/clean").write.parquet(f"{out}/clean/_merged/upto=9-unfinished")
    assert_same(spark_rows(jobs.prepared_table(spark, out)), before)
    landing(spark, scratch_dir, 3)
    run(jobs.run_prepare(spark, src, out, ckpt, max_files_per_trigger=1))
    raw = all_rows(spark, scratch_dir)
    assert_same(spark_rows(jobs.prepared_table(spark, out)), spark_rows(enrich_trips(clean_trips(raw))))
    assert_same(spark_rows(jobs.quarantine_table(spark, out)), spark_rows(quarantine(raw)))
    # The third batch has no failing rows, so it wrote no quarantine partition.
    assert jobs.compact_routed_trips(spark, out) == {"clean": 2, "quarantine": 1}
    assert jobs.compact_routed_trips(spark, out) == {"clean": 2, "quarantine": 1}
    assert_same(spark_rows(jobs.prepared_table(spark, out)), spark_rows(enrich_trips(clean_trips(raw))))
    assert jobs.prepared_table(spark, out).count() + jobs.quarantine_table(spark, out).count() == raw.count()


def test_merging_follows_the_stream_progress(spark, scratch_dir):
    src = landing(spark, scratch_dir, 3)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    query = jobs.run_prepare(spark, src, out, ckpt, max_files_per_trigger=2)
    run(query)
    done = jobs.finished_batch(query)
    assert done >= 1
    merged = jobs.compact_routed_trips(spark, out, query=query)
    assert merged["clean"] == done
    raw = all_rows(spark, scratch_dir)
    assert_same(spark_rows(jobs.prepared_table(spark, out)), spark_rows(enrich_trips(clean_trips(raw))))


def test_trips_outside_the_span_are_kept_as_rejects(spark, scratch_dir):
    src, out = landing(spark, scratch_dir, 3), f"{scratch_dir}/out"
    span = ("2024-05-06", "2024-05-07")
    run(jobs.run_windowed_pickups(spark, src, out, f"{scratch_dir}/ckpt", span=span))
    run(jobs.run_out_of_span(spark, src, out, f"{scratch_dir}/ckpt-rejects", span=span))
    counted = sum(r.pickups for r in jobs.pickup_counts_table(spark, out).collect())
    rejected = jobs.out_of_span_table(spark, out).count()
    assert counted > 0 and rejected > 0 and counted + rejected == all_rows(spark, scratch_dir).count()
