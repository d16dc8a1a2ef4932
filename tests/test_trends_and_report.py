"""Steady periods against every possible division, and the tip report over loads, stops and repeated loads."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_for
from tests.test_shifts import table_folder, trip
from tiplens.operators.sampling import file_pieces
from tiplens.plans import tip_report, trends
from tiplens.plans.common import raw_yellow
from tiplens.sources.arrivals import add_new_rows, months_with_rows, rows_so_far
from tiplens.sources.readers import read_table
from tiplens.sources.schemas import YELLOW_TRIPS


def tipped(day: int, tip: float) -> tuple:
    row = list(trip(dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=day), 1, 2))
    row[13] = tip
    return tuple(row)


def cheapest_division(tips: dict[int, list[float]], min_days: int) -> list[int]:
    """First days of the best periods, found by trying every division."""
    days = sorted(tips)
    every = np.concatenate([tips[d] for d in days])
    penalty = 3 * (every.var(ddof=1) if len(every) > 1 else 0) * np.log(len(days))

    def cost(cuts: tuple[int, ...]) -> float:
        parts = [np.concatenate([tips[d] for d in days[a:b]]) for a, b in zip((0, *cuts), (*cuts, len(days)))]
        return sum(((p - p.mean())**2).sum() + penalty for p in parts)

    divisions = [c for n in range(len(days) // min_days) for c in combinations(range(1, len(days)), n)
                 if all(b - a >= min_days for a, b in zip((0, *c), (*c, len(days))))] or [()]
    best = min(divisions, key=lambda c: (round(cost(c), 6), len(c)))
    return [days[0], *[days[c] for c in best]]


@pytest.mark.parametrize("seed", range(4))
def test_tip_levels_match_every_division_tried(spark, scratch_dir, seed):
    draw = np.random.default_rng(seed)
    levels = draw.choice([1.0, 4.0, 9.0], 4).repeat(4)
    tips = {int(d * 2): draw.normal(level, 0.4 + seed / 4, draw.integers(1, 5)).clip(0).round(2).tolist() for d, level in enumerate(levels)}
    rows = [tipped(day, tip) for day, found in tips.items() for tip in found]
    got = trends.tip_level_shifts(spark, table_folder(spark, scratch_dir, rows), min_days=2).collect()
    assert [(r.from_date - dt.date(2024, 1, 1)).days for r in got] == cheapest_division(tips, 2)
    assert sum(r.trip_count for r in got) == len(rows) and got[0].change is None
    for before, row in zip(got, got[1:]):
        assert row.change == pytest.approx(row.avg_tip - before.avg_tip) and before.to_date < row.from_date


def test_equal_tips_make_one_period(spark, scratch_dir):
    assert trends.tip_level_shifts(spark, table_folder(spark, f"{scratch_dir}/a", []), 2).collect() == []
    rows = [tipped(day, 0.1) for day in range(9) for _ in range(3)]
    got = trends.tip_level_shifts(spark, table_folder(spark, f"{scratch_dir}/b", rows), 2).collect()
    assert len(got) == 1 and got[0].trip_count == 27


def test_report_after_a_stop_and_loads_sent_again(spark, sf_small, scratch_dir):
    pieces, zones = file_pieces(raw_yellow(spark, sf_small), 3), read_table(spark, sf_small, "taxi_zones")
    tip_report.add_load(spark, pieces[0], zones, scratch_dir, 0)
    # The second load stops after its trips are written, before the report is.
    tip_report.add_new_rows(pieces[1].withColumn("outcome", F.coalesce(tip_report.reject_reason(), F.lit("clean"))), f"{scratch_dir}/trips", 1, tip_report.PICKUP, ["outcome"])
    report = tip_report.refresh_tip_report(spark, sf_small, 3, scratch_dir)
    want = duck_rows(duck_for(sf_small), tip_report.TIP_REPORT_SQL)
    assert_same(spark_rows(report), want)
    for load, again in ((0, pieces[0]), (7, pieces[0].unionByName(pieces[2]))):
        tip_report.add_load(spark, again, zones, scratch_dir, load)
    assert_same(spark_rows(tip_report.tip_report(spark, scratch_dir)), want)
    checked = tip_report.checked_trips(spark, scratch_dir)
    assert checked.count() == raw_yellow(spark, sf_small).distinct().count()
    assert {r.outcome for r in checked.select("outcome").distinct().collect()} <= {"clean", "no_passengers", "negative_or_missing", "over_cap"}


def test_only_months_with_new_trips_are_renewed(spark, sf_small, scratch_dir):
    raw, zones = raw_yellow(spark, sf_small), read_table(spark, sf_small, "taxi_zones")
    month = F.trunc("tpep_pickup_datetime", "month")
    tip_report.add_load(spark, raw.where(month == "2023-05-01"), zones, scratch_dir, 0)

    def files() -> set[str]:
        return {f for f in spark.read.parquet(f"{scratch_dir}/report").inputFiles() if "pickup_month=202305" in f}

    before = files()
    tip_report.add_load(spark, raw.where(month == "2023-06-01"), zones, scratch_dir, 1)
    assert files() == before
    tip_report.add_load(spark, raw.where(month == "2023-05-01").withColumn("tip_amount", F.lit(1.25)), zones, scratch_dir, 2)
    assert not files() & before


def test_months_of_a_load_are_told_without_opening_files(spark, scratch_dir):
    trips = [tipped(day, 1.0) for day in (0, 0, 40)] + [(1, dt.datetime(1901, 3, 9), *tipped(0, 1.0)[2:])]
    rejected = (*tipped(80, 1.0)[:3], *[None] * 16)
    rows = spark.createDataFrame([*trips, rejected], YELLOW_TRIPS).withColumn("outcome", F.coalesce(tip_report.reject_reason(), F.lit("clean")))
    without_time = rows.limit(1).withColumn(tip_report.PICKUP, F.lit(None).cast("timestamp_ntz"))
    add_new_rows(rows.unionByName(without_time), scratch_dir, 4, tip_report.PICKUP, ["outcome"])
    for file in Path(scratch_dir).rglob("*.parquet"):
        file.write_bytes(b"damaged on purpose for this test")

    def months(part: str) -> list[int]:
        return months_with_rows(rows_so_far(spark, f"{scratch_dir}/{part}", tip_report.CHECKED_TRIPS))

    assert months("batch_id=4/outcome=clean") == [0, 190103, 202401, 202402]
    assert months("batch_id=4/outcome=no_passengers") == [202403]
    assert months("batch_id=5/outcome=clean") == []


def test_file_pieces_follow_the_order_of_rows(spark, scratch_dir):
    for part, (first, last) in enumerate(((0, 10), (10, 11), (11, 40))):
        spark.range(first, last, numPartitions=1).write.parquet(f"{scratch_dir}/part{part}")
    table = spark.read.option("recursiveFileLookup", "true").parquet(scratch_dir)
    pieces = [sorted(r.id for r in p.collect()) for p in file_pieces(table, 4)]
    assert pieces == [list(range(i, i + 10)) for i in range(0, 40, 10)]
    few = [r.id for p in file_pieces(table.where("id < 3"), 7) for r in p.collect()]
    assert sorted(few) == [0, 1, 2]


def test_file_pieces_open_no_file_outside(spark, scratch_dir):
    for part in range(3):
        spark.range(part * 10, part * 10 + 10, numPartitions=1).write.parquet(f"{scratch_dir}/part{part}")
    pieces = file_pieces(spark.read.option("recursiveFileLookup", "true").parquet(scratch_dir), 3)
    for file in Path(f"{scratch_dir}/part1").glob("*.parquet"):
        file.write_bytes(b"damaged on purpose for this test")
    assert [sorted(r.id for r in pieces[i].collect()) for i in (0, 2)] == [list(range(10)), list(range(20, 30))]
