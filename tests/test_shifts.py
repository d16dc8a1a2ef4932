"""Demand ahead, waits for the next ride and shift routes on rows made up here and on the small tables."""

from __future__ import annotations

import datetime as dt
import math
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck_rows, spark_rows
from tiplens.plans import shifts
from tiplens.plans.common import raw_yellow
from tiplens.sources.schemas import TAXI_ZONES, YELLOW_TRIPS

START = dt.datetime(2024, 12, 4)


def trip(pickup: dt.datetime, from_zone: int, to_zone: int, minutes: float = 30, fare: float = 20.0) -> tuple:
    """A made-up clean trip."""
    return (1, pickup, pickup + dt.timedelta(minutes=minutes), 1, 2.0, 1, "N", from_zone, to_zone, 1, fare, 0.0, 0.5, 0.0, 0.0, 1.0, fare + 1.5, 2.5, 0.0)


def table_folder(spark, folder: str, trips) -> str:
    rows = trips if hasattr(trips, "write") else spark.createDataFrame(trips, YELLOW_TRIPS)
    rows.write.parquet(f"{folder}/yellow_trips.parquet")
    return folder


def forecast(spark, folder: str) -> dict:
    return {(r.hour_start, r.locationid): (r.predicted_pickups, r.pickups) for r in shifts.zone_demand_forecast(spark, folder).collect()}


def test_forecast_keeps_its_quality_laws(spark, sf_mid):
    rows = forecast(spark, sf_mid)
    assert len(rows) == 265 * 672 and all(0 < p < math.inf for p, _ in rows.values())
    total = sum(n for _, n in rows.values())
    mean = total / len(rows)
    score = sum(p - n * math.log(p) for p, n in rows.values())
    assert total >= 200 and score <= total - total * math.log(mean) - 1.2 * total
    for hour in range(24):
        told, seen = (sum(v[i] for (at, _), v in rows.items() if at.hour == hour) for i in (0, 1))
        assert abs(told - seen) <= 0.2 * seen + 5 * math.sqrt(seen) + 5


def test_later_pickups_never_change_a_prediction(spark, sf_small, scratch_dir):
    raw = raw_yellow(spark, sf_small)
    later = F.col("tpep_pickup_datetime") >= F.lit("2024-12-04").cast("timestamp_ntz")
    changed = raw.where(~later).unionByName(spark.createDataFrame([trip(START + dt.timedelta(hours=5, minutes=59), 7, 7)] * 40, YELLOW_TRIPS))
    folder = table_folder(spark, scratch_dir, changed)
    shutil.copy(f"{sf_small}/taxi_zones.parquet", f"{folder}/taxi_zones.parquet")
    before, after = forecast(spark, sf_small), forecast(spark, folder)
    assert {k: v[0] for k, v in before.items()} == pytest.approx({k: v[0] for k, v in after.items()})
    assert {k: v[1] for k, v in after.items() if v[1]} == {(START + dt.timedelta(hours=5), 7): 40}


def test_forecast_without_trips(spark, scratch_dir):
    folder = table_folder(spark, scratch_dir, [])
    spark.createDataFrame([(1, "Queens", "a", "b"), (2, "Bronx", "c", "d")], TAXI_ZONES).write.parquet(f"{folder}/taxi_zones.parquet")
    rows = forecast(spark, folder)
    assert len(rows) == 2 * 672 and all(0 < p < 1 and n == 0 for p, n in rows.values())


def test_idle_times_reach_into_later_hours(spark, scratch_dir):
    day = dt.datetime(2024, 5, 6)
    at = [day + dt.timedelta(hours=h, minutes=m) for h, m in ((8, 0), (8, 30), (8, 45), (23, 50), (30, 0))]
    trips = [trip(at[0], 1, 2), trip(at[1], 2, 1, 10), trip(at[1], 2, 1, 10), trip(at[3], 1, 3, 20), trip(at[4], 1, 1, 60 * 24), trip(at[4], 3, 1, 0)]
    rows = {(r.locationid, r.hour): tuple(r)[2:] for r in shifts.cab_idle_times(spark, table_folder(spark, scratch_dir, trips)).collect()}
    # The copy counts once, trips of no time or a whole day not at all; a pickup at the very instant is no wait.
    assert rows == {(2, 8): (1, 0, 0.0), (1, 8): (1, 0, 910.0), (3, 0): (1, 1, None)}


def test_routes_prefer_a_rich_zone_within_reach(spark, scratch_dir):
    evening = dt.datetime(2024, 5, 6, 18)
    trips = [trip(evening + dt.timedelta(hours=h, minutes=m), 2, 2, 30, 50.0) for h in range(8) for m in range(10)]
    trips += [trip(evening + dt.timedelta(hours=h, minutes=m), 1, 1, 30, 10.0) for h in range(8) for m in range(10)]
    trips += [trip(evening - dt.timedelta(hours=6), 1, 2, 15), trip(evening - dt.timedelta(hours=6), 2, 3, 15), trip(evening, 4, 1, 90)]
    folder = table_folder(spark, scratch_dir, trips)
    rows = {(r.step, r.locationid): (r.work_zone, r.expected_earnings) for r in shifts.best_shift_routes(spark, folder).collect()}
    assert rows[7, 2] == (2, 100.0) and rows[7, 1] == (2, 75.0) and rows[0, 1] == (2, 775.0)
    # No trips lead out of zone 3, and the only ones from zone 4 take over an hour.
    assert rows[0, 3] == rows[0, 4] == (None, 0.0) and len(rows) == 8 * 4
    assert_same(spark_rows(shifts.best_shift_routes(spark, folder)), duck_rows(duck_for_trips(folder), shifts.BEST_SHIFT_ROUTES_SQL))


def duck_for_trips(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW yellow_trips AS SELECT * FROM read_parquet('{folder}/yellow_trips.parquet/*.parquet')")
    return con


def test_cabs_gather_where_trips_end(spark, scratch_dir, sf_small):
    day = dt.datetime(2024, 5, 6)
    trips = [trip(day, 1, 2), trip(day, 1, 3), trip(day, 2, 2), trip(day, 2, 1)]
    folder = table_folder(spark, scratch_dir, trips)

    def shares(moves: int) -> dict:
        return {r.locationid: (r.pickup_share, r.cab_share, r.surplus) for r in shifts.where_cabs_end_up(spark, folder, moves).collect()}

    assert shares(0) == {1: (0.5, 0.5, 0.0), 2: (0.5, 0.5, 0.0), 3: (0.0, 0.0, 0.0)}
    assert shares(1) == {1: (0.5, 0.25, -0.25), 2: (0.5, 0.5, 0.0), 3: (0.0, 0.25, 0.25)}
    assert shares(2) == {1: (0.5, 0.375, -0.125), 2: (0.5, 0.5, 0.0), 3: (0.0, 0.125, 0.125)}
    rows = shifts.where_cabs_end_up(spark, sf_small).agg(F.sum("pickup_share"), F.sum("cab_share")).first()
    assert tuple(rows) == pytest.approx((1, 1))
