"""Approximate, sampled and learned answers checked against exact ones
computed here: rank errors, relative errors, sample sizes and held-out
accuracy."""

from __future__ import annotations

import bisect
import math

import numpy as np

from tests.conftest import duck_for
from tiplens.operators.models import spread_rows
from tiplens.plans import estimates, fleets, tip_models, tip_summaries
from tiplens.plans.sql_text import CLEAN_YELLOW, YELLOW, payment_label


def test_approx_tip_quantiles_rank_error(spark, sf_mid):
    con = duck_for(sf_mid)
    tips = sorted(v for (v,) in con.execute(f"SELECT tip_amount FROM {CLEAN_YELLOW}").fetchall())
    n = len(tips)
    rows = estimates.approx_tip_quantiles(spark, sf_mid).collect()
    assert sorted(r.q for r in rows) == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        below = bisect.bisect_left(tips, r.tip_amount)
        at_or_below = bisect.bisect_right(tips, r.tip_amount)
        assert r.tip_amount in tips
        assert below <= r.q * n + 0.001 * n and at_or_below >= r.q * n - 0.001 * n


def test_approx_median_fare_rank_error(spark, sf_mid):
    con = duck_for(sf_mid)
    fares: dict[str, list[float]] = {}
    for label, fare in con.execute(f"SELECT {payment_label()}, fare_amount FROM {CLEAN_YELLOW}").fetchall():
        fares.setdefault(label, []).append(fare)
    rows = estimates.approx_median_fare_by_payment(spark, sf_mid).collect()
    assert {r.payment_type for r in rows} == set(fares)
    for r in rows:
        vals = sorted(fares[r.payment_type])
        n = len(vals)
        assert r.n_trips == n
        assert bisect.bisect_left(vals, r.median_fare) < 0.5 * n + 0.01 * n
        assert bisect.bisect_right(vals, r.median_fare) >= 0.5 * n - 0.01 * n


def test_approx_distinct_zone_pairs_within_five_percent(spark, sf_mid):
    con = duck_for(sf_mid)
    exact = dict(con.execute(f"""SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE),
        count(DISTINCT (pulocationid, dolocationid)) FROM {YELLOW} GROUP BY 1""").fetchall())
    rows = estimates.approx_distinct_zone_pairs(spark, sf_mid).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.zone_pairs - exact[r.month]) <= 0.05 * exact[r.month]


def test_heavy_hitter_zones_bounds(spark, sf_mid):
    con = duck_for(sf_mid)
    counts = dict(con.execute("""SELECT z, count(*) FROM (SELECT PULocationID AS z FROM yellow_trips
        UNION ALL SELECT PULocationID FROM green_trips UNION ALL SELECT PULocationID FROM hvfhv_trips)
        GROUP BY z""").fetchall())
    n = sum(counts.values())
    rows = {r.pulocationid: r.pickups for r in fleets.heavy_hitter_pickup_zones(spark, sf_mid).collect()}
    for zone, c in counts.items():
        if c >= 0.01 * n:
            assert zone in rows
        if c < 0.009 * n:
            assert zone not in rows
    for zone, p in rows.items():
        assert abs(p - counts[zone]) <= 0.001 * n


def test_scatter_points_sample_size_and_rows(spark, sf_mid):
    con = duck_for(sf_mid)
    clean = con.execute(f"SELECT trip_distance, fare_amount, least(tip_amount, 15.0) FROM {CLEAN_YELLOW}").fetchall()
    n = len(clean)
    rows = tip_summaries.distance_fare_tip_points(spark, sf_mid).collect()
    assert abs(len(rows) - 0.1 * n) <= max(4 * math.sqrt(0.09 * n), 5)
    pool: dict[tuple, int] = {}
    for t in clean:
        pool[t] = pool.get(t, 0) + 1
    for r in rows:
        key = (r.trip_distance, r.fare_amount, r.tip_amount)
        assert pool.get(key, 0) > 0
        pool[key] -= 1


def test_card_cohort_size(spark, sf_mid):
    con = duck_for(sf_mid)
    cash, card = con.execute(f"""SELECT count(*) FILTER (WHERE payment_type = 2),
        count(*) FILTER (WHERE payment_type = 1) FROM {CLEAN_YELLOW}""").fetchone()
    rows = tip_summaries.card_vs_cash_matched(spark, sf_mid).collect()
    assert len(rows) == 1 and rows[0].payment_type == "Credit card" and rows[0].trip_count == min(cash, card)


def test_sampled_summary_estimates_the_full_summary(spark, sf_mid):
    rows = estimates.sampled_tip_summary(spark, sf_mid).collect()
    assert rows and all(r.avg_tip_low <= r.avg_tip <= r.avg_tip_high for r in rows if r.se_avg_tip is not None)
    full = {(r.category_ride_time, r.payment_type): r
            for r in tip_summaries.tips_by_ride_time_payment(spark, sf_mid).collect()}
    n = sum(r.trip_count for r in full.values())
    est = sum(r.est_trip_count for r in rows)
    assert abs(est - n) <= 4 * math.sqrt(n * 0.95 / 0.05)
    for r in rows:
        truth = full[(r.category_ride_time, r.payment_type)]
        assert abs(r.est_trip_count - truth.trip_count) <= 5 * max(r.se_trip_count, 1 / 0.05)
        if r.sample_trips >= 100:
            assert abs(r.avg_tip - truth.avg_tip) <= 5 * truth.std_dev_tip_amt / math.sqrt(r.sample_trips) + 1e-9


def test_tip_amount_model_quality(spark, sf_mid):
    con = duck_for(sf_mid)
    eligible = con.execute(f"SELECT count(*) FROM {CLEAN_YELLOW} WHERE payment_type = 1 AND fare_amount > 0"
                           ).fetchone()[0]
    r = tip_models.tip_amount_model(spark, sf_mid).first()
    assert r.n_train + r.n_test == eligible
    assert abs(r.n_test / eligible - 0.2) <= 0.01
    assert r.rmse <= 0.8 * r.baseline_rmse
    assert abs(r.r2 - (1 - r.rmse ** 2 / r.baseline_rmse ** 2)) < 1e-12


def test_tipped_trip_classifier_quality(spark, sf_mid):
    con = duck_for(sf_mid)
    clean = con.execute(f"SELECT count(*) FROM {CLEAN_YELLOW}").fetchone()[0]
    r = tip_models.tipped_trip_classifier(spark, sf_mid).first()
    assert r.n_train + r.n_test == clean and abs(r.n_test / clean - 0.2) <= 0.01
    assert 0 < r.positive_rate < 1 and r.auc >= 0.80


def test_factor_importance_ranks(spark, sf_small):
    rows = tip_models.tip_factor_importance(spark, sf_small, num_trees=5, max_depth=4).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert rows[0].factor in ("fare_amount", "payment_type", "trip_distance")


def test_dispute_model_bands(spark, sf_small):
    rows = tip_models.dispute_risk_model(spark, sf_small).collect()
    assert rows and all(0 <= r.predicted_rate <= 1 for r in rows)
    assert len({r.auc for r in rows}) == 1


def test_large_partitions_are_split_before_a_fit(spark):
    rows = spark.range(0, 1000, numPartitions=1)
    assert max(map(len, spread_rows(rows, 110).rdd.glom().collect())) <= 110
    assert spread_rows(rows, 110).distinct().count() == 1000
    assert spread_rows(rows, 1000).rdd.getNumPartitions() == 1
