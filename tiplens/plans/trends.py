"""How card riders tip: when the level changed for good, and which percentages they settle on.

Spark sums the trips up per day or per percentage.  What is fitted to these
sums is as long as the calendar or the scale of percentages, whatever the
number of trips.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens import presets
from tiplens.plans.common import clean_yellow


def _cut_into_periods(trips: np.ndarray, means: np.ndarray, penalty: float, min_days: int) -> list[int]:
    """First days of the cheapest division of some days into periods.

    A period costs its trips' squared distance from its mean, as far as it
    comes from differences between days, and ``penalty``.  The best division up
    to a day builds on those up to each earlier day.  Differences beyond the
    precision of the sums count as ties, which the fewer periods win.
    """
    days, means = len(trips), means - np.average(means, weights=trips)
    weight, total, square = (np.concatenate([[0.0], np.cumsum(trips * means**power)]) for power in range(3))
    tie = 1e-9 * (1 + square[-1])
    cost, periods, start = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[0] = 0
    for end in range(min(min_days, days), days + 1):
        first = np.arange(max(end - min_days, 0) + 1)
        spread = square[end] - square[first] - (total[end] - total[first])**2 / (weight[end] - weight[first])
        costs = cost[first] + np.maximum(spread, 0) + penalty
        near = np.flatnonzero(costs <= costs.min() + tie)
        start[end] = near[np.argmin(periods[near])]
        cost[end], periods[end] = costs[start[end]], periods[start[end]] + 1
    cuts = [days]
    while cuts[-1]:
        cuts.append(int(start[cuts[-1]]))
    return cuts[:0:-1]


def tip_level_shifts(spark: SparkSession, data_dir: str, min_days: int = 28) -> DataFrame:
    """The periods of steady card tips, each of ``min_days`` days with trips or more, and the step to each from the one before.

    A new period must explain more than chance would: it costs three times the
    variance of tips times the logarithm of the number of days.
    """
    days = (clean_yellow(spark, data_dir).where(F.col("payment_type") == presets.CARD_CODE)
            .groupBy(F.to_date("tpep_pickup_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("tip_amount").alias("tip"), F.var_pop("tip_amount").alias("variance"))
            .orderBy("day").toPandas())
    schema = "from_date date, to_date date, trip_count bigint, avg_tip double, change double"
    if days.empty:
        return spark.createDataFrame([], schema)
    trips, tips = days["trips"].to_numpy(float), days["tip"].to_numpy()
    squares = (trips * (days["variance"] + (tips - np.average(tips, weights=trips))**2)).sum()
    penalty = 3 * squares / max(trips.sum() - 1, 1) * np.log(len(days))
    cuts = _cut_into_periods(trips, tips, penalty, min_days)
    rows, before = [], None
    for first, end in zip(cuts, [*cuts[1:], len(days)]):
        level = float(np.average(tips[first:end], weights=trips[first:end]))
        rows.append((days["day"][first], days["day"][end - 1], int(trips[first:end].sum()), level, None if before is None else level - before))
        before = level
    return spark.createDataFrame(rows, schema)
