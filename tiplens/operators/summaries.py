"""Grouped tip summaries.

Each summary is one ``groupBy().agg()``: Spark computes partial aggregates
map-side and shuffles only one small row per group and partition, so a group
holding a large share of the trips (one busy pickup zone, one payment type)
does not concentrate raw rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiplens.functions.ratios import safe_ratio


def tip_measures(tip: str = "tip_amount", distance: str = "trip_distance") -> list[Column]:
    """avg_tip, trip_count, std_dev_tip_amt (sample; NULL for one row), avg_trip_dist."""
    return [
        F.avg(tip).alias("avg_tip"),
        F.count(F.lit(1)).alias("trip_count"),
        F.stddev_samp(tip).alias("std_dev_tip_amt"),
        F.avg(distance).alias("avg_trip_dist"),
    ]


def mean_fare(fare: str = "fare_amount") -> Column:
    """avg_fare_price: mean fare of the group."""
    return F.avg(fare).alias("avg_fare_price")


def tip_share_of_fare(tip: str = "tip_amount", fare: str = "fare_amount") -> Column:
    """avg_tip_pct: mean tip / mean fare x 100, 2 places (ratio of means);
    NULL when the mean fare is 0."""
    return F.round(safe_ratio(F.avg(tip), F.avg(fare)) * F.lit(100.0), 2).alias("avg_tip_pct")


def tip_summary(df: DataFrame, *keys: str | Column, with_fare: bool = False,
                with_tip_share: bool = False) -> DataFrame:
    """The four tip measures per group, optionally with mean fare and tip share."""
    measures = tip_measures()
    if with_fare:
        measures.append(mean_fare())
    if with_tip_share:
        measures.append(tip_share_of_fare())
    return df.groupBy(*keys).agg(*measures)


def tips_by_passengers(prepared: DataFrame) -> DataFrame:
    return tip_summary(prepared, "passenger_count")


def tips_by_payment(prepared: DataFrame) -> DataFrame:
    return tip_summary(prepared, "payment_type")


def tips_by_ride_time_payment(prepared: DataFrame) -> DataFrame:
    return tip_summary(prepared, "category_ride_time", "payment_type")


def tips_by_ride_time_passengers(prepared: DataFrame) -> DataFrame:
    return tip_summary(prepared, "category_ride_time", "passenger_count")


# The four standard summaries as grouping sets: one scan, one shuffle.
STANDARD_SUMMARIES: dict[str, tuple[str, ...]] = {
    "passengers": ("passenger_count",),
    "payment": ("payment_type",),
    "ride_time_payment": ("category_ride_time", "payment_type"),
    "ride_time_passengers": ("category_ride_time", "passenger_count"),
}


def standard_summaries(prepared: DataFrame, summaries: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Several tip summaries in one pass, tagged by ``summary``.

    Uses grouping sets, so the trips are read and shuffled once for all of
    them.  Columns a summary does not group by are NULL.
    """
    summaries = STANDARD_SUMMARIES if summaries is None else summaries
    all_cols: list[str] = []
    for cols in sorted(summaries.values(), key=len, reverse=True):
        for c in cols:
            if c not in all_cols:
                all_cols.append(c)
    sets = [[F.col(c) for c in cols] for cols in summaries.values()]
    grouped = prepared.groupingSets(sets, *all_cols).agg(
        *tip_measures(), F.grouping_id(*all_cols).alias("_gid")
    )
    tag = None
    for name, cols in summaries.items():
        gid = sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in cols)
        tag = F.when(F.col("_gid") == gid, F.lit(name)) if tag is None else tag.when(F.col("_gid") == gid, F.lit(name))
    return grouped.select(tag.alias("summary"), *all_cols, "avg_tip", "trip_count", "std_dev_tip_amt",
                          "avg_trip_dist")


def cohort_count(df: DataFrame, predicate: Column) -> DataFrame:
    """One-row, lazy count of rows matching ``predicate`` (column ``n``)."""
    return df.agg(F.count_if(predicate).alias("n"))
