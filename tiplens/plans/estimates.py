"""Approximate and sampled answers for inputs too large for exact ones.

Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
summary per partition), distinct counts use HyperLogLog++
(``approx_count_distinct``); both keep a bounded state per group however
many rows it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens import presets
from tiplens.functions.clock import month_start
from tiplens.operators.sampling import sample_trips
from tiplens.operators.summaries import tip_measures
from tiplens.plans.common import clean_yellow, prepared_yellow, raw_yellow

TIP_LEVELS = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_tip_quantiles(spark: SparkSession, data_dir: str, levels: Sequence[float] = TIP_LEVELS,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate tip quantiles (rank error about 1/accuracy), one row per level."""
    qs = clean_yellow(spark, data_dir).agg(
        F.percentile_approx("tip_amount", [float(q) for q in levels], accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("q"), F.col("v").alias("tip_amount"))
    return qs.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"),
                                                          F.col("p.tip_amount").alias("tip_amount"))


def approx_median_fare_by_payment(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact trip counts and approximate median fare per payment label."""
    return prepared_yellow(spark, data_dir).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.percentile_approx("fare_amount", 0.5, accuracy).alias("median_fare"))


def approx_distinct_zone_pairs(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact trips and approximate distinct pickup/drop-off pairs per month."""
    raw = raw_yellow(spark, data_dir)
    pair = F.struct("pulocationid", "dolocationid")
    return raw.groupBy(month_start("tpep_pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("zone_pairs"))


def sampled_tip_summary(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                        seed: int = presets.SAMPLE_SEED, z: float = 1.96) -> DataFrame:
    """The ride-time by payment tip summary estimated from a Bernoulli sample.

    Per group: the sample's tip summary, the estimated full trip count
    (sample count / fraction) with its binomial standard error, and a
    normal-approximation confidence interval (``z`` standard errors) for the
    mean tip.  Groups absent from the sample are absent from the estimate.
    """
    sample = sample_trips(prepared_yellow(spark, data_dir), fraction, seed)
    est = sample.groupBy("category_ride_time", "payment_type").agg(*tip_measures())
    se_mean = F.col("std_dev_tip_amt") / F.sqrt(F.col("trip_count"))
    return est.select(
        "category_ride_time", "payment_type",
        F.col("trip_count").alias("sample_trips"),
        F.lit(float(fraction)).alias("fraction"),
        (F.col("trip_count") / F.lit(float(fraction))).alias("est_trip_count"),
        (F.sqrt(F.col("trip_count") * F.lit(1.0 - fraction)) / F.lit(float(fraction))).alias("se_trip_count"),
        "avg_tip", "std_dev_tip_amt", "avg_trip_dist",
        se_mean.alias("se_avg_tip"),
        (F.col("avg_tip") - F.lit(z) * se_mean).alias("avg_tip_low"),
        (F.col("avg_tip") + F.lit(z) * se_mean).alias("avg_tip_high"),
    )
