"""The tip study's core jobs over yellow trips.

Each job reads the yellow trips with the declared schema, keeps the clean
rows, labels them and summarises.  All work is native Spark expressions: the
cleaning rules reach the Parquet scan as pushed filters, labelling and
features are one projection, and each summary is one partial/final hash
aggregation with one shuffle of at most one row per group and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens import presets
from tiplens.functions.clock import clock_text, parse_clock_time
from tiplens.functions.labels import code_label
from tiplens.functions.ratios import clip_upper, tip_percentage_decimal
from tiplens.operators import summaries
from tiplens.operators.cleaning import quarantine
from tiplens.operators.distributions import (
    box_outliers,
    box_stats,
    capped_histogram,
    clip_at_quantile,
    scatter_grid,
    tip_quantile,
)
from tiplens.operators.sampling import cap_file_rows, sample_trips, size_matched_cohort
from tiplens.plans import sql_text as q
from tiplens.plans.common import clean_yellow, prepared_yellow, raw_yellow
from tiplens.sources.sinks import write_mode, write_table
from tiplens.sources.workspace import scratch_path


def prepare_yellow_trips(spark: SparkSession, data_dir: str, out_path: str | None = None,
                         replace: bool = False) -> DataFrame:
    """Clean, label and enrich the yellow trips and write them as a table
    (a new folder under the checkpoint root unless ``out_path`` is given;
    ``replace`` replaces an earlier table there).

    Returns the written table, read back, so later jobs start from stored
    prepared trips instead of repeating the preparation.
    """
    path = out_path or scratch_path(spark, "prepared_yellow_trips")
    write_table(prepared_yellow(spark, data_dir), path, mode=write_mode(replace))
    return spark.read.parquet(path)


def tips_by_ride_time_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary per rush-hour category and payment label (the flagship)."""
    return summaries.tips_by_ride_time_payment(prepared_yellow(spark, data_dir))


def tips_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.tips_by_passengers(prepared_yellow(spark, data_dir))


def tips_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.tips_by_payment(prepared_yellow(spark, data_dir))


def tips_by_ride_time_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.tips_by_ride_time_passengers(prepared_yellow(spark, data_dir))


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary per payment label plus mean fare and tip share of fare."""
    return summaries.tip_summary(prepared_yellow(spark, data_dir), "payment_type",
                                 with_fare=True, with_tip_share=True)


def tip_share_by_ride_time_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship summary with mean fare and tip share of fare (ratio of
    means) added, to see whether rush-hour tips differ beyond the fare."""
    return summaries.tip_summary(prepared_yellow(spark, data_dir), "category_ride_time", "payment_type",
                                 with_fare=True, with_tip_share=True)


def card_vs_cash_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary of a card cohort sized to the number of cash trips.

    The cohort size min(cash, card) is a lazy scalar subquery; the cohort is
    taken in partition order without moving rows (see ``size_matched_cohort``).
    Cash tips are not recorded, so a card/cash gap reflects recorded tips only.
    """
    clean = clean_yellow(spark, data_dir)
    pay = F.col("payment_type")
    cohort = size_matched_cohort(clean, target=pay == presets.CARD_CODE, baseline=pay == presets.CASH_CODE)
    labelled = cohort.withColumn("payment_type", code_label("payment_type", presets.PAYMENT_LABELS))
    return summaries.tip_summary(labelled, "payment_type")


def tip_quantile_job(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """The exact ``q`` quantile of tips over all clean trips."""
    return tip_quantile(clean_yellow(spark, data_dir), q)


def cap_raw_rows(spark: SparkSession, data_dir: str, n: int = presets.DEFAULT_ROW_CAP) -> DataFrame:
    """At most ``n`` raw rows, before any cleaning."""
    return cap_file_rows(raw_yellow(spark, data_dir), n)


def clock_time_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup times as 12-hour text, parsed back into minute of day."""
    text = raw_yellow(spark, data_dir).select(clock_text("tpep_pickup_datetime").alias("start_time"))
    return text.select("start_time", parse_clock_time("start_time").alias("minute_of_day"))


def tip_percentage_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean trip: tip, fare and tip share of fare as decimal(10,2)."""
    return clean_yellow(spark, data_dir).select(
        "tip_amount", "fare_amount", tip_percentage_decimal().alias("tip_on_fare_pct"))


def tips_clipped_at_quantile(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Clean trips with tips capped at their own ``q`` quantile."""
    clean = clean_yellow(spark, data_dir).select("trip_distance", "fare_amount", "tip_amount")
    return clip_at_quantile(clean, "tip_amount", q)


def payment_code_labels(spark: SparkSession, data_dir: str, lookup: dict[int, str] | None = None,
                        default: str = presets.DEFAULT_LABEL) -> DataFrame:
    """Raw trip counts per payment code with the caller's label for each."""
    lookup = presets.PAYMENT_LABELS if lookup is None else lookup
    counts = raw_yellow(spark, data_dir).groupBy("payment_type").agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.select("payment_type", code_label("payment_type", lookup, default).alias("label"), "trip_count")


def distance_fare_tip_grid(spark: SparkSession, data_dir: str, x_step: float = 1.0,
                           y_step: float = 5.0) -> DataFrame:
    """Trip count and mean tip (capped at 15) per distance x fare cell."""
    return scatter_grid(clean_yellow(spark, data_dir), "trip_distance", "fare_amount", "tip_amount",
                        x_step, y_step, presets.SCATTER_TIP_CAP)


def distance_fare_tip_points(spark: SparkSession, data_dir: str, fraction: float = presets.SAMPLE_FRACTION,
                             seed: int = presets.SAMPLE_SEED) -> DataFrame:
    """A seeded Bernoulli sample of clean trips with tips capped at 15."""
    pts = clean_yellow(spark, data_dir).select("trip_distance", "fare_amount", "tip_amount")
    return sample_trips(pts, fraction, seed).withColumn(
        "tip_amount", clip_upper("tip_amount", presets.SCATTER_TIP_CAP))


def fare_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of fare (capped at 100) per payment label."""
    return box_stats(prepared_yellow(spark, data_dir), "payment_type", "fare_amount", presets.BOX_FARE_CAP)


def fare_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips beyond their payment label's fare whiskers."""
    return box_outliers(prepared_yellow(spark, data_dir), "payment_type", "fare_amount", presets.BOX_FARE_CAP)


def tip_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-dollar tip bins per payment label, 15 and above in the top bin."""
    return capped_histogram(prepared_yellow(spark, data_dir), "payment_type", "tip_amount",
                            presets.SCATTER_TIP_CAP)


def export_tip_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         replace: bool = False) -> DataFrame:
    """The four standard tip summaries, written as Parquet and CSV.

    All four come from one grouping-sets aggregation (one scan, one shuffle),
    which is stored once; each summary is then written from the stored rows
    to ``<out_dir>/<name>/parquet`` and ``<out_dir>/<name>/csv``; with
    ``replace`` a re-run replaces earlier output there.  Returns the stored
    union.
    """
    root = (out_dir or scratch_path(spark, "tip_summaries")).rstrip("/")
    union_path = f"{root}/_all"
    mode = write_mode(replace)
    write_table(summaries.standard_summaries(prepared_yellow(spark, data_dir)), union_path, mode=mode)
    stored = spark.read.parquet(union_path)
    for name, keys in summaries.STANDARD_SUMMARIES.items():
        one = stored.where(F.col("summary") == name).select(*keys, "avg_tip", "trip_count", "std_dev_tip_amt",
                                                            "avg_trip_dist").coalesce(1)
        write_table(one, f"{root}/{name}/parquet", mode=mode)
        write_table(one, f"{root}/{name}/csv", fmt="csv", mode=mode)
    return stored


def quarantine_invalid_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             replace: bool = False) -> DataFrame:
    """Split raw trips into a quarantine and the prepared clean table.

    Rows that fail go to ``<out_dir>/quarantine`` with the first rule each
    breaks, clean rows are labelled and enriched into ``<out_dir>/prepared``,
    and the rows per reason (NULL: clean) go to ``<out_dir>/reject_counts``.
    Returns the quarantined rows read back.
    """
    root = (out_dir or scratch_path(spark, "validated_trips")).rstrip("/")
    mode = write_mode(replace)
    write_table(quarantine(raw_yellow(spark, data_dir)), f"{root}/quarantine", mode=mode)
    write_table(prepared_yellow(spark, data_dir), f"{root}/prepared", mode=mode)
    rejected = spark.read.parquet(f"{root}/quarantine")
    clean = spark.read.parquet(f"{root}/prepared").select(F.lit(None).cast("string").alias("reject_reason"))
    write_table(reject_counts(rejected.select("reject_reason").unionByName(clean)).coalesce(1), f"{root}/reject_counts", mode=mode)
    return rejected


def reject_counts(validated: DataFrame) -> DataFrame:
    """Rows per reject reason (NULL: clean rows)."""
    return validated.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))


# DuckDB SQL stating what the jobs above return, over the same tables.

PREPARED_YELLOW_TRIPS_SQL = q.prepared(q.CLEAN_YELLOW, "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                       q.YELLOW_COLUMNS)

TIPS_BY_RIDE_TIME_PAYMENT_SQL = q.summary_sql(
    q.CLEAN_YELLOW, f"{q.ride_time()} AS category_ride_time", f"{q.payment_label()} AS payment_type")

TIPS_BY_PASSENGERS_SQL = q.summary_sql(q.CLEAN_YELLOW, "passenger_count")

TIPS_BY_PAYMENT_SQL = q.summary_sql(q.CLEAN_YELLOW, f"{q.payment_label()} AS payment_type")

TIPS_BY_RIDE_TIME_PASSENGERS_SQL = q.summary_sql(
    q.CLEAN_YELLOW, f"{q.ride_time()} AS category_ride_time", "passenger_count")

TIP_SHARE_BY_PAYMENT_SQL = f"""SELECT {q.payment_label()} AS payment_type, {q.TIP_MEASURES},
    avg(fare_amount) AS avg_fare_price, {q.TIP_SHARE}
FROM {q.CLEAN_YELLOW} GROUP BY ALL"""

TIP_QUANTILE_SQL = f"""SELECT 0.99::DOUBLE AS q, quantile_cont(tip_amount, 0.99) AS tip_quantile
FROM {q.CLEAN_YELLOW}"""

CLOCK_TIME_ROUND_TRIP_SQL = f"""SELECT {q.clock_text("tpep_pickup_datetime")} AS start_time,
    CAST(hour(tpep_pickup_datetime) * 60 + minute(tpep_pickup_datetime) AS INTEGER) AS minute_of_day
FROM {q.YELLOW}"""

TIP_PERCENTAGE_FIXED_POINT_SQL = f"""SELECT tip_amount, fare_amount,
    CAST({q.TIP_PCT} AS DECIMAL(10, 2)) AS tip_on_fare_pct
FROM {q.CLEAN_YELLOW}"""

TIPS_CLIPPED_AT_QUANTILE_SQL = f"""WITH c AS (SELECT * FROM {q.CLEAN_YELLOW}),
cap AS (SELECT quantile_cont(tip_amount, 0.99) AS v FROM c)
SELECT trip_distance, fare_amount,
    CASE WHEN tip_amount > (SELECT v FROM cap) THEN (SELECT v FROM cap) ELSE tip_amount END AS tip_amount
FROM c"""

PAYMENT_CODE_LABELS_SQL = f"""SELECT payment_type, {q.payment_label()} AS label, count(*) AS trip_count
FROM {q.YELLOW} GROUP BY ALL"""

DISTANCE_FARE_TIP_GRID_SQL = f"""SELECT CAST(floor(trip_distance / 1.0) AS BIGINT) AS distance_bin,
    CAST(floor(fare_amount / 5.0) AS BIGINT) AS fare_bin, count(*) AS trip_count,
    avg(least(tip_amount, 15.0)) AS avg_capped_tip
FROM {q.CLEAN_YELLOW} GROUP BY ALL"""

_BOX_INPUT = f"""c AS (SELECT {q.payment_label()} AS payment_type, least(fare_amount, 100.0) AS v
        FROM {q.CLEAN_YELLOW}),
    qs AS (SELECT payment_type, count(*) AS n_trips, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM c GROUP BY payment_type),
    f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM qs),
    w AS (SELECT f.payment_type, least(min(CASE WHEN c.v >= f.lo THEN c.v END), any_value(f.q1)) AS lower_whisker,
        greatest(max(CASE WHEN c.v <= f.hi THEN c.v END), any_value(f.q3)) AS upper_whisker
        FROM c JOIN f USING (payment_type) GROUP BY f.payment_type)"""

FARE_BOX_STATS_SQL = f"""WITH {_BOX_INPUT}
SELECT f.payment_type, f.n_trips, f.q1, f.median, f.q3, w.lower_whisker, w.upper_whisker,
    (SELECT count(*) FROM c WHERE c.payment_type = f.payment_type
        AND (c.v < w.lower_whisker OR c.v > w.upper_whisker)) AS n_outliers
FROM f JOIN w USING (payment_type)"""

FARE_BOX_OUTLIERS_SQL = f"""WITH {_BOX_INPUT}
SELECT c.payment_type, c.v AS fare_amount FROM c JOIN w USING (payment_type)
WHERE c.v < w.lower_whisker OR c.v > w.upper_whisker"""

TIP_AMOUNT_HISTOGRAM_SQL = f"""WITH b AS (SELECT {q.payment_label()} AS payment_type,
        CAST(floor(least(tip_amount, 15.0)) AS INTEGER) AS bin, count(*) AS trip_count
    FROM {q.CLEAN_YELLOW} GROUP BY ALL)
SELECT payment_type, bin, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY payment_type) AS share
FROM b"""

EXPORTED_TIP_SUMMARIES_SQL = f"""WITH c AS (SELECT {q.ride_time()} AS category_ride_time,
        {q.payment_label()} AS payment_type, passenger_count, tip_amount, trip_distance FROM {q.CLEAN_YELLOW})
SELECT 'passengers' AS summary, NULL::VARCHAR AS category_ride_time, NULL::VARCHAR AS payment_type,
    passenger_count, {q.TIP_MEASURES} FROM c GROUP BY passenger_count
UNION ALL SELECT 'payment', NULL, payment_type, NULL, {q.TIP_MEASURES} FROM c GROUP BY payment_type
UNION ALL SELECT 'ride_time_payment', category_ride_time, payment_type, NULL, {q.TIP_MEASURES}
    FROM c GROUP BY category_ride_time, payment_type
UNION ALL SELECT 'ride_time_passengers', category_ride_time, NULL, passenger_count, {q.TIP_MEASURES}
    FROM c GROUP BY category_ride_time, passenger_count"""

QUARANTINED_TRIPS_SQL = f"""SELECT {q.YELLOW_COLUMNS}, {q.REJECT_REASON} AS reject_reason
FROM {q.YELLOW} WHERE ({q.REJECT_REASON}) IS NOT NULL"""

TIP_SHARE_BY_RIDE_TIME_PAYMENT_SQL = f"""SELECT {q.ride_time()} AS category_ride_time,
    {q.payment_label()} AS payment_type, {q.TIP_MEASURES}, avg(fare_amount) AS avg_fare_price, {q.TIP_SHARE}
FROM {q.CLEAN_YELLOW} GROUP BY ALL"""
