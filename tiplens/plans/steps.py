"""Each step of the trip preparation as its own job over the yellow trips.

The preparation is a chain of small steps (read, lower-case names, three
cleaning filters, labels, clock and calendar features, tip percentage).
These jobs run one step, or the chain up to it, so its output can be
inspected or reused on its own.  None of them shuffles: every step is a
projection or a filter that Spark fuses into the scan's code-generated
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens import presets
from tiplens.functions.clock import clock_text, ride_time_category, weekday_name
from tiplens.functions.labels import payment_label, rate_code_label
from tiplens.functions.ratios import clip_upper, tip_percentage
from tiplens.operators import cleaning, enrich, sampling, summaries
from tiplens.plans import sql_text as q
from tiplens.plans.common import clean_yellow, prepared_yellow, raw_yellow
from tiplens.sources.readers import (
    read_fhv_trips,
    read_green_trips,
    read_hvfhv_trips,
    read_yellow_trips,
    table_path,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def scan_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips with the declared schema, names in lower case."""
    return read_yellow_trips(spark, table_path(data_dir, "yellow_trips"))


def scan_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips with the declared schema, names in lower case."""
    return read_green_trips(spark, table_path(data_dir, "green_trips"))


def scan_for_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire vehicle trips with the declared schema, names in lower case."""
    return read_fhv_trips(spark, table_path(data_dir, "fhv_trips"))


def scan_high_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume for-hire trips with the declared schema, names in lower case."""
    return read_hvfhv_trips(spark, table_path(data_dir, "hvfhv_trips"))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow file read as stored, then every name lower-cased in one
    projection (a clash of names that differ only in case is an error)."""
    return cleaning.lowercase_columns(spark.read.parquet(table_path(data_dir, "yellow_trips")))


def select_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, fare and tip of the clean trips (the scan reads only those
    and the cleaning columns)."""
    return cleaning.select_measures(clean_yellow(spark, data_dir), "trip_distance", "fare_amount", "tip_amount")


def filter_has_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose passenger count is present and not zero."""
    return cleaning.filter_has_passengers(raw_yellow(spark, data_dir))


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose tip, fare, distance and total are present and >= 0."""
    return cleaning.filter_non_negative(raw_yellow(spark, data_dir))


def filter_within_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose tip, fare, distance and total are within their caps."""
    return cleaning.filter_within_caps(raw_yellow(spark, data_dir))


def filter_payment_cohort(spark: SparkSession, data_dir: str, label: str = "Cash") -> DataFrame:
    """Prepared trips of one payment label (default cash)."""
    return enrich.enrich_trips(cleaning.filter_payment_cohort(clean_yellow(spark, data_dir), label))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with codes replaced by labels and the derived columns."""
    return enrich.enrich_trips(clean_yellow(spark, data_dir))


def prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation chain on the raw file, lazily (no write)."""
    return enrich.prepare_trips(spark.read.parquet(table_path(data_dir, "yellow_trips")))


def mean_fare_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary per payment label with the mean fare added."""
    return summaries.tip_summary(prepared_yellow(spark, data_dir), "payment_type", with_fare=True)


def tip_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary per passenger count with the tip share of fare added."""
    return summaries.tip_summary(prepared_yellow(spark, data_dir), "passenger_count", with_tip_share=True)


def cohort_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of clean cash trips (lazy, no driver round trip)."""
    return summaries.cohort_count(clean_yellow(spark, data_dir), F.col("payment_type") == presets.CASH_CODE)


def sample_trips(spark: SparkSession, data_dir: str, fraction: float = presets.SAMPLE_FRACTION,
                 seed: int = presets.SAMPLE_SEED) -> DataFrame:
    """A seeded Bernoulli sample of the prepared trips."""
    return sampling.sample_trips(prepared_yellow(spark, data_dir), fraction, seed)


def size_matched_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean card trips, as many as there are clean cash trips."""
    pay = F.col("payment_type")
    return sampling.size_matched_cohort(clean_yellow(spark, data_dir), pay == presets.CARD_CODE,
                                        pay == presets.CASH_CODE)


def payment_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip's payment code with its label."""
    return raw_yellow(spark, data_dir).select("payment_type", payment_label("payment_type").alias("label"))


def rate_code_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip's rate code with its label."""
    return raw_yellow(spark, data_dir).select("ratecodeid", rate_code_label("ratecodeid").alias("label"))


def trip_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip's pickup and its calendar date."""
    return raw_yellow(spark, data_dir).select(PICKUP, F.to_date(PICKUP).alias("trip_date"))


def clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off of each raw trip as 12-hour clock text."""
    return raw_yellow(spark, data_dir).select(clock_text(PICKUP).alias("start_time"),
                                              clock_text(DROPOFF).alias("end_time"))


def weekday_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip's pickup date and its English weekday name."""
    return raw_yellow(spark, data_dir).select(F.to_date(PICKUP).alias("trip_date"),
                                              weekday_name(PICKUP).alias("day"))


def ride_time_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip's pickup and its rush-hour category."""
    return raw_yellow(spark, data_dir).select(PICKUP, ride_time_category(PICKUP).alias("category_ride_time"))


def tip_percentage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's tip, fare and tip as a percentage of fare."""
    return clean_yellow(spark, data_dir).select("tip_amount", "fare_amount",
                                                tip_percentage().alias("tip_on_fare_pct"))


def clip_upper_job(spark: SparkSession, data_dir: str, cap: float = presets.BOX_FARE_CAP) -> DataFrame:
    """Each clean trip's payment label and fare capped at ``cap``."""
    return prepared_yellow(spark, data_dir).select("payment_type", clip_upper("fare_amount", cap).alias("fare_amount"))


# DuckDB SQL stating what the jobs above return, over the same tables.

SCAN_YELLOW_SQL = f"SELECT {q.YELLOW_COLUMNS} FROM {q.YELLOW}"

SCAN_GREEN_SQL = f"SELECT {q.GREEN_COLUMNS} FROM {q.GREEN}"

SCAN_FOR_HIRE_SQL = """SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
    PUlocationID AS pulocationid, DOlocationID AS dolocationid, SR_Flag AS sr_flag,
    Affiliated_base_number AS affiliated_base_number FROM fhv_trips"""

SCAN_HIGH_VOLUME_SQL = """SELECT hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime,
    on_scene_datetime, pickup_datetime, dropoff_datetime, PULocationID AS pulocationid,
    DOLocationID AS dolocationid, trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax,
    congestion_surcharge, airport_fee, tips, driver_pay, shared_request_flag, shared_match_flag,
    access_a_ride_flag, wav_request_flag, wav_match_flag FROM hvfhv_trips"""

SELECT_MEASURES_SQL = f"SELECT trip_distance, fare_amount, tip_amount FROM {q.CLEAN_YELLOW}"

FILTER_HAS_PASSENGERS_SQL = f"""SELECT {q.YELLOW_COLUMNS} FROM {q.YELLOW}
WHERE passenger_count IS NOT NULL AND passenger_count <> 0"""

FILTER_NON_NEGATIVE_SQL = f"""SELECT {q.YELLOW_COLUMNS} FROM {q.YELLOW}
WHERE tip_amount >= 0 AND fare_amount >= 0 AND trip_distance >= 0 AND total_amount >= 0"""

FILTER_WITHIN_CAPS_SQL = f"""SELECT {q.YELLOW_COLUMNS} FROM {q.YELLOW}
WHERE tip_amount <= 100 AND fare_amount <= 250 AND trip_distance <= 100 AND total_amount <= 300
    AND NOT isnan(tip_amount) AND NOT isnan(fare_amount) AND NOT isnan(trip_distance) AND NOT isnan(total_amount)"""

FILTER_PAYMENT_COHORT_SQL = f"""SELECT * FROM ({q.prepared(q.CLEAN_YELLOW, PICKUP, DROPOFF, q.YELLOW_COLUMNS)})
WHERE payment_type = 'Cash'"""

MEAN_FARE_BY_GROUP_SQL = f"""SELECT {q.payment_label()} AS payment_type, {q.TIP_MEASURES},
    avg(fare_amount) AS avg_fare_price FROM {q.CLEAN_YELLOW} GROUP BY ALL"""

TIP_SHARE_BY_GROUP_SQL = q.summary_sql(q.CLEAN_YELLOW, "passenger_count", tip_share=True)

COHORT_COUNT_SQL = f"SELECT count(*) FILTER (WHERE payment_type = 2) AS n FROM {q.CLEAN_YELLOW}"

PAYMENT_LABEL_SQL = f"SELECT payment_type, {q.payment_label()} AS label FROM {q.YELLOW}"

RATE_CODE_LABEL_SQL = f"SELECT ratecodeid, {q.rate_label()} AS label FROM {q.YELLOW}"

TRIP_DATE_SQL = f"SELECT {PICKUP}, CAST({PICKUP} AS DATE) AS trip_date FROM {q.YELLOW}"

CLOCK_TIMES_SQL = f"SELECT {q.clock_text(PICKUP)} AS start_time, {q.clock_text(DROPOFF)} AS end_time FROM {q.YELLOW}"

WEEKDAY_NAME_SQL = f"SELECT CAST({PICKUP} AS DATE) AS trip_date, dayname({PICKUP}) AS day FROM {q.YELLOW}"

RIDE_TIME_CATEGORY_SQL = f"SELECT {PICKUP}, {q.ride_time()} AS category_ride_time FROM {q.YELLOW}"

TIP_PERCENTAGE_SQL = f"SELECT tip_amount, fare_amount, {q.TIP_PCT} AS tip_on_fare_pct FROM {q.CLEAN_YELLOW}"

CLIP_UPPER_SQL = f"""SELECT {q.payment_label()} AS payment_type,
    CASE WHEN fare_amount > 100 THEN 100.0 ELSE fare_amount END AS fare_amount FROM {q.CLEAN_YELLOW}"""
