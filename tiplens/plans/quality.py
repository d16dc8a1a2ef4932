"""Raw-data jobs: quality counts, repeats, demand series and month-by-month loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiplens import presets
from tiplens.functions.clock import hour_start, month_start
from tiplens.operators.cleaning import has_passengers, non_negative
from tiplens.plans import sql_text as q
from tiplens.plans.common import raw_yellow
from tiplens.sources.sinks import write_mode, write_table
from tiplens.sources.workspace import scratch_path

# Parts that should add up to total_amount (NULL counts as 0).
TOTAL_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
               "congestion_surcharge", "airport_fee")


def over_cap(caps=presets.CLEANING_CAPS):
    """Any capped measure above its cap or NaN."""
    cond = None
    for name, cap in caps.items():
        c = F.col(name)
        rule = (c > F.lit(float(cap))) | F.isnan(c)
        cond = rule if cond is None else cond | rule
    return F.coalesce(cond, F.lit(False))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of raw rows breaking each rule (a row counts in every
    rule it breaks) plus exact repeats.

    Every row is grouped on all its columns once, which tells exact repeats
    for certain; the rules are then judged once per distinct row.
    """
    raw = raw_yellow(spark, data_dir)
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    parts = None
    for c in TOTAL_PARTS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        parts = term if parts is None else parts + term
    flags = {
        "no_passengers": ~has_passengers(),
        "negative_or_missing": ~F.coalesce(non_negative(), F.lit(False)),
        "over_cap": over_cap(),
        "out_of_span": (pickup < F.lit(presets.SPAN_START).cast("timestamp_ntz"))
        | (pickup >= F.lit(presets.SPAN_END).cast("timestamp_ntz")),
        "bad_duration": ~F.coalesce(dropoff > pickup, F.lit(False)),
        "total_mismatch": F.coalesce(F.abs(F.col("total_amount") - parts) > F.lit(0.005), F.lit(False)),
    }
    month = month_start("tpep_pickup_datetime").alias("month")
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    groups = distinct_rows.select(
        month, "_n", (F.col("_n") - 1).alias("_extra"),
        *[F.when(F.coalesce(v, F.lit(False)), F.col("_n")).otherwise(F.lit(0)).alias(k)
          for k, v in flags.items()])
    return groups.groupBy("month").agg(
        F.sum("_n").alias("raw_rows"),
        F.sum("_extra").alias("repeated_rows"),
        *[F.sum(k).alias(k) for k in flags],
    )


def dedupe_trips(spark: SparkSession, data_dir: str, out_path: str | None = None,
                 replace: bool = False) -> DataFrame:
    """One row per distinct raw row with its number of copies, written as a table.

    Rows are compared on every column, NULL equal to NULL and NaN equal to
    NaN.  Each group is one distinct row, so no group is large even when many
    rows repeat, and copies read by one task are combined before the shuffle."""
    raw = raw_yellow(spark, data_dir)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    path = out_path or scratch_path(spark, "deduplicated_yellow_trips")
    write_table(distinct_rows, path, mode=write_mode(replace))
    return spark.read.parquet(path)


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pickups and mean passengers per clock hour and pickup zone."""
    raw = raw_yellow(spark, data_dir)
    return raw.groupBy(hour_start("tpep_pickup_datetime").alias("hour_start"), "pulocationid").agg(
        F.count(F.lit(1)).alias("pickups"), F.avg("passenger_count").alias("avg_passengers"))


def busiest_hours_by_zone(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` hours of the day with most raw pickups, per pickup zone.

    The ranking window runs over (zone, hour) counts, at most 24 rows per
    zone, so no task holds more than a zone's 24 counts."""
    raw = raw_yellow(spark, data_dir)
    counts = raw.groupBy("pulocationid", F.hour("tpep_pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("pickups"))
    rank = F.row_number().over(Window.partitionBy("pulocationid").orderBy(F.col("pickups").desc(),
                                                                          F.col("hour").asc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "pulocationid", "rank", "hour", "pickups")


def load_yellow_months(spark: SparkSession, data_dir: str, table_path: str | None = None,
                       months: list[str] | None = None) -> DataFrame:
    """Load yellow trips month by month into a table partitioned by
    ``pickup_month``; see ``tiplens.sources.loader``.

    Months named in ``months`` are loaded again; otherwise only those not yet
    loaded are."""
    from tiplens.sources.loader import load_months

    root = table_path or scratch_path(spark, "yellow_trips_by_month")
    return load_months(spark, raw_yellow(spark, data_dir), root, months, reload=months is not None)


# DuckDB SQL stating what the jobs above return, over the same tables.

_PARTS_SUM = " + ".join(f"coalesce({c}, 0)" for c in TOTAL_PARTS)

DATA_QUALITY_REPORT_SQL = f"""WITH d AS (SELECT *, count(*) AS n FROM {q.YELLOW} GROUP BY ALL),
f AS (SELECT {q.month("tpep_pickup_datetime")} AS month, n,
        coalesce(passenger_count IS NULL OR passenger_count = 0, true) AS no_passengers,
        coalesce(tip_amount IS NULL OR tip_amount < 0 OR fare_amount IS NULL OR fare_amount < 0
            OR trip_distance IS NULL OR trip_distance < 0 OR total_amount IS NULL OR total_amount < 0, true)
            AS negative_or_missing,
        coalesce(tip_amount > 100 OR fare_amount > 250 OR trip_distance > 100 OR total_amount > 300
            OR isnan(tip_amount) OR isnan(fare_amount) OR isnan(trip_distance) OR isnan(total_amount), false)
            AS over_cap,
        coalesce(tpep_pickup_datetime < TIMESTAMP '2020-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01',
            false) AS out_of_span,
        NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS bad_duration,
        coalesce(abs(total_amount - ({_PARTS_SUM})) > 0.005, false) AS total_mismatch
    FROM d)
SELECT month, sum(n)::BIGINT AS raw_rows, sum(n - 1)::BIGINT AS repeated_rows,
    sum(CASE WHEN no_passengers THEN n ELSE 0 END)::BIGINT AS no_passengers,
    sum(CASE WHEN negative_or_missing THEN n ELSE 0 END)::BIGINT AS negative_or_missing,
    sum(CASE WHEN over_cap THEN n ELSE 0 END)::BIGINT AS over_cap,
    sum(CASE WHEN out_of_span THEN n ELSE 0 END)::BIGINT AS out_of_span,
    sum(CASE WHEN bad_duration THEN n ELSE 0 END)::BIGINT AS bad_duration,
    sum(CASE WHEN total_mismatch THEN n ELSE 0 END)::BIGINT AS total_mismatch
FROM f GROUP BY month"""

DEDUPED_TRIPS_SQL = f"SELECT *, count(*) AS n_copies FROM {q.YELLOW} GROUP BY ALL"

HOURLY_ZONE_DEMAND_SQL = f"""SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, pulocationid,
    count(*) AS pickups, avg(passenger_count) AS avg_passengers FROM {q.YELLOW} GROUP BY ALL"""

BUSIEST_HOURS_BY_ZONE_SQL = f"""WITH c AS (SELECT pulocationid, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
        count(*) AS pickups FROM {q.YELLOW} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY pulocationid ORDER BY pickups DESC, hour) AS rank FROM c)
SELECT pulocationid, CAST(rank AS INTEGER) AS rank, hour, pickups FROM r WHERE rank <= 3"""

LOADED_YELLOW_MONTHS_SQL = f"""SELECT {q.YELLOW_COLUMNS}, {q.month("tpep_pickup_datetime")} AS pickup_month
FROM {q.YELLOW} WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01'
    AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'"""
