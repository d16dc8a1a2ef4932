"""Jobs across the four fleets: yellow and green taxis, for-hire vehicles and
high-volume (app-dispatched) for-hire vehicles.

Each fleet is read with its own declared schema and mapped onto a common
trip shape by column expressions only; cross-fleet results are one
``unionByName`` followed by one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiplens import presets
from tiplens.functions.clock import month_start, ride_time_category
from tiplens.functions.stats import guarded_corr, minutes_between
from tiplens.operators import summaries
from tiplens.operators.cleaning import clean_trips
from tiplens.operators.lookups import clean_borough, lookup_join, zone_boroughs
from tiplens.operators.summaries import tip_share_of_fare
from tiplens.plans import sql_text as q
from tiplens.plans.common import prepared_green, raw_green, raw_yellow
from tiplens.sources.readers import read_table
from tiplens.sources.sinks import write_mode, write_table
from tiplens.sources.workspace import scratch_path

FLEETS = ("yellow", "green", "fhv", "hvfhv")

# Pickup time column of each fleet (names in lower case).
PICKUP_COLUMN = {
    "yellow": "tpep_pickup_datetime",
    "green": "lpep_pickup_datetime",
    "fhv": "pickup_datetime",
    "hvfhv": "pickup_datetime",
}

COMMON_COLUMNS = ("fleet", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id",
                  "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type")


def read_fleet(spark: SparkSession, data_dir: str, fleet: str) -> DataFrame:
    """One fleet's raw trips with the declared schema (names lower case)."""
    return read_table(spark, data_dir, f"{fleet}_trips")


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def to_common_schema(df: DataFrame, fleet: str) -> DataFrame:
    """Map one fleet's trips onto the common trip schema."""
    if fleet in ("yellow", "green"):
        p = "tpep" if fleet == "yellow" else "lpep"
        cols = [F.col(f"{p}_pickup_datetime"), F.col(f"{p}_dropoff_datetime"),
                F.col("pulocationid").cast("bigint"), F.col("dolocationid").cast("bigint"),
                F.col("passenger_count"), F.col("trip_distance"), F.col("fare_amount"), F.col("tip_amount"),
                F.col("total_amount"), F.col("payment_type")]
    elif fleet == "fhv":
        cols = [F.col("pickup_datetime"), F.col("dropoff_datetime"),
                F.col("pulocationid").cast("bigint"), F.col("dolocationid").cast("bigint"),
                _null("bigint"), _null("double"), _null("double"), _null("double"), _null("double"),
                _null("bigint")]
    elif fleet == "hvfhv":
        cols = [F.col("pickup_datetime"), F.col("dropoff_datetime"),
                F.col("pulocationid").cast("bigint"), F.col("dolocationid").cast("bigint"),
                _null("bigint"), F.col("trip_miles"), F.col("base_passenger_fare"), F.col("tips"),
                _null("double"), _null("bigint")]
    else:
        raise ValueError(f"unknown fleet {fleet!r}; expected one of {', '.join(FLEETS)}")
    return df.select(F.lit(fleet).alias("fleet"), *[c.alias(n) for c, n in zip(cols, COMMON_COLUMNS[1:])])


def all_fleets(spark: SparkSession, data_dir: str, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """The named fleets' trips in the common schema (lazy union)."""
    parts = [to_common_schema(read_fleet(spark, data_dir, f), f) for f in fleets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fleet_union_trips(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      replace: bool = False) -> DataFrame:
    """All four fleets in the common schema, written partitioned by fleet."""
    path = out_path or scratch_path(spark, "fleet_trips")
    write_table(all_fleets(spark, data_dir), path, partition_by=["fleet"], mode=write_mode(replace))
    return spark.read.parquet(path).select(*COMMON_COLUMNS)


def fleet_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per fleet and month and each fleet's share of the month."""
    parts = [read_fleet(spark, data_dir, f).select(F.lit(f).alias("fleet"),
                                                   month_start(PICKUP_COLUMN[f]).alias("month"))
             for f in FLEETS]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("fleet", "month").agg(F.count(F.lit(1)).alias("trips"))
    return counts.withColumn("share_of_month",
                             F.col("trips") / F.sum("trips").over(Window.partitionBy("month")))


def prepare_green_trips(spark: SparkSession, data_dir: str, out_path: str | None = None,
                        replace: bool = False) -> DataFrame:
    """Green trips cleaned, labelled and enriched like yellow, written as a table."""
    path = out_path or scratch_path(spark, "prepared_green_trips")
    write_table(prepared_green(spark, data_dir), path, mode=write_mode(replace))
    return spark.read.parquet(path)


def green_tips_by_ride_time_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship tip summary over green trips."""
    return summaries.tips_by_ride_time_payment(prepared_green(spark, data_dir))


# Green trip types as published with the trip records.
TRIP_TYPE_LABELS = {1: "Street-hail", 2: "Dispatch"}


def green_tips_by_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary of clean green trips per trip type (street hail or
    dispatch, NULL and other codes 'Other') and payment label: do hailed and
    dispatched green trips tip alike?"""
    from tiplens.functions.labels import code_label

    trips = prepared_green(spark, data_dir).withColumn("trip_type", code_label("trip_type", TRIP_TYPE_LABELS))
    return summaries.tip_summary(trips, "trip_type", "payment_type", with_tip_share=True)


def fleet_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip level, card share and tip correlations per taxi fleet after the
    same cleaning."""
    rows = []
    for fleet, raw in (("yellow", raw_yellow(spark, data_dir)), ("green", raw_green(spark, data_dir))):
        rows.append(clean_trips(raw).select(F.lit(fleet).alias("fleet"), "tip_amount", "fare_amount",
                                            "trip_distance", "payment_type"))
    union = rows[0].unionByName(rows[1])
    return union.groupBy("fleet").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("tip_amount").alias("avg_tip"),
        tip_share_of_fare(),
        (F.count_if(F.col("payment_type") == presets.CARD_CODE) / F.count(F.lit(1))).alias("card_share"),
        guarded_corr("tip_amount", "fare_amount").alias("corr_tip_fare"),
        guarded_corr("tip_amount", "trip_distance").alias("corr_tip_distance"),
    )


def normalised_base(c: Column | str) -> Column:
    """Base licence numbers compared without surrounding blanks or case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def fhv_trips_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per base and month, with the shares lacking a pickup
    zone and dispatched for another affiliated base.  One base holds about a
    third of the trips; partial aggregation keeps its shuffle to one row per
    (base, month) and partition."""
    fhv = read_fleet(spark, data_dir, "fhv")
    base = normalised_base("dispatching_base_num")
    aff = normalised_base("affiliated_base_number")
    counts = fhv.groupBy(base.alias("dispatching_base_num"), month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("pulocationid").isNull()).alias("_no_zone"),
        F.count_if(aff.isNotNull() & (aff != base)).alias("_other"),
    )
    return counts.select("dispatching_base_num", "month", "trips",
                         (F.col("_no_zone") / F.col("trips")).alias("no_pickup_zone_share"),
                         (F.col("_other") / F.col("trips")).alias("other_affiliate_share"))


def hvfhv_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider wait (request to pickup) and on-scene delays per licence and
    pickup borough; the median is exact."""
    hv = read_fleet(spark, data_dir, "hvfhv")
    zone_table = read_table(spark, data_dir, "taxi_zones")
    zones = zone_boroughs(zone_table).withColumnRenamed("locationid", "pulocationid")
    trips = lookup_join(hv, zones, "pulocationid").select(
        "hvfhs_license_num", "borough",
        minutes_between("request_datetime", "pickup_datetime").alias("wait_min"),
        F.col("on_scene_datetime").isNotNull().alias("_has_scene"),
        minutes_between("on_scene_datetime", "pickup_datetime").alias("_scene_min"))
    return trips.groupBy("hvfhs_license_num", "borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile("wait_min", 0.5).alias("median_wait_min"),
        F.avg("wait_min").alias("avg_wait_min"),
        (F.count_if("_has_scene") / F.count(F.lit(1))).alias("on_scene_share"),
        F.avg("_scene_min").alias("avg_scene_to_pickup_min"))


def _flag_yes(c: str) -> Column:
    return F.coalesce(F.upper(F.trim(F.col(c))) == F.lit("Y"), F.lit(False))


def shared_ride_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of shared-ride requests that were matched, per licence."""
    hv = read_fleet(spark, data_dir, "hvfhv")
    req, match = _flag_yes("shared_request_flag"), _flag_yes("shared_match_flag")
    counts = hv.groupBy("hvfhs_license_num", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(req).alias("shared_requests"),
        F.count_if(req & match).alias("shared_matches"))
    return counts.withColumn("match_rate", F.try_divide(F.col("shared_matches"), F.col("shared_requests")))


def airport_zone_ids(zones: DataFrame) -> DataFrame:
    """Zone ids whose service zone is an airport (including Newark, 'EWR')."""
    svc = F.lower(F.trim(F.col("service_zone")))
    return zones.where(svc.isin("airports", "ewr")).select("locationid").distinct().withColumn(
        "is_airport_zone", F.lit(True))


def airport_pickups_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and airport pickups of the yellow, green and app fleets."""
    zone_table = read_table(spark, data_dir, "taxi_zones")
    airports = airport_zone_ids(zone_table).withColumnRenamed("locationid", "pu_location_id")
    trips = all_fleets(spark, data_dir, ("yellow", "green", "hvfhv")).select(
        "fleet", month_start("pickup_datetime").alias("month"), "pu_location_id")
    joined = lookup_join(trips, airports, "pu_location_id")
    counts = joined.groupBy("fleet", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(F.col("is_airport_zone"), F.lit(False))).alias("airport_pickups"))
    return counts.withColumn("airport_share", F.col("airport_pickups") / F.col("trips"))


def hvfhv_tips_by_licence_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping rate, mean tip and tips as a share of driver pay per licence and month."""
    hv = read_fleet(spark, data_dir, "hvfhv")
    return hv.groupBy("hvfhs_license_num", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.count_if(F.col("tips") > 0) / F.count(F.lit(1))).alias("tipped_share"),
        F.avg("tips").alias("avg_tip"),
        F.try_divide(F.sum("tips"), F.sum("driver_pay")).alias("tip_share_of_pay"))


def pickup_zone_counts(spark: SparkSession, data_dir: str,
                       fleets: tuple[str, ...] = ("yellow", "green", "hvfhv")) -> DataFrame:
    """Exact pickups per zone across fleets (one row per zone id)."""
    zones = all_fleets(spark, data_dir, fleets).select(F.col("pu_location_id").alias("pulocationid"))
    return zones.groupBy("pulocationid").agg(F.count(F.lit(1)).alias("pickups"))


def heavy_hitter_pickup_zones(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all trips of the yellow,
    green and app fleets.

    Zone ids are bounded (a few hundred), so exact per-zone counts with
    map-side partial aggregation cost no more than a sketch would; the total
    is a scalar subquery over the same aggregate.
    """
    counts = pickup_zone_counts(spark, data_dir)
    total = counts.agg(F.sum("pickups")).scalar()
    return counts.where(F.col("pickups") >= F.lit(share) * total).select(
        F.col("pulocationid").cast("int").alias("pulocationid"), "pickups")


def borough_of(zones: DataFrame, id_col: str) -> DataFrame:
    """Zone id -> cleaned borough, renamed for joining on ``id_col``."""
    return zones.select(F.col("locationid").alias(id_col), clean_borough("borough").alias("borough"))


def cab_app_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What riders pay in yellow cabs and in app cars for like trips, per ride-time category, tips left out.

    Trips are alike if they share pickup zone, drop-off zone and ride-time
    category.  Each cab trip is compared with the mean price of its like app
    trips.  Both fleets are summed up per such group first, so the join never
    meets single trips.
    """
    like = ("pulocationid", "dolocationid", "category_ride_time")

    def per_route(trips: DataFrame, pickup: str, price: Column) -> DataFrame:
        return trips.groupBy("pulocationid", "dolocationid", ride_time_category(pickup).alias("category_ride_time")).agg(
            F.count(F.lit(1)).alias("trips"), F.avg(price).alias("price"))

    fare = F.col("base_passenger_fare")
    parts = [F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in ("tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee")]
    app = per_route(read_fleet(spark, data_dir, "hvfhv").where(fare.between(0, presets.CLEANING_CAPS["fare_amount"])), PICKUP_COLUMN["hvfhv"], sum(parts, fare))
    cab = per_route(clean_trips(raw_yellow(spark, data_dir)), PICKUP_COLUMN["yellow"], F.col("total_amount") - F.col("tip_amount"))
    matched = F.when(F.col("app_price").isNotNull(), F.col("trips"))
    sums = cab.join(app.select(*like, F.col("price").alias("app_price")), list(like), "left").groupBy("category_ride_time").agg(
        F.sum("trips").alias("yellow_trips"), F.coalesce(F.sum(matched), F.lit(0)).alias("matched_trips"),
        (F.sum(matched * F.col("price")) / F.sum(matched)).alias("avg_yellow_price"), (F.sum(matched * F.col("app_price")) / F.sum(matched)).alias("avg_app_price"))
    return sums.withColumn("price_gap", F.col("avg_yellow_price") - F.col("avg_app_price"))


# DuckDB SQL stating what the jobs above return, over the same tables.

CAB_APP_PRICE_GAP_SQL = f"""WITH a AS (SELECT PULocationID AS pu, DOLocationID AS dropoff, {q.ride_time("pickup_datetime")} AS category_ride_time,
    avg(base_passenger_fare + {" + ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END" for c in
        ("tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee"))}) AS app_price
    FROM hvfhv_trips WHERE base_passenger_fare BETWEEN 0 AND 250 GROUP BY ALL),
y AS (SELECT pulocationid AS pu, dolocationid AS dropoff, {q.ride_time()} AS category_ride_time, total_amount - tip_amount AS price FROM {q.CLEAN_YELLOW})
SELECT category_ride_time, count(*) AS yellow_trips, count(app_price) AS matched_trips, avg(price) FILTER (app_price IS NOT NULL) AS avg_yellow_price,
    avg(app_price) AS avg_app_price, avg(price - app_price) AS price_gap
FROM y LEFT JOIN a USING (pu, dropoff, category_ride_time) GROUP BY ALL"""

_UNION = """SELECT 'yellow' AS fleet, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        CAST(PULocationID AS BIGINT) AS pu_location_id, CAST(DOLocationID AS BIGINT) AS do_location_id,
        passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type FROM yellow_trips
    UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
        passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type FROM green_trips
    UNION ALL SELECT 'fhv', pickup_datetime, dropOff_datetime, CAST(PUlocationID AS BIGINT),
        CAST(DOlocationID AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL FROM fhv_trips
    UNION ALL SELECT 'hvfhv', pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, NULL, trip_miles,
        base_passenger_fare, tips, NULL, NULL FROM hvfhv_trips"""

FLEET_UNION_TRIPS_SQL = _UNION

FLEET_MONTHLY_VOLUME_SQL = f"""WITH m AS (SELECT fleet, {q.month("pickup_datetime")} AS month, count(*) AS trips
    FROM ({_UNION}) GROUP BY ALL)
SELECT fleet, month, trips, trips / sum(trips) OVER (PARTITION BY month) AS share_of_month FROM m"""

PREPARED_GREEN_TRIPS_SQL = q.prepared(q.CLEAN_GREEN, "lpep_pickup_datetime", "lpep_dropoff_datetime",
                                      q.GREEN_COLUMNS)

GREEN_TIPS_BY_RIDE_TIME_PAYMENT_SQL = q.summary_sql(
    q.CLEAN_GREEN, f"{q.ride_time('lpep_pickup_datetime')} AS category_ride_time",
    f"{q.payment_label()} AS payment_type")


def _null_nan(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


FLEET_COMPARISON_SQL = f"""WITH t AS (SELECT 'yellow' AS fleet, tip_amount, fare_amount, trip_distance, payment_type
        FROM {q.CLEAN_YELLOW}
    UNION ALL SELECT 'green', tip_amount, fare_amount, trip_distance, payment_type FROM {q.CLEAN_GREEN})
SELECT fleet, count(*) AS trip_count, avg(tip_amount) AS avg_tip, {q.TIP_SHARE},
    count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share,
    {_null_nan("corr(tip_amount, fare_amount)")} AS corr_tip_fare,
    {_null_nan("corr(tip_amount, trip_distance)")} AS corr_tip_distance
FROM t GROUP BY fleet"""

FHV_TRIPS_BY_BASE_SQL = f"""SELECT upper(trim(dispatching_base_num)) AS dispatching_base_num,
    {q.month("pickup_datetime")} AS month, count(*) AS trips,
    count(*) FILTER (WHERE PUlocationID IS NULL) / count(*) AS no_pickup_zone_share,
    count(*) FILTER (WHERE Affiliated_base_number IS NOT NULL
        AND upper(trim(Affiliated_base_number)) <> upper(trim(dispatching_base_num))) / count(*)
        AS other_affiliate_share
FROM fhv_trips GROUP BY ALL"""

HVFHV_WAIT_TIMES_SQL = f"""WITH t AS (SELECT h.hvfhs_license_num, lower(trim(z.borough)) AS borough,
        {q.minutes("h.request_datetime", "h.pickup_datetime")} AS wait_min, h.on_scene_datetime,
        {q.minutes("h.on_scene_datetime", "h.pickup_datetime")} AS scene_min
    FROM hvfhv_trips h LEFT JOIN taxi_zones z ON h.PULocationID = z.locationid)
SELECT hvfhs_license_num, borough, count(*) AS trips, quantile_cont(wait_min, 0.5) AS median_wait_min,
    avg(wait_min) AS avg_wait_min, count(on_scene_datetime) / count(*) AS on_scene_share,
    avg(scene_min) AS avg_scene_to_pickup_min
FROM t GROUP BY ALL"""

SHARED_RIDE_MATCH_RATE_SQL = f"""WITH t AS (SELECT hvfhs_license_num, {q.month("pickup_datetime")} AS month,
        coalesce(upper(trim(shared_request_flag)) = 'Y', false) AS req,
        coalesce(upper(trim(shared_match_flag)) = 'Y', false) AS mat FROM hvfhv_trips)
SELECT hvfhs_license_num, month, count(*) AS trips, count(*) FILTER (WHERE req) AS shared_requests,
    count(*) FILTER (WHERE req AND mat) AS shared_matches,
    count(*) FILTER (WHERE req AND mat) / nullif(count(*) FILTER (WHERE req), 0) AS match_rate
FROM t GROUP BY ALL"""

AIRPORT_PICKUPS_BY_FLEET_SQL = f"""WITH a AS (SELECT DISTINCT locationid FROM taxi_zones
        WHERE lower(trim(service_zone)) IN ('airports', 'ewr')),
t AS (SELECT fleet, {q.month("pickup_datetime")} AS month, pu_location_id FROM ({_UNION}) WHERE fleet <> 'fhv')
SELECT fleet, month, count(*) AS trips, count(a.locationid) AS airport_pickups,
    count(a.locationid) / count(*) AS airport_share
FROM t LEFT JOIN a ON t.pu_location_id = a.locationid GROUP BY ALL"""

HVFHV_TIPS_BY_LICENCE_MONTH_SQL = f"""SELECT hvfhs_license_num, {q.month("pickup_datetime")} AS month,
    count(*) AS trips, count(*) FILTER (WHERE tips > 0) / count(*) AS tipped_share, avg(tips) AS avg_tip,
    sum(tips) / nullif(sum(driver_pay), 0) AS tip_share_of_pay
FROM hvfhv_trips GROUP BY ALL"""

GREEN_TIPS_BY_TRIP_TYPE_SQL = q.summary_sql(
    q.CLEAN_GREEN, "CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' ELSE 'Other' END AS trip_type",
    f"{q.payment_label()} AS payment_type", tip_share=True)
