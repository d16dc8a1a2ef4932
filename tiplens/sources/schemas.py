"""Declared schemas of the trip tables and side tables.

Names are lower case; readers match the files' columns case-insensitively.
``REQUIRED`` lists the columns an analysis cannot do without: a file lacking
one is rejected with an error naming it, while other declared columns that a
file lacks (older files have no airport fee, for example) read as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


YELLOW_TRIPS = _schema(
    ("vendorid", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("ratecodeid", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("pulocationid", IntegerType()),
    ("dolocationid", IntegerType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
)

GREEN_TRIPS = _schema(
    ("vendorid", IntegerType()),
    ("lpep_pickup_datetime", TimestampNTZType()),
    ("lpep_dropoff_datetime", TimestampNTZType()),
    ("store_and_fwd_flag", StringType()),
    ("ratecodeid", LongType()),
    ("pulocationid", IntegerType()),
    ("dolocationid", IntegerType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("ehail_fee", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("payment_type", LongType()),
    ("trip_type", LongType()),
    ("congestion_surcharge", DoubleType()),
)

FHV_TRIPS = _schema(
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    ("pulocationid", DoubleType()),
    ("dolocationid", DoubleType()),
    ("sr_flag", DoubleType()),
    ("affiliated_base_number", StringType()),
)

HVFHV_TRIPS = _schema(
    ("hvfhs_license_num", StringType()),
    ("dispatching_base_num", StringType()),
    ("originating_base_num", StringType()),
    ("request_datetime", TimestampNTZType()),
    ("on_scene_datetime", TimestampNTZType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    ("pulocationid", IntegerType()),
    ("dolocationid", IntegerType()),
    ("trip_miles", DoubleType()),
    ("trip_time", LongType()),
    ("base_passenger_fare", DoubleType()),
    ("tolls", DoubleType()),
    ("bcf", DoubleType()),
    ("sales_tax", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
    ("tips", DoubleType()),
    ("driver_pay", DoubleType()),
    ("shared_request_flag", StringType()),
    ("shared_match_flag", StringType()),
    ("access_a_ride_flag", StringType()),
    ("wav_request_flag", StringType()),
    ("wav_match_flag", StringType()),
)

TAXI_ZONES = _schema(
    ("locationid", IntegerType()),
    ("borough", StringType()),
    ("zone", StringType()),
    ("service_zone", StringType()),
)

ZONE_INCOME = _schema(
    ("locationid", IntegerType()),
    ("survey_year", IntegerType()),
    ("median_household_income", DoubleType()),
    ("margin_of_error", DoubleType()),
)

WEATHER_HOURLY = _schema(
    ("station_id", StringType()),
    ("obs_time", TimestampNTZType()),
    ("temp_f", DoubleType()),
    ("precip_in", DoubleType()),
    ("conditions", StringType()),
    ("wind_mph", DoubleType()),
)

HOLIDAYS = _schema(
    ("holiday_date", DateType()),
    ("holiday_name", StringType()),
    ("is_federal", BooleanType()),
)

_MEASURES = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type")

REQUIRED: dict[str, tuple[str, ...]] = {
    "yellow_trips": ("tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid",
                     "ratecodeid") + _MEASURES,
    "green_trips": ("lpep_pickup_datetime", "lpep_dropoff_datetime", "pulocationid", "dolocationid",
                    "ratecodeid") + _MEASURES,
    "fhv_trips": ("dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pulocationid",
                  "dolocationid"),
    "hvfhv_trips": ("hvfhs_license_num", "request_datetime", "pickup_datetime", "dropoff_datetime",
                    "pulocationid", "dolocationid", "trip_miles", "base_passenger_fare", "tips"),
    "taxi_zones": ("locationid", "borough"),
    "zone_income": ("locationid", "survey_year", "median_household_income"),
    "weather_hourly": ("station_id", "obs_time", "conditions"),
    "holidays": ("holiday_date", "holiday_name"),
}

SCHEMAS: dict[str, StructType] = {
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "fhv_trips": FHV_TRIPS,
    "hvfhv_trips": HVFHV_TRIPS,
    "taxi_zones": TAXI_ZONES,
    "zone_income": ZONE_INCOME,
    "weather_hourly": WEATHER_HOURLY,
    "holidays": HOLIDAYS,
}
