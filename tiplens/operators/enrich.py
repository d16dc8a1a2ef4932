"""Labelling and derived trip features (one projection, no shuffle)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplens import presets
from tiplens.functions.clock import clock_text, ride_time_category, weekday_name
from tiplens.functions.labels import payment_label, rate_code_label
from tiplens.functions.ratios import tip_percentage
from tiplens.operators.cleaning import clean_trips, lowercase_columns


def enrich_trips(df: DataFrame, pickup_col: str = "tpep_pickup_datetime",
                 dropoff_col: str = "tpep_dropoff_datetime",
                 payment_lookup: Mapping[int, str] | None = None,
                 rate_lookup: Mapping[int, str] | None = None) -> DataFrame:
    """Replace payment and rate codes by labels and append the derived columns
    trip_date, start_time, end_time, day, category_ride_time, tip_on_fare_pct.

    Labels overwrite the codes, so apply this once.
    """
    pickup = F.col(pickup_col)
    return df.withColumns({
        "payment_type": payment_label("payment_type", payment_lookup),
        "ratecodeid": rate_code_label("ratecodeid", rate_lookup),
        "trip_date": F.to_date(pickup),
        "start_time": clock_text(pickup),
        "end_time": clock_text(F.col(dropoff_col)),
        "day": weekday_name(pickup),
        "category_ride_time": ride_time_category(pickup),
        "tip_on_fare_pct": tip_percentage("tip_amount", "fare_amount"),
    })


def prepare_trips(df: DataFrame, pickup_col: str = "tpep_pickup_datetime",
                  dropoff_col: str = "tpep_dropoff_datetime",
                  caps: Mapping[str, float] = presets.CLEANING_CAPS) -> DataFrame:
    """Lower-case names, drop invalid and extreme rows, then label and enrich."""
    return enrich_trips(clean_trips(lowercase_columns(df), caps), pickup_col, dropoff_col)
