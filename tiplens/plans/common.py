"""Inputs shared by the jobs: the yellow and green trips, raw, clean or prepared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiplens.operators.cleaning import clean_trips
from tiplens.operators.enrich import enrich_trips
from tiplens.sources.readers import read_table


def raw_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips as stored, names in lower case, declared types."""
    return read_table(spark, data_dir, "yellow_trips")


def clean_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips passing the passenger, sign and cap rules (codes kept)."""
    return clean_trips(raw_yellow(spark, data_dir))


def prepared_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean yellow trips with labels and derived columns (lazy, no write)."""
    return enrich_trips(clean_yellow(spark, data_dir))


def raw_green(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_trips")


def prepared_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green trips with the same labels and derived columns as yellow."""
    return enrich_trips(clean_trips(raw_green(spark, data_dir)),
                        pickup_col="lpep_pickup_datetime", dropoff_col="lpep_dropoff_datetime")
