"""Declared schemas, Parquet readers and result sinks."""

from tiplens.sources.readers import (
    read_fhv_trips,
    read_green_trips,
    read_holidays,
    read_hvfhv_trips,
    read_table,
    read_taxi_zones,
    read_weather_hourly,
    read_yellow_trips,
    read_zone_income,
    table_path,
)
from tiplens.sources.sinks import collect_result, export_result, preview_result, write_table
from tiplens.sources.workspace import scratch_path

__all__ = [
    "collect_result",
    "export_result",
    "preview_result",
    "read_fhv_trips",
    "read_green_trips",
    "read_holidays",
    "read_hvfhv_trips",
    "read_table",
    "read_taxi_zones",
    "read_weather_hourly",
    "read_yellow_trips",
    "read_zone_income",
    "scratch_path",
    "table_path",
    "write_table",
]
