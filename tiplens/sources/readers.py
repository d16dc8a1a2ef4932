"""Parquet readers with declared schemas and case-insensitive column matching.

The trip publishers use mixed-case names (``VendorID``, ``Airport_fee``,
``dropOff_datetime``).  Each reader looks at the files' own column names (a
footer read, no data scan), fails on names that clash once lower-cased or on
missing required columns, and then reads the data with the declared types.
The declared schema is expressed in the files' own spelling, so the scan's
column pruning and filter pushdown work as usual; the columns are then
renamed to lower case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tiplens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of one-Parquet-per-table data."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def lowercase_name_map(names: Sequence[str]) -> dict[str, str]:
    """Map lower-case name -> actual name; raise naming any clash."""
    seen: dict[str, list[str]] = {}
    for n in names:
        seen.setdefault(n.lower(), []).append(n)
    clashes = {k: v for k, v in seen.items() if len(v) > 1}
    if clashes:
        detail = "; ".join(f"{k}: {', '.join(v)}" for k, v in sorted(clashes.items()))
        raise ValueError(f"column names clash when lower-cased: {detail}")
    return {k: v[0] for k, v in seen.items()}


def read_with_schema(spark: SparkSession, paths: str | Sequence[str], schema: StructType,
                     required: Sequence[str] = (), what: str = "table") -> DataFrame:
    """Read Parquet ``paths`` with ``schema`` (lower-case names), matching the
    files' columns case-insensitively; output columns are lower case."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    found = lowercase_name_map(spark.read.parquet(*path_list).schema.fieldNames())
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    file_schema = StructType([
        StructField(found.get(f.name, f.name), f.dataType, True) for f in schema.fields
    ])
    df = spark.read.schema(file_schema).parquet(*path_list)
    return df.toDF(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of ``<name>.parquet`` files."""
    return read_with_schema(spark, table_path(data_dir, name), schemas.SCHEMAS[name],
                            schemas.REQUIRED.get(name, ()), what=name)


def read_yellow_trips(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Yellow-taxi trip files -> DataFrame with the declared yellow schema."""
    return read_with_schema(spark, paths, schemas.YELLOW_TRIPS, schemas.REQUIRED["yellow_trips"], "yellow_trips")


def read_green_trips(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Green-taxi trip files -> DataFrame with the declared green schema."""
    return read_with_schema(spark, paths, schemas.GREEN_TRIPS, schemas.REQUIRED["green_trips"], "green_trips")


def read_fhv_trips(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """For-hire vehicle trip files (zone ids stored as doubles)."""
    return read_with_schema(spark, paths, schemas.FHV_TRIPS, schemas.REQUIRED["fhv_trips"], "fhv_trips")


def read_hvfhv_trips(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """High-volume for-hire (app-dispatched) trip files."""
    return read_with_schema(spark, paths, schemas.HVFHV_TRIPS, schemas.REQUIRED["hvfhv_trips"], "hvfhv_trips")


def read_taxi_zones(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return read_with_schema(spark, paths, schemas.TAXI_ZONES, schemas.REQUIRED["taxi_zones"], "taxi_zones")


def read_zone_income(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return read_with_schema(spark, paths, schemas.ZONE_INCOME, schemas.REQUIRED["zone_income"], "zone_income")


def read_weather_hourly(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return read_with_schema(spark, paths, schemas.WEATHER_HOURLY, schemas.REQUIRED["weather_hourly"],
                            "weather_hourly")


def read_holidays(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return read_with_schema(spark, paths, schemas.HOLIDAYS, schemas.REQUIRED["holidays"], "holidays")
