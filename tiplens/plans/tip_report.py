"""The monthly tip report, kept current as trip files arrive.

Each load adds its new rows to one table of checked trips, split into clean
ones and rejects by the rule they break.  Then only the months that received
clean trips are summed up again.  A load counts as finished once its months are
renewed; one that was stopped runs again and replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tiplens.functions.clock import month_start
from tiplens.functions.labels import payment_label
from tiplens.operators.cleaning import reject_reason
from tiplens.operators.lookups import lookup_join, zone_boroughs
from tiplens.operators.sampling import file_pieces
from tiplens.plans import sql_text as q
from tiplens.plans.common import raw_yellow
from tiplens.sources.arrivals import add_new_rows, batch_schema, months_with_rows, rows_so_far
from tiplens.sources.readers import read_table
from tiplens.sources.schemas import YELLOW_TRIPS
from tiplens.sources.sinks import write_table
from tiplens.sources.workspace import scratch_path

PICKUP = "tpep_pickup_datetime"
CLEAN = "clean"
CHECKED_TRIPS = batch_schema(StructType([*YELLOW_TRIPS.fields, StructField("outcome", StringType())]))
REPORT = "month date, borough string, payment_type string, trip_count bigint, avg_fare double, avg_tip double, tip_share double"


def checked_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct trip that arrived, with ``outcome``: ``clean``, or the first rule it breaks."""
    return rows_so_far(spark, f"{root}/trips", CHECKED_TRIPS)


def tip_report(spark: SparkSession, root: str) -> DataFrame:
    """The report as it stands."""
    return rows_so_far(spark, f"{root}/report", f"{REPORT}, pickup_month int").drop("pickup_month")


def add_load(spark: SparkSession, trips: DataFrame, zones: DataFrame, root: str, load: int) -> None:
    """Take in the trips of one load and renew the report's months that they change; a finished load is left alone."""
    if not rows_so_far(spark, f"{root}/loads", "load bigint").where(F.col("load") == load).isEmpty():
        return
    outcome = F.coalesce(reject_reason(), F.lit(CLEAN))
    add_new_rows(trips.withColumn("outcome", outcome), f"{root}/trips", load, PICKUP, split_by=["outcome"])
    months = months_with_rows(rows_so_far(spark, f"{root}/trips/batch_id={load}/outcome={CLEAN}", CHECKED_TRIPS))
    if months:
        clean = checked_trips(spark, root).where(F.col("outcome") == CLEAN)
        trips_of_months = lookup_join(clean.where(F.col("pickup_month").isin(months)), zone_boroughs(zones).withColumnRenamed("locationid", "pulocationid"), "pulocationid")
        report = trips_of_months.groupBy("pickup_month", month_start(PICKUP).alias("month"), "borough", payment_label("payment_type").alias("payment_type")).agg(
            F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare"), F.avg("tip_amount").alias("avg_tip"),
            F.try_divide(F.sum("tip_amount") * 100, F.sum("fare_amount")).alias("tip_share"))
        write_table(report.hint("rebalance", "pickup_month"), f"{root}/report", partition_by=["pickup_month"], mode="overwrite", dynamic=True)
    write_table(spark.range(load, load + 1).toDF("load"), f"{root}/loads", mode="append")


def refresh_tip_report(spark: SparkSession, data_dir: str, loads: int = 12, root: str | None = None) -> DataFrame:
    """Take in the yellow trips in ``loads`` consecutive pieces and return the report.

    Copies count once, also across loads, and late trips change the months they
    belong to.  With the ``root`` of an earlier, stopped run the work goes on
    where it ended.
    """
    root, zones = root or scratch_path(spark, "tip-report"), read_table(spark, data_dir, "taxi_zones")
    for load, trips in enumerate(file_pieces(raw_yellow(spark, data_dir), loads)):
        add_load(spark, trips, zones, root, load)
    return tip_report(spark, root)


# DuckDB SQL stating the report once every trip has arrived.
TIP_REPORT_SQL = f"""WITH t AS (SELECT DISTINCT * FROM {q.CLEAN_YELLOW}),
b AS (SELECT locationid, min(lower(trim(borough))) AS borough FROM taxi_zones GROUP BY locationid)
SELECT {q.month(PICKUP)} AS month, borough, {q.payment_label()} AS payment_type, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip, CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) * 100 END AS tip_share
FROM t LEFT JOIN b ON locationid = pulocationid GROUP BY ALL"""
