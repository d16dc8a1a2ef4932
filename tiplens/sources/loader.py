"""Idempotent, resumable month-by-month loads into a month-partitioned table.

All pending months are written in one scan with dynamic partition overwrite,
so loading a month again replaces exactly that month's partition and never adds
copies.  A month that has become empty is replaced by an empty partition.
After the write commits, the marker table ``<root>/_loaded`` records
the months; a resumed run skips months already marked, and months interrupted
before their markers are simply loaded again.

Rows whose pickup falls outside the covered span, or is NULL, go to a reject
table instead, under ``<root>/_rejects``: each load writes all of them to a
folder of its own, and ``rejected_rows`` reads the latest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tiplens import presets
from tiplens.functions.clock import month_start
from tiplens.sources.sinks import write_table


def _in_span(pickup: str) -> F.Column:
    p = F.col(pickup)
    return (p >= F.lit(presets.SPAN_START).cast("timestamp_ntz")) & (p < F.lit(presets.SPAN_END).cast("timestamp_ntz"))


def span_months(start: str = presets.SPAN_START, end: str = presets.SPAN_END) -> list[str]:
    """First days of the months in [start, end), as 'YYYY-MM-01' text."""
    y, m = int(start[:4]), int(start[5:7])
    ey, em = int(end[:4]), int(end[5:7])
    out = []
    while (y, m) < (ey, em):
        out.append(f"{y:04d}-{m:02d}-01")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _marker_path(root: str) -> str:
    return f"{root}/_loaded"


def loaded_months(spark: SparkSession, root: str) -> set[str]:
    """Months whose load has committed, from the marker table (one row per
    committed month; at most one row per month of the span is read)."""
    try:
        rows = spark.read.parquet(_marker_path(root)).select("month").distinct().collect()
    except AnalysisException:
        return set()
    return {r.month for r in rows}


def _mark_loaded(spark: SparkSession, root: str, months: list[str]) -> None:
    """Append the committed months to the marker table."""
    marks = spark.createDataFrame([(m,) for m in months], "month string")
    marks.coalesce(1).write.mode("append").parquet(_marker_path(root))


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """The loaded trips with ``pickup_month``."""
    return spark.read.parquet(root).withColumn("pickup_month", F.col("pickup_month").cast("date"))


def _reject_loads(spark: SparkSession, root: str) -> int:
    try:
        return (spark.read.parquet(f"{root}/_rejects").agg(F.max("load")).first()[0] or 0)
    except AnalysisException:
        return 0


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows outside the covered span or without a pickup time, as of the latest load."""
    kept = spark.read.parquet(f"{root}/_rejects").where(F.col("load") == _reject_loads(spark, root))
    return kept.where("not is_header").drop("load", "is_header")


def load_months(spark: SparkSession, raw: DataFrame, root: str, months: list[str] | None = None,
                pickup: str = "tpep_pickup_datetime", reload: bool = False) -> DataFrame:
    """Load ``months`` (default: every month of the span) and return the loaded table.

    Months loaded before are skipped unless ``reload`` is set.  One scan writes
    all pending months and one more the rejects.
    """
    root = root.rstrip("/")
    wanted = span_months() if months is None else list(months)
    done = set() if reload else loaded_months(spark, root)
    pending = [m for m in wanted if m not in done]
    if pending:
        month = month_start(pickup)
        rows = raw.where(_in_span(pickup) & month.isin([F.lit(m).cast("date") for m in pending])).withColumn("pickup_month", month)
        write_table(rows, root, partition_by=["pickup_month"], mode="overwrite", dynamic=True)
        emptied = set(pending) & loaded_months(spark, root)
        if emptied:
            emptied -= {str(r.pickup_month) for r in rows.select("pickup_month").distinct().collect()}
        for m in sorted(emptied):
            write_table(raw.limit(0), f"{root}/pickup_month={m}", mode="overwrite")
        rejects = raw.where(~F.coalesce(_in_span(pickup), F.lit(False))).withColumn("is_header", F.lit(False))
        header = spark.createDataFrame([(True,)], "is_header boolean")
        write_table(rejects.unionByName(header, allowMissingColumns=True).withColumn("load", F.lit(_reject_loads(spark, root) + 1)),
                    f"{root}/_rejects", partition_by=["load"], mode="append")
        _mark_loaded(spark, root, pending)
    schema = StructType([*raw.schema.fields, StructField("pickup_month", DateType())])
    return spark.read.schema(schema).parquet(root)
