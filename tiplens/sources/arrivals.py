"""Tables that grow batch by batch and hold every distinct row once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tiplens.sources.sinks import write_table

def month_number(ts: str) -> Column:
    """A time's month as a number such as 202405; 0 for a NULL."""
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(0))


def rows_so_far(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def batch_schema(rows: StructType) -> StructType:
    """The schema of a table that ``add_new_rows`` keeps."""
    return StructType([*rows.fields, StructField("batch_id", LongType()), StructField("pickup_month", IntegerType())])


def months_with_rows(part: DataFrame) -> list[int]:
    """The months for which a part of such a table has files, told by their folders; no file is opened."""
    return sorted({int(file.split("/")[-2].removeprefix("pickup_month=")) for file in part.inputFiles()})


def add_new_rows(rows: DataFrame, path: str, batch_id: int, pickup: str, split_by: Sequence[str] = ()) -> None:
    """Add the distinct rows of a batch that no other batch has brought.

    Rows are the same if all columns are, a NULL and a NULL too.  They can only
    have come before in the months that the batch touches, so no other part of
    the table is read, and nothing is remembered between batches.  A batch that
    is written again replaces its own part.  The table is split by batch,
    ``split_by`` and month.
    """
    spark = rows.sparkSession
    months = [r[0] for r in rows.select(month_number(pickup)).distinct().collect()]
    known = rows_so_far(spark, path, batch_schema(rows.schema)).where((F.col("batch_id") != batch_id) & F.col("pickup_month").isin(months))
    both = rows.withColumn("_known", F.lit(False)).unionByName(known.select(*rows.columns, F.lit(True).alias("_known")))
    fresh = both.groupBy(*rows.columns).agg(F.bool_or("_known").alias("_known")).where("NOT _known").drop("_known")  # one shuffle, no sort by every column
    fresh = fresh.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "pickup_month": month_number(pickup)})
    fresh = fresh.hint("rebalance", *split_by, "pickup_month")  # few files per month, large months in several tasks
    write_table(fresh, path, partition_by=["batch_id", *split_by, "pickup_month"], mode="overwrite", dynamic=True)
