"""Helpers shared by the corpus operators: reading tables, cutting lineage,
numbering rows of groups of any size, and taking a prefix of each group."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiplens.sources.workspace import stored

#: The order key's leading bits that name the ranges summed first when a group's prefix is cut.
PREFIX_BITS = 12


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket in use and the indices of its rows, in their order."""
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    yield from zip(used.tolist(), np.split(order, first[1:]))


def release_memory() -> None:
    """Give memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):  # glibc only
        libc.malloc_trim(0)


def releasing(work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``work`` on batches, after which the worker process, which lives on between tasks, holds no unused memory."""
    @wraps(work)
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from work(batches)
        release_memory()
    return run


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str, few_groups: bool = True) -> DataFrame:
    """``rows`` with a column ``name``: the row's position in its group, gapless from 0.

    Rows are dealt out by ranges of (group, order), so a large group spreads
    over many tasks; a group's first position in each range comes from a table
    with one row per group and range.  That table is broadcast if ``group``
    takes a bounded number of values (``few_groups``); else Spark joins it by its
    size.  ``order`` should have few ties.  ``rows`` is read twice.
    """
    ranged = (rows.repartitionByRange(shuffle_partitions(rows.sparkSession), group, *order)
              .sortWithinPartitions(group, *order)
              .withColumn("_line", F.monotonically_increasing_id()))
    ranged = stored(ranged, "numbered").withColumn("_range", F.shiftright("_line", 33))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(group, "_range").agg(F.min("_line").alias("_first"), F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .select(F.col(group).alias("_group"), F.col("_range").alias("_part"), "_first", "_before"))
    same = (F.col("_range") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group"))
    return (ranged.join(F.broadcast(starts) if few_groups else stored(starts, "group-starts"), same)
            .withColumn(name, F.col("_line") - F.col("_first") + F.col("_before"))
            .drop("_line", "_range", "_group", "_part", "_first", "_before"))


def prefix_cuts(rows: DataFrame, budgets: DataFrame, group: str, order: str, amount: str, budget: str) -> DataFrame:
    """``budgets`` with ``cut``, the order key at which each group's running sum reaches its budget.

    A group's ``rows`` are taken in ascending ``order``, a well-spread long
    from 0 on, until their ``amount`` adds up to the budget: those with
    ``order <= cut``.  The cut is -1 for a budget of nothing, and the largest
    long when the group holds less than its budget.

    Sums per range of the key find the range in which the budget is reached;
    only the rows of that range are then looked at one by one, so no task
    holds a whole group.
    """
    cell = F.shiftright(F.col(order), 63 - PREFIX_BITS)
    so_far = Window.partitionBy("_group").orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = (rows.groupBy(F.col(group).alias("_group"), cell.alias("_cell")).agg(F.sum(amount).alias("_amount"))
             .withColumn("_after", F.sum("_amount").over(so_far)))
    wanted = budgets.select(F.col(group).alias("_group"), F.col(budget).alias("_budget")).where("_budget > 0")
    reached = (cells.join(wanted, "_group").where("_after >= _budget")
               .groupBy("_group").agg(F.min(F.struct("_cell", (F.col("_budget") - F.col("_after") + F.col("_amount")).alias("_rest"))).alias("_at"))
               .select("_group", "_at._cell", "_at._rest"))
    by_key = Window.partitionBy("_group").orderBy("_key")
    cuts = (rows.select(F.col(group).alias("_group"), cell.alias("_cell"), F.col(order).alias("_key"), F.col(amount).alias("_amount"))
            .join(reached, ["_group", "_cell"])
            .withColumn("_after", F.sum("_amount").over(by_key)).where("_after >= _rest")
            .groupBy("_group").agg(F.min("_key").alias("cut")))
    return (budgets.join(cuts, F.col(group) == F.col("_group"), "left").drop("_group")
            .withColumn("cut", F.when(F.col(budget) > 0, F.coalesce("cut", F.lit(2**63 - 1))).otherwise(F.lit(-1))))


def order_key(*parts: Column | str) -> Column:
    """A well-spread long from 0 on, the same for the same values."""
    return F.xxhash64(*parts).bitwiseAND(F.lit(2**63 - 1))
