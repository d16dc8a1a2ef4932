"""Quantiles, caps, box-plot numbers, histograms and grids, all in Spark.

Exact quantiles use Spark's ``percentile`` aggregate, which keeps one
counter per distinct value and merges partial states across partitions, so
memory per group is bounded by the number of distinct values (at most 25,001
for cent amounts within the cleaning caps), not by the number of rows.  For
columns with unbounded distinct values use the ``approx_*`` variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiplens.functions.ratios import clip_upper

#: Copies of a counted value that are written out at a time.
COPY_CHUNK = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_quantile(value: Column | str, q: float | Sequence[float]) -> Column:
    """Exact quantile(s), linearly interpolated at position q*(n-1)."""
    return F.percentile(_col(value), list(q) if not isinstance(q, float) else q)


def approx_quantile(value: Column | str, q: float | Sequence[float], accuracy: int = 10_000) -> Column:
    """Approximate quantile(s) with rank error about 1/accuracy."""
    return F.percentile_approx(_col(value), list(q) if not isinstance(q, float) else q, accuracy)


def tip_quantile(df: DataFrame, q: float = 0.99, col: str = "tip_amount") -> DataFrame:
    """One row: ``q`` and the exact quantile of ``col`` (NULL for no rows)."""
    return df.agg(F.lit(float(q)).alias("q"), F.percentile(col, q).alias("tip_quantile"))


def clip_at_quantile(df: DataFrame, col: str = "tip_amount", q: float = 0.99) -> DataFrame:
    """Cap ``col`` at its own ``q`` quantile over ``df``, keeping every row.

    The quantile is a scalar subquery: computed once, then used by a plain
    projection over the rows.
    """
    cap = df.agg(F.percentile(col, q)).scalar()
    return df.withColumn(col, clip_upper(col, cap))


def _fenced_values(df: DataFrame, group: str, value: Column, whisker: float) -> DataFrame:
    """Each distinct value ``_v`` of a group with its rows ``_n`` and the group's quartiles ``_q`` and fences.

    The rows are counted per group and value first; the window then runs over
    those counts, as many as the group has distinct values."""
    counts = df.groupBy(group, value.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    quartiles = F.percentile("_v", [0.25, 0.5, 0.75], F.col("_n")).over(Window.partitionBy(group))
    reach = F.lit(whisker) * (F.col("_q")[2] - F.col("_q")[0])
    return counts.withColumn("_q", quartiles).withColumns({"_low": F.col("_q")[0] - reach, "_high": F.col("_q")[2] + reach})


def box_stats(df: DataFrame, group: str, value_col: str, cap: float | None = None,
              whisker: float = 1.5) -> DataFrame:
    """Box-plot numbers per group: quartiles, whiskers and counts, in one pass over the rows.

    Whiskers reach the furthest values within ``whisker`` x IQR of the box and
    never end inside it.  A value is an outlier exactly when it lies outside
    the whiskers.
    """
    c = clip_upper(value_col, cap) if cap is not None else F.col(value_col)
    v, low, high = F.col("_v"), F.col("_low"), F.col("_high")
    return _fenced_values(df, group, c, whisker).groupBy(group).agg(
        F.sum("_n").alias("n_trips"), F.first("_q").alias("_q"),
        F.min(F.when(v >= low, v)).alias("_lo"), F.max(F.when(v <= high, v)).alias("_hi"),
        F.sum(F.when((v < low) | (v > high), F.col("_n")).otherwise(0)).alias("n_outliers"),
    ).select(
        group, "n_trips", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        F.least(F.col("_lo"), F.col("_q")[0]).alias("lower_whisker"),
        F.greatest(F.col("_hi"), F.col("_q")[2]).alias("upper_whisker"),
        "n_outliers",
    )


def repeat_rows(counts: DataFrame, count_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Each row of ``counts`` as often as ``count_col`` says, without that column.

    A count is first cut into chunks, which are dealt out over all tasks, so
    neither an array nor a task grows with the copies of one value."""
    n, first = F.col(count_col), F.col("_first")
    chunks = counts.where(n > 0).withColumn("_first", F.explode(F.sequence(F.lit(1).cast("long"), n, F.lit(chunk).cast("long"))))
    spread = chunks.repartition(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.withColumn("_copy", F.explode(F.sequence(first, F.least(n, first + (chunk - 1))))).drop(count_col, "_first", "_copy")


def box_outliers(df: DataFrame, group: str, value_col: str, cap: float | None = None,
                 whisker: float = 1.5) -> DataFrame:
    """The rows drawn beyond the whiskers, with the (capped) value.

    Rows with the same value are alike here, so each distinct value is repeated
    as often as it was counted."""
    c = clip_upper(value_col, cap) if cap is not None else F.col(value_col)
    beyond = _fenced_values(df, group, c, whisker).where((F.col("_v") < F.col("_low")) | (F.col("_v") > F.col("_high")))
    return repeat_rows(beyond.select(group, F.col("_v").alias(value_col), "_n"), "_n")


def capped_histogram(df: DataFrame, group: str, value_col: str, top: float = 15.0) -> DataFrame:
    """Counts per group and whole-unit bin of the value, values at or above
    ``top`` in the top bin, with each bin's share of its group."""
    binned = df.groupBy(group, F.floor(F.least(F.col(value_col), F.lit(float(top)))).cast("int").alias("bin")) \
        .agg(F.count(F.lit(1)).alias("trip_count"))
    per_group = Window.partitionBy(group)
    return binned.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(per_group))


def scatter_grid(df: DataFrame, x_col: str, y_col: str, z_col: str, x_step: float = 1.0,
                 y_step: float = 5.0, z_cap: float = 15.0) -> DataFrame:
    """Count and mean capped z per (x, y) cell: a scatter chart for any size."""
    return df.groupBy(
        F.floor(F.col(x_col) / F.lit(float(x_step))).cast("long").alias("distance_bin"),
        F.floor(F.col(y_col) / F.lit(float(y_step))).cast("long").alias("fare_bin"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(F.least(F.col(z_col), F.lit(float(z_cap)))).alias("avg_capped_tip"),
    )
