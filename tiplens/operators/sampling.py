"""Row caps, cohorts, samples and train/test splits that stay distributed.

An exact, data-dependent limit is usually written ``orderBy().limit(n)`` or
as a global ``row_number()``; both move every candidate row into one task.
Here each row instead gets its position inside its partition
(``monotonically_increasing_id`` minus the partition's base), a tiny table of
per-partition row counts gives each partition's starting offset, and a row is
kept when offset + position is below the limit.  Only the per-partition
counts (one row per input partition) are combined in one place; the rows
themselves never leave their partition.

The input must produce the same rows in the same order each time its
partitions are computed, which holds for Parquet scans and filters over them
(the normal case: these run straight after reading).  Checkpoint an input that
comes out of a shuffle before using these operators on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_tl_part"
_IDX = "_tl_idx"
_OFFSET = "_tl_offset"
_COUNT = "_tl_count"

# What tells the rows of files apart, and the steps in which a sample's share is counted.
# The folder's name is part of it, as monthly folders often hold files of the same name.
FILE_PLACE = ("substring_index(_metadata.file_path, '/', -2)", "_metadata.row_index")
SAMPLE_STEPS = 1_000_000


def with_partition_position(df: DataFrame) -> DataFrame:
    """Append the partition id and each row's 0-based position in it."""
    part = F.spark_partition_id()
    return df.withColumns({
        _PART: part,
        _IDX: F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33),
    })


def _partition_offsets(positioned: DataFrame) -> DataFrame:
    """One row per partition: its row count and the rows before it."""
    counts = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))


def with_global_position(df: DataFrame) -> DataFrame:
    """Append ``_tl_pos``, a dense 0-based row number in partition order,
    without moving rows between partitions."""
    positioned = with_partition_position(df)
    offsets = F.broadcast(_partition_offsets(positioned))  # 16 bytes per input partition
    return (positioned.join(offsets, _PART)
            .withColumn("_tl_pos", F.col(_OFFSET) + F.col(_IDX))
            .drop(_PART, _IDX, _OFFSET))


def _keep_first(df: DataFrame, limit: Column | int) -> DataFrame:
    limit_col = limit if isinstance(limit, Column) else F.lit(int(limit))
    return with_global_position(df).where(F.col("_tl_pos") < limit_col).drop("_tl_pos")


def cap_rows(df: DataFrame, n: int) -> DataFrame:
    """Keep at most ``n`` rows (the first ``n`` in partition order)."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return _keep_first(df, n)


def cap_file_rows(table: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows of a table as read from files, taken file by file in the order of their paths.

    Rows are first counted per file, which reads no column.  Files that are not
    needed are then left out of the scan, and the last one is cut by row index.
    """
    if n <= 0:
        return table.limit(0)
    path, before = F.col("_metadata.file_path"), Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    files = table.groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    last = (files.select("path", (F.lit(n) - F.coalesce(F.sum("rows").over(before), F.lit(0))).alias("left"))
            .where("left > 0").orderBy(F.desc("path")).first())
    if last is None:
        return table
    return table.where((path <= last.path) & ((path < last.path) | (F.col("_metadata.row_index") < last.left)))


def file_pieces(table: DataFrame, pieces: int) -> list[DataFrame]:
    """A table as read from files, cut into consecutive pieces of about the same number of rows.

    Files follow each other by path.  Each piece is a range of (path, row
    index).  The range of paths is also asked for by itself, as only a
    condition on nothing but the path lets a scan skip the files outside.
    """
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    everywhere = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    files = table.groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("rows")).select(
        "path", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(everywhere).alias("all"))
    starts = (files.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))).withColumn("at", F.expr(f"all * piece div {pieces}") - F.col("before"))
              .where("at >= 0 AND at < rows").orderBy("piece").select("path", "at").collect())

    def up_to(place) -> Column:
        return (path < place.path) | ((path == place.path) & (row < place.at))

    def piece(start, end) -> DataFrame:
        rest = table.where(path >= start.path).where(~up_to(start))
        return rest if end is None else rest.where(path <= end.path if end.at else path < end.path).where(up_to(end))

    return [piece(start, end) for start, end in zip(starts, [*starts[1:], None])]


def size_matched_cohort(df: DataFrame, target: Column, baseline: Column) -> DataFrame:
    """Rows matching ``target``, as many as there are rows matching ``baseline``
    (all of them if there are fewer).

    One aggregation over the input counts, per partition, both the target
    rows and the baseline rows; windows over these counts give each partition's
    offset and the size of the cohort.  A second pass keeps the target rows
    whose global position is below that size.
    """
    counts = df.select(F.spark_partition_id().alias(_PART), target.alias("_t"), baseline.alias("_b")).groupBy(
        _PART).agg(F.count_if("_t").alias(_COUNT), F.count_if("_b").alias("_base"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET), F.sum("_base").over(everywhere).alias("_size"))
    positioned = with_partition_position(df.where(target))
    return (positioned.join(F.broadcast(offsets), _PART)
            .where(F.col(_OFFSET) + F.col(_IDX) < F.col("_size"))
            .drop(_PART, _IDX, _OFFSET, "_size"))


def sample_trips(df: DataFrame, fraction: float = 0.1, seed: int = 42, row_id: Sequence[str] = FILE_PLACE) -> DataFrame:
    """Bernoulli sample: each row is kept with probability ``fraction``.

    A seeded hash of ``row_id`` decides.  By default that is the row's file with its
    folder, and its place there, so the same files and seed give the same rows however the
    scan is split.  ``df`` must then come from files with no shuffle in between.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.expr(c) for c in row_id]), F.lit(SAMPLE_STEPS))
    return df.where(draw < F.lit(round(fraction * SAMPLE_STEPS)))


def flag_test_rows(df: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Append ``is_test``: systematic selection in row order.

    Row ``i`` goes to test when ``floor((i+1)*share) > floor(i*share)``, so the
    test share is exact to within one row and the choice never looks at any
    column's value (in particular not at a label).
    """
    at, share = F.col("_tl_pos"), F.lit(test_share)
    return with_global_position(df).withColumn("is_test", F.floor((at + 1) * share) > F.floor(at * share)).drop("_tl_pos")


def split_train_test(df: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, told apart by ``flag_test_rows``."""
    flagged = flag_test_rows(df, test_share)
    return flagged.where("not is_test").drop("is_test"), flagged.where("is_test").drop("is_test")
