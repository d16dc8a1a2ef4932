"""Streaming trip jobs over a folder where trip Parquet files arrive.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Outputs are written so that a micro-batch
replayed after a failure replaces its own earlier output instead of adding
to it:

* row outputs (prepared, clean, quarantined trips) are partitioned by
  ``batch_id`` and each batch overwrites only its own partition;
  ``compact_batches`` merges the small files of past batches into larger
  ones that reads take instead;
* the de-duplicated trips are compared with what earlier batches wrote, and
  each batch overwrites only its own partitions;
* running aggregates write the rows each batch changed into a change log
  partitioned by ``batch_id``; the current table keeps, per key, the row of
  the latest batch (``current_table``).  Late rows update their old hour
  without rewriting the whole table, and ``compact_changes`` writes a
  snapshot so that reads skip the change partitions it covers.

Pickup times come from meters whose clocks are sometimes years off, so an
event-time watermark on raw pickups would jump ahead and drop good rows.
Jobs that must count every late row therefore keep their state without a
watermark (the state is bounded by hours x zones); only
``windowed_pickups_with_watermark`` uses one, after removing pickups outside
the covered span.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiplens import presets
from tiplens.functions.clock import hour_start
from tiplens.operators.cleaning import with_reject_reason
from tiplens.operators.enrich import enrich_trips
from tiplens.operators.summaries import tip_measures
from tiplens.sources import schemas
from tiplens.sources.arrivals import add_new_rows

BATCH_COL = "batch_id"

YELLOW_PICKUP = "tpep_pickup_datetime"


def read_trip_stream(spark: SparkSession, source: str, schema=schemas.YELLOW_TRIPS,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``source`` (a folder, searched
    recursively, or a glob) with a declared schema.  Column names in the
    files may be in any case (the Parquet reader matches them
    case-insensitively); output names are lower case."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``<path>/batch_id=<id>``,
    replacing whatever an earlier attempt of the same batch wrote."""
    (df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def _merge_index(path: str) -> str:
    # Names starting with "_" are skipped by partition discovery, so merged
    # folders never show up as rows of the batch-partitioned table itself.
    return f"{path}/_merged/_index"


def _merged_parts(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """The committed merged folders of a row output and the last batch id
    they cover (-1 when there are none).  The index has one row per merge
    run, not per batch or row, so it is small enough to read on the driver."""
    try:
        entries = spark.read.parquet(_merge_index(path)).select("path", "upto").collect()
    except AnalysisException:
        return [], -1
    return [e.path for e in entries], max((int(e.upto) for e in entries), default=-1)


def read_batches(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """All rows written by ``write_batch_partition`` (without the batch id):
    the merged folders of ``compact_batches`` plus the batch partitions after
    them, which partition pruning reads alone."""
    path = path.rstrip("/")
    merged, upto = _merged_parts(spark, path)
    rows = spark.read.parquet(path)
    if not merged:
        return rows.select(*columns)
    later = rows.where(F.col(BATCH_COL) > F.lit(upto)).select(*columns)
    return spark.read.parquet(*merged).select(*columns).unionByName(later)


def compact_batches(spark: SparkSession, path: str, upto: int | None = None) -> int | None:
    """Merge the batch partitions written since the last merge (up to batch
    ``upto``, default all) into one new folder of larger files, and record it
    in the merge index so that reads take it instead of those partitions.

    A long-running stream writes a few small files per micro-batch; reading
    them back pays one file open each.  The merge is one scan and one write
    with no shuffle: the scan packs small files into read partitions of up
    to ``spark.sql.files.maxPartitionBytes``, and each becomes one output
    file.  A merged folder counts only once indexed, so an interrupted merge
    is ignored.  Nothing is deleted.  While the stream runs, pass the last
    batch it has finished as ``upto`` (``jobs.finished_batch``).  Returns the last batch id
    merged (None when nothing has been written)."""
    path = path.rstrip("/")
    _, done = _merged_parts(spark, path)
    pending = spark.read.parquet(path).where(F.col(BATCH_COL) > F.lit(done))
    if upto is not None:
        pending = pending.where(F.col(BATCH_COL) <= F.lit(int(upto)))
    top = pending.agg(F.max(BATCH_COL)).first()[0]
    if top is None:
        return done if done >= 0 else None
    target = f"{path}/_merged/upto={int(top)}-{uuid.uuid4().hex}"
    pending.where(F.col(BATCH_COL) <= F.lit(int(top))).write.mode("errorifexists").parquet(target)
    entry = spark.createDataFrame([(done, int(top), target)], "after bigint, upto bigint, path string")
    entry.coalesce(1).write.mode("append").parquet(_merge_index(path))
    return int(top)


def _snapshot_index(out_dir: str) -> str:
    return f"{out_dir}/snapshots/_index"


def _latest_snapshot(spark: SparkSession, out_dir: str) -> tuple[str, int] | None:
    """The newest committed snapshot (its folder and the last batch id it
    covers) from the snapshot index table, or None."""
    try:
        index = spark.read.parquet(_snapshot_index(out_dir))
    except AnalysisException:
        return None
    row = index.agg(F.max_by("path", "upto").alias("path"), F.max("upto").alias("upto")).first()
    if row is None or row.upto is None:
        return None
    return row.path, int(row.upto)


def current_table(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str],
                  with_batch: bool = False) -> DataFrame:
    """The current value per key of a running aggregate: the latest snapshot
    (if any) plus the change-log partitions written after it, which
    partition pruning reads alone."""
    out = out_dir.rstrip("/")
    changes = spark.read.parquet(f"{out}/changes").select(*keys, *values, BATCH_COL)
    snap = _latest_snapshot(spark, out)
    if snap is not None:
        snap_path, upto = snap
        changes = spark.read.parquet(snap_path).select(*keys, *values, BATCH_COL).unionByName(
            changes.where(F.col(BATCH_COL) > F.lit(upto)))
    latest = F.max_by(F.struct(*values, BATCH_COL), F.col(BATCH_COL)).alias("_v")
    picked = changes.groupBy(*keys).agg(latest)
    extra = [F.col(f"_v.{BATCH_COL}").alias(BATCH_COL)] if with_batch else []
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], *extra)


def compact_changes(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str]) -> int | None:
    """Write the current table as a new snapshot folder and record it in the
    snapshot index, so later reads skip the change-log partitions it covers.
    A snapshot counts only once indexed, so an interrupted compaction is
    simply ignored.  Nothing is deleted; returns the last batch id covered
    (None when there is nothing)."""
    out = out_dir.rstrip("/")
    current = current_table(spark, out, keys, values, with_batch=True)
    top = current.agg(F.max(BATCH_COL)).first()[0]
    if top is None:
        return None
    snap = _latest_snapshot(spark, out)
    if snap is not None and snap[1] >= top:
        return snap[1]
    path = f"{out}/snapshots/upto={int(top)}-{uuid.uuid4().hex}"
    current.write.mode("errorifexists").parquet(path)
    entry = spark.createDataFrame([(int(top), path)], "upto bigint, path string")
    entry.coalesce(1).write.mode("append").parquet(_snapshot_index(out))
    return int(top)


def _start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str,
           trigger_once: bool, name: str | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start() if trigger_once else writer.start()


def route_trips(trips: DataFrame, out_dir: str, checkpoint: str, enrich: bool = True,
                trigger_once: bool = True) -> StreamingQuery:
    """Route each arriving trip to ``<out_dir>/clean`` (labelled and enriched
    when ``enrich``) or to ``<out_dir>/quarantine`` with the first rule it
    breaks.  Each batch's tagged rows are computed once (persisted for the
    two writes) and every row lands in exactly one output."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = with_reject_reason(batch).persist()
        try:
            clean = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
            write_batch_partition(enrich_trips(clean) if enrich else clean, f"{out}/clean", batch_id)
            write_batch_partition(tagged.where(F.col("reject_reason").isNotNull()), f"{out}/quarantine",
                                  batch_id)
        finally:
            tagged.unpersist()

    return _start(trips, checkpoint, handle, "append", trigger_once, None)


def running_tip_summary(prepared: DataFrame, out_dir: str, checkpoint: str, keys: Sequence[str],
                        trigger_once: bool = True) -> StreamingQuery:
    """Keep the tip summary per ``keys`` of the arriving prepared trips.

    The aggregation state (count, sums and moments per group) lives in the
    state store; after each batch the groups it changed go to the change log
    ``<out_dir>/changes``."""
    agg = prepared.groupBy(*keys).agg(*tip_measures())
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, f"{out}/changes", batch_id)

    return _start(agg, checkpoint, handle, "update", trigger_once, None)


def running_counts(keyed: DataFrame, keys: Sequence[str], out_dir: str, checkpoint: str,
                   count_col: str = "pickups", trigger_once: bool = True) -> StreamingQuery:
    """Keep row counts per ``keys``; changed counts go to ``<out_dir>/changes``."""
    agg = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, f"{out}/changes", batch_id)

    return _start(agg, checkpoint, handle, "update", trigger_once, None)


def dedupe_stream(trips: DataFrame, out_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Pass each distinct trip row on once, dropping copies however late.

    Each batch is compared with the months of the table it belongs to
    (``arrivals.add_new_rows``), so the stream keeps no state, and what was
    seen survives restarts because it is the table itself.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_new_rows(batch, out_path, batch_id, YELLOW_PICKUP)

    return _start(trips, checkpoint, handle, "append", trigger_once, None)


def in_span(pickup: str = YELLOW_PICKUP, span: tuple[str, str] = (presets.SPAN_START, presets.SPAN_END)) -> F.Column:
    p = F.col(pickup)
    return F.coalesce((p >= F.lit(span[0]).cast("timestamp_ntz")) & (p < F.lit(span[1]).cast("timestamp_ntz")), F.lit(False))


def hourly_pickups(trips: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """(hour_start, pulocationid) of each arriving trip."""
    return trips.select(hour_start(pickup).alias("hour_start"), "pulocationid")


def windowed_pickups(trips: DataFrame, watermark: str = "1 day", pickup: str = YELLOW_PICKUP,
                     span: tuple[str, str] = (presets.SPAN_START, presets.SPAN_END)) -> DataFrame:
    """Hourly pickups per zone with an event-time watermark.

    Every row less late than ``watermark`` (behind the latest pickup seen)
    is counted in its hour; hours that fall behind the watermark leave the
    state store, so the state holds about a day of hours per zone however
    long the stream runs.  As with any Spark watermark, rows later than it
    may still be counted while their hour is in the state, and are dropped
    once it has left.

    Pickups outside ``span`` are left out, as one wrong-year clock would
    otherwise move the watermark years ahead; ``write_rejects`` keeps them."""
    # Watermarks need a zoned timestamp: read the wall-clock pickup as UTC,
    # so its hour windows are the wall-clock hours whatever the session zone.
    # The zone-less hour is carried along as the output key; it never splits
    # a window, as both name the same hour.
    event_time = F.timestamp_seconds(F.unix_timestamp(F.col(pickup)))
    timed = trips.where(in_span(pickup, span)).select(event_time.alias("event_time"), hour_start(pickup).alias("hour_start"),
                                                "pulocationid")
    windows = timed.withWatermark("event_time", watermark).groupBy(
        F.window("event_time", "1 hour").alias("w"), "hour_start", "pulocationid").agg(
        F.count(F.lit(1)).alias("pickups"))
    return windows.select("hour_start", "pulocationid", "pickups")


def windowed_counts(windows: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, f"{out}/changes", batch_id)

    return _start(windows, checkpoint, handle, "update", trigger_once, None)


def write_rejects(trips: DataFrame, out_dir: str, checkpoint: str, span: tuple[str, str],
                  pickup: str = YELLOW_PICKUP, trigger_once: bool = True) -> StreamingQuery:
    """Arriving trips whose pickup is NULL or outside ``span``, to ``<out_dir>/rejects``."""
    rejects = f"{out_dir.rstrip('/')}/rejects"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, rejects, batch_id)

    return _start(trips.where(~in_span(pickup, span)), checkpoint, handle, "append", trigger_once, None)


def prepared_stream(trips: DataFrame) -> DataFrame:
    """Clean, labelled and enriched trips, row by row (no state)."""
    from tiplens.operators.cleaning import clean_trips

    return enrich_trips(clean_trips(trips))
