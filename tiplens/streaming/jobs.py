"""Streaming jobs over a folder of arriving yellow trip files.

Each ``run_*`` function starts a stream from ``source`` into ``out_dir``
with its progress under ``checkpoint``.  With ``trigger_once`` it processes
everything that has arrived and stops (``availableNow``), which suits
scheduled runs; otherwise it keeps running.  Running it again with the same
folders resumes from the saved progress.  The ``stream_*`` functions run a
job over a data folder's yellow trips into a fresh folder under the
session's checkpoint root and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiplens import presets
from tiplens.plans import sql_text as _q
from tiplens.sources.arrivals import batch_schema, rows_so_far
from tiplens.sources.schemas import YELLOW_TRIPS
from tiplens.sources.workspace import scratch_path
from tiplens.streaming import trips as st

RIDE_TIME_PAYMENT = ("category_ride_time", "payment_type")
SUMMARY_VALUES = ("avg_tip", "trip_count", "std_dev_tip_amt", "avg_trip_dist")
RAW_COLUMNS = tuple(YELLOW_TRIPS.fieldNames())
PICKUP_KEYS = ("hour_start", "pulocationid")


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_prepare(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger_once: bool = True,
                max_files_per_trigger: int | None = None):
    """Prepared trips to ``<out_dir>/clean``, failing rows to ``<out_dir>/quarantine``."""
    trips = st.read_trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return st.route_trips(trips, out_dir, checkpoint, enrich=True, trigger_once=trigger_once)


def run_validate(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger_once: bool = True,
                 max_files_per_trigger: int | None = None):
    """Clean trips as received to ``<out_dir>/clean``, failing rows to ``<out_dir>/quarantine``."""
    trips = st.read_trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return st.route_trips(trips, out_dir, checkpoint, enrich=False, trigger_once=trigger_once)


def run_tip_summary(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger_once: bool = True,
                    max_files_per_trigger: int | None = None):
    trips = st.read_trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return st.running_tip_summary(st.prepared_stream(trips), out_dir, checkpoint, RIDE_TIME_PAYMENT,
                                  trigger_once=trigger_once)


def run_hourly_pickups(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       trigger_once: bool = True, max_files_per_trigger: int | None = None):
    trips = st.read_trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return st.running_counts(st.hourly_pickups(trips), ("hour_start", "pulocationid"), out_dir, checkpoint,
                             trigger_once=trigger_once)


def run_dedupe(spark: SparkSession, source: str, out_path: str, checkpoint: str, trigger_once: bool = True,
               max_files_per_trigger: int | None = None):
    """Each distinct row once to ``out_path``; see ``trips.dedupe_stream``."""
    trips = st.read_trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return st.dedupe_stream(trips, out_path, checkpoint, trigger_once=trigger_once)


def run_windowed_pickups(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         watermark: str = "1 day", trigger_once: bool = True,
                         max_files_per_trigger: int | None = None,
                         span: tuple[str, str] = (presets.SPAN_START, presets.SPAN_END)):
    """Hourly pickups per zone of trips within ``span``; give a live stream a span that reaches past today."""
    trips = st.read_trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return st.windowed_counts(st.windowed_pickups(trips, watermark, span=span), out_dir, checkpoint,
                              trigger_once=trigger_once)


def run_out_of_span(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger_once: bool = True,
                    span: tuple[str, str] = (presets.SPAN_START, presets.SPAN_END)):
    """The trips that ``run_windowed_pickups`` leaves out, to ``<out_dir>/rejects``."""
    return st.write_rejects(st.read_trip_stream(spark, source), out_dir, checkpoint, span, trigger_once=trigger_once)


def out_of_span_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return st.read_batches(spark, f"{out_dir.rstrip('/')}/rejects", RAW_COLUMNS)


def prepared_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The prepared trips a ``run_prepare`` stream has written."""
    from tiplens.operators.enrich import enrich_trips

    cols = enrich_trips(spark.createDataFrame([], YELLOW_TRIPS)).columns
    return st.read_batches(spark, f"{out_dir.rstrip('/')}/clean", cols)


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return st.read_batches(spark, f"{out_dir.rstrip('/')}/clean", RAW_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return st.read_batches(spark, f"{out_dir.rstrip('/')}/quarantine", RAW_COLUMNS + ("reject_reason",))


def tip_summary_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current ride-time by payment tip summary a ``run_tip_summary`` stream keeps."""
    return st.current_table(spark, out_dir, RIDE_TIME_PAYMENT, SUMMARY_VALUES)


def pickup_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current pickups per hour and zone an hourly-pickups stream keeps."""
    return st.current_table(spark, out_dir, PICKUP_KEYS, ("pickups",))


def finished_batch(query) -> int:
    """The last micro-batch ``query`` has completed (-1 before the first).
    A stream reports progress only after a batch's output is written, so
    batches up to this one are safe to merge while the stream runs."""
    progress = query.lastProgress
    return -1 if progress is None else int(progress["batchId"])


def compact_routed_trips(spark: SparkSession, out_dir: str, upto: int | None = None,
                         query=None) -> dict[str, int | None]:
    """Merge the small per-batch files of a prepare or validate stream's
    clean and quarantine tables; returns the last batch merged of each.
    Pass the running ``query`` (or an ``upto``) to merge only the batches it
    has finished."""
    if query is not None:
        done = finished_batch(query)
        upto = done if upto is None else min(upto, done)
    out = out_dir.rstrip("/")
    return {part: st.compact_batches(spark, f"{out}/{part}", upto) for part in ("clean", "quarantine")}


def compact_pickup_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot the hourly pickup counts so later reads skip older changes."""
    return st.compact_changes(spark, out_dir, PICKUP_KEYS, ("pickups",))


def arriving_files(data_dir: str, name: str) -> str:
    """A glob of the Parquet files of table ``name`` in ``data_dir``:
    ``<name>*.parquet`` matches one file, a folder of part files or a series
    of monthly files named with that prefix."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the yellow trips through cleaning, labelling and enrichment;
    returns the prepared trips table."""
    out, ckpt = _folders(spark, "stream_prepared_trips")
    _finish(run_prepare(spark, arriving_files(data_dir, "yellow_trips"), out, ckpt))
    return prepared_table(spark, out)


def stream_validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the yellow trips into a clean table and a quarantine; returns
    the quarantine with each row's first failing rule."""
    out, ckpt = _folders(spark, "stream_validated_trips")
    _finish(run_validate(spark, arriving_files(data_dir, "yellow_trips"), out, ckpt))
    return quarantine_table(spark, out)


def stream_tips_by_ride_time_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride-time by payment tip summary kept up to date by a stream."""
    out, ckpt = _folders(spark, "stream_tip_summary")
    _finish(run_tip_summary(spark, arriving_files(data_dir, "yellow_trips"), out, ckpt))
    return tip_summary_table(spark, out)


def stream_hourly_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and clock hour from a stream, late rows included."""
    out, ckpt = _folders(spark, "stream_hourly_pickups")
    _finish(run_hourly_pickups(spark, arriving_files(data_dir, "yellow_trips"), out, ckpt))
    return pickup_counts_table(spark, out)


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct yellow trip row once, as passed on by the dedupe stream."""
    out, ckpt = _folders(spark, "stream_deduplicated_trips")
    _finish(run_dedupe(spark, arriving_files(data_dir, "yellow_trips"), out, ckpt))
    return rows_so_far(spark, out, batch_schema(YELLOW_TRIPS)).select(*RAW_COLUMNS)


def stream_windowed_pickups_with_watermark(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Hourly pickups per zone from a stream over ``source``, with a one-day watermark.

    A batch takes the next ``files_per_batch`` files in the order they arrived.
    Trips outside the span go to a reject table.
    """
    out, ckpt = _folders(spark, "stream_windowed_pickups")
    _finish(run_windowed_pickups(spark, source, out, ckpt, max_files_per_trigger=files_per_batch))
    _finish(run_out_of_span(spark, source, out, f"{ckpt}-rejects"))
    return pickup_counts_table(spark, out)


# DuckDB SQL stating the final tables of the streams once every row has
# arrived, over the same tables.

STREAM_HOURLY_ZONE_PICKUPS_SQL = f"""SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, pulocationid,
    count(*) AS pickups FROM {_q.YELLOW} GROUP BY ALL"""

STREAM_DEDUPED_TRIPS_SQL = f"SELECT DISTINCT * FROM {_q.YELLOW}"
