"""SQL fragments (DuckDB dialect) stating the trip rules.

The job modules state what several jobs return as SQL built from these
fragments; the tests run that SQL in DuckDB over the same Parquet tables
(registered as views under their table names) and compare it with the Spark
jobs.  DuckDB keeps the stored case of an unaliased column, so every input
is first projected onto lower-case names.
"""

from __future__ import annotations

# Yellow and green trips with lower-case names, values unchanged.
YELLOW = """(SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, RatecodeID AS ratecodeid, store_and_fwd_flag, PULocationID AS pulocationid,
    DOLocationID AS dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee FROM yellow_trips)"""

GREEN = """(SELECT VendorID AS vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
    RatecodeID AS ratecodeid, PULocationID AS pulocationid, DOLocationID AS dolocationid, passenger_count,
    trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
    total_amount, payment_type, trip_type, congestion_surcharge FROM green_trips)"""

YELLOW_COLUMNS = ("vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
                  "ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, "
                  "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, "
                  "airport_fee")

GREEN_COLUMNS = ("vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, "
                 "pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, "
                 "tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, "
                 "trip_type, congestion_surcharge")

# Clean trips: passengers present and non-zero; tip, fare, distance and
# total present, non-negative, not NaN and within their caps.
CLEAN_RULE = """
    passenger_count IS NOT NULL AND passenger_count <> 0
    AND tip_amount IS NOT NULL AND tip_amount >= 0 AND tip_amount <= 100 AND NOT isnan(tip_amount)
    AND fare_amount IS NOT NULL AND fare_amount >= 0 AND fare_amount <= 250 AND NOT isnan(fare_amount)
    AND trip_distance IS NOT NULL AND trip_distance >= 0 AND trip_distance <= 100 AND NOT isnan(trip_distance)
    AND total_amount IS NOT NULL AND total_amount >= 0 AND total_amount <= 300 AND NOT isnan(total_amount)
"""

CLEAN_YELLOW = f"(SELECT * FROM {YELLOW} WHERE {CLEAN_RULE})"
CLEAN_GREEN = f"(SELECT * FROM {GREEN} WHERE {CLEAN_RULE})"

# First failing rule of a raw trip, NULL when clean.
REJECT_REASON = """CASE
    WHEN passenger_count IS NULL OR passenger_count = 0 THEN 'no_passengers'
    WHEN tip_amount IS NULL OR tip_amount < 0 OR fare_amount IS NULL OR fare_amount < 0
        OR trip_distance IS NULL OR trip_distance < 0 OR total_amount IS NULL OR total_amount < 0
        THEN 'negative_or_missing'
    WHEN tip_amount > 100 OR fare_amount > 250 OR trip_distance > 100 OR total_amount > 300
        OR isnan(tip_amount) OR isnan(fare_amount) OR isnan(trip_distance) OR isnan(total_amount)
        THEN 'over_cap'
    END"""


def payment_label(col: str = "payment_type") -> str:
    return f"""CASE {col} WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
        WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
        ELSE 'Other' END"""


def rate_label(col: str = "ratecodeid") -> str:
    return f"""CASE {col} WHEN 1 THEN 'stardard_rate' WHEN 2 THEN 'jfk' WHEN 3 THEN 'newark'
        WHEN 4 THEN 'nassau or westchester' WHEN 5 THEN 'negotiated fare' WHEN 6 THEN 'group ride'
        WHEN 99 THEN 'null/unknown' ELSE 'Other' END"""


def ride_time(ts: str = "tpep_pickup_datetime") -> str:
    m = f"(hour({ts}) * 60 + minute({ts}))"
    d = f"(isodow({ts}) - 1)"
    return f"""CASE
        WHEN {d} BETWEEN 0 AND 4 AND {m} BETWEEN 420 AND 600 THEN 'weekday morning rush hour'
        WHEN {d} BETWEEN 0 AND 4 AND {m} BETWEEN 960 AND 1140 THEN 'weekday afternoon rush hour'
        WHEN {d} BETWEEN 0 AND 4 AND ({m} >= 1320 OR {m} <= 120) THEN 'weekday evening rush hour'
        WHEN {d} IN (5, 6) AND ({m} >= 1080 OR {m} <= 120) THEN 'weekend evening rush hour'
        ELSE 'other' END"""


def round2(expr: str) -> str:
    """Round half away from zero on the shortest decimal text of a double."""
    return f"round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE"


def clock_text(ts: str) -> str:
    """12-hour 'hh:mm AM' text of a timestamp."""
    return f"strftime({ts}, '%I:%M %p')"


def month(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS DATE)"


def minutes(start: str, end: str) -> str:
    return f"(date_diff('second', {start}, {end}) / 60.0)"


TIP_MEASURES = """avg(tip_amount) AS avg_tip, count(*) AS trip_count,
    stddev_samp(tip_amount) AS std_dev_tip_amt, avg(trip_distance) AS avg_trip_dist"""

TIP_SHARE = f"{round2('avg(tip_amount) / nullif(avg(fare_amount), 0) * 100')} AS avg_tip_pct"

TIP_PCT = round2("tip_amount / nullif(fare_amount, 0) * 100")


def prepared(source: str, pickup: str, dropoff: str, columns: str) -> str:
    """Clean trips of ``source`` with labels and derived columns, in the
    order the preparation jobs produce them."""
    cols = columns.replace("payment_type", f"{payment_label()} AS payment_type").replace(
        "ratecodeid", f"{rate_label()} AS ratecodeid")
    return f"""SELECT {cols},
        CAST({pickup} AS DATE) AS trip_date, {clock_text(pickup)} AS start_time,
        {clock_text(dropoff)} AS end_time, dayname({pickup}) AS day,
        {ride_time(pickup)} AS category_ride_time, {TIP_PCT} AS tip_on_fare_pct
    FROM {source}"""


def summary_sql(source: str, *keys: str, tip_share: bool = False) -> str:
    """Tip summary of ``source`` per ``keys`` (each ``expr AS name``)."""
    share = f", {TIP_SHARE}" if tip_share else ""
    return f"""SELECT {', '.join(keys)}, {TIP_MEASURES}{share}
    FROM {source} GROUP BY ALL"""
