"""What drives tips: correlations, trends, bands and side-table comparisons.

Every job is a chain of native aggregations over the clean yellow trips.
Side tables (weather hours, holidays, zone income, zones) are first reduced
to one row per join key, so a lookup can never multiply or drop trips, and
are broadcast if Spark finds them small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiplens import presets
from tiplens.functions.clock import hour_start, month_start, weekday_name
from tiplens.functions.labels import code_label, rate_code_label, season_label
from tiplens.functions.ratios import safe_ratio, tip_percentage
from tiplens.functions.stats import guarded_corr, minutes_between
from tiplens.operators.lookups import lookup_join, zone_boroughs
from tiplens.operators.summaries import tip_share_of_fare, tip_summary
from tiplens.plans import sql_text as q
from tiplens.plans.common import clean_yellow, prepared_yellow
from tiplens.sources.readers import read_table


def _summary(df: DataFrame, *keys: str | Column) -> DataFrame:
    return tip_summary(df, *keys, with_tip_share=True)


def tip_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of tip with fare, distance, duration and passengers,
    and of fare with passengers: one aggregation pass, then an unpivot."""
    clean = clean_yellow(spark, data_dir).withColumn(
        "duration_min", minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    pairs = [("tip_amount", "fare_amount"), ("tip_amount", "trip_distance"), ("tip_amount", "duration_min"),
             ("tip_amount", "passenger_count"), ("fare_amount", "passenger_count")]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        aggs.append(F.count_if(both).alias(f"n{i}"))
        aggs.append(guarded_corr(x, y).alias(f"c{i}"))
    row = clean.agg(*aggs)
    stacked = ", ".join(f"'{x}', '{y}', n{i}, c{i}" for i, (x, y) in enumerate(pairs))
    return row.selectExpr(f"stack({len(pairs)}, {stacked}) AS (x, y, n, corr)")


def fare_distance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line fare = intercept + slope * distance, with r2."""
    clean = clean_yellow(spark, data_dir)
    y, x = F.col("fare_amount"), F.col("trip_distance")
    fit = clean.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
    )
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    r2 = F.when(F.col("syy") == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")))
    valid = (F.col("n") >= 2) & (F.col("sxx") > 0)
    return fit.select(
        "n",
        F.when(valid, slope).alias("slope"),
        F.when(valid, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(valid, r2).alias("r2"),
    )


def band_label(value: Column, edges: Sequence[float]) -> Column:
    """Left-closed band '[a,b)' of a value, the last band '[a,inf)'; values
    below the first edge give 'negative'."""
    def fmt(v: float) -> str:
        return str(int(v)) if float(v).is_integer() else str(v)
    expr = F.when(value < F.lit(float(edges[0])), F.lit("negative"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(value < F.lit(float(hi)), F.lit(f"[{fmt(lo)},{fmt(hi)})"))
    return expr.when(value.isNotNull(), F.lit(f"[{fmt(edges[-1])},inf)"))


def tips_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary per distance, fare and duration band.

    Each trip gets its three band labels in one projection; a three-way
    ``stack`` then turns them into (band_kind, band) rows so all three
    summaries share one aggregation and one shuffle.
    """
    clean = clean_yellow(spark, data_dir)
    dur = minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    banded = clean.select(
        "tip_amount", "fare_amount", "trip_distance",
        band_label(F.col("trip_distance"), presets.DISTANCE_BAND_EDGES).alias("b_distance"),
        band_label(F.col("fare_amount"), presets.FARE_BAND_EDGES).alias("b_fare"),
        band_label(dur, presets.DURATION_BAND_EDGES).alias("b_duration"),
    ).selectExpr("tip_amount", "fare_amount", "trip_distance",
                 "stack(3, 'distance', b_distance, 'fare', b_fare, 'duration', b_duration) AS (band_kind, band)")
    return _summary(banded, "band_kind", "band")


def airport_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary of airport rate codes (JFK, Newark) against all others."""
    clean = clean_yellow(spark, data_dir)
    is_airport = F.coalesce(F.col("ratecodeid").isin(list(presets.AIRPORT_RATE_CODES)), F.lit(False))
    return _summary(clean.withColumn("is_airport", is_airport), "is_airport")


def airport_zone_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary of trips that start or end in an airport zone (service
    zone 'Airports' or 'EWR', in any case and spacing) against all others.

    Rate codes mark only JFK and Newark fares; the zones also catch LaGuardia
    and metered airport trips.  The airport zone ids are a broadcast of at
    most the zone table's rows."""
    from tiplens.plans.fleets import airport_zone_ids

    zone_table = read_table(spark, data_dir, "taxi_zones")
    ids = airport_zone_ids(zone_table).select("locationid")
    pu = ids.select(F.col("locationid").alias("pulocationid"), F.lit(True).alias("_pu"))
    do = ids.select(F.col("locationid").alias("dolocationid"), F.lit(True).alias("_do"))
    trips = lookup_join(lookup_join(clean_yellow(spark, data_dir), pu, "pulocationid"),
                        do, "dolocationid")
    flag = F.coalesce(F.col("_pu"), F.lit(False)) | F.coalesce(F.col("_do"), F.lit(False))
    return _summary(trips.withColumn("airport_trip", flag), "airport_trip")


def tips_by_surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary of clean trips by whether they paid the congestion
    surcharge and whether they paid any extra (rush-hour and overnight
    extras): do riders facing surcharges tip less?  NULL charges count as
    not paid."""
    clean = clean_yellow(spark, data_dir).withColumns({
        "paid_congestion": F.coalesce(F.col("congestion_surcharge") > 0, F.lit(False)),
        "paid_extra": F.coalesce(F.col("extra") > 0, F.lit(False)),
    })
    return _summary(clean, "paid_congestion", "paid_extra")


def dispute_rate_by_fare(spark: SparkSession, data_dir: str, band_width: float = 10.0) -> DataFrame:
    """Share of trips paid as dispute per fare band."""
    clean = clean_yellow(spark, data_dir)
    band = (F.floor(F.col("fare_amount") / F.lit(band_width)) * F.lit(band_width)).cast("double")
    return clean.groupBy(band.alias("fare_band_start")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("payment_type") == presets.DISPUTE_CODE).alias("dispute_count"),
    ).withColumn("dispute_rate", F.col("dispute_count") / F.col("trip_count"))


def weather_by_hour(weather: DataFrame, station: str = "WX01") -> DataFrame:
    """One row per clock hour of ``station``: the latest observation's
    conditions, trimmed and lower-cased (NULL conditions stay NULL)."""
    obs = weather.where(F.col("station_id") == station).select(
        hour_start("obs_time").alias("hour_start"),
        F.struct(F.col("obs_time"), F.lower(F.trim(F.col("conditions"))).alias("condition")).alias("o"))
    return obs.groupBy("hour_start").agg(F.max("o").alias("o")).select("hour_start", F.col("o.condition").alias(
        "condition"))


def tips_by_weather(spark: SparkSession, data_dir: str, station: str = "WX01") -> DataFrame:
    """Tip summary by the conditions reported in the pickup hour."""
    clean = clean_yellow(spark, data_dir).withColumn("hour_start", hour_start("tpep_pickup_datetime"))
    weather = read_table(spark, data_dir, "weather_hourly")
    hours = weather_by_hour(weather, station)
    joined = lookup_join(clean, hours, "hour_start")
    return _summary(joined.withColumn("condition", F.coalesce(F.col("condition"), F.lit("unknown"))), "condition")


def tips_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary per meteorological season of the pickup month."""
    clean = clean_yellow(spark, data_dir)
    return _summary(clean.withColumn("season", season_label(F.month("tpep_pickup_datetime"))), "season")


def monthly_tip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tip level with the change from the same month a year earlier.

    The trips are read once.  Last year's value comes from a window over the
    monthly rows, of which there is one per month.
    """
    clean = clean_yellow(spark, data_dir)
    monthly = clean.groupBy(month_start("tpep_pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("tip_amount").alias("avg_tip"), tip_share_of_fare())
    year_before = Window.orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    prior = F.when(F.col("month").isNotNull(), F.max("avg_tip").over(year_before))
    return monthly.withColumn("prior_year_avg_tip", prior).select(
        "month", "trip_count", "avg_tip", "avg_tip_pct", "prior_year_avg_tip",
        (F.col("avg_tip") - F.col("prior_year_avg_tip")).alias("yoy_change"))


def zone_incomes(income: DataFrame) -> DataFrame:
    """Each zone's latest valid survey value, the highest one if that year has several."""
    value = F.col("median_household_income")
    return income.where((value >= 0) & ~F.isnan(value)).groupBy("locationid").agg(
        F.max(F.struct("survey_year", "median_household_income")).alias("s")
    ).select("locationid", F.col("s.median_household_income").alias("income"))


def income_quintiles(income: DataFrame, n_tiles: int = 5) -> DataFrame:
    """Zone income quintiles: ``ntile`` over zones by income (ties by zone id).  The window runs over
    at most one row per zone, a fixed and small number."""
    order = Window.orderBy(F.col("income"), F.col("locationid"))
    return zone_incomes(income).select("locationid", F.ntile(n_tiles).over(order).alias("income_quintile"))


def tips_by_zone_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary per income quintile of the pickup zone and of the
    drop-off zone; both sides come from one grouping-sets aggregation."""
    clean = clean_yellow(spark, data_dir)
    income = read_table(spark, data_dir, "zone_income")
    q = income_quintiles(income)
    pu = q.select(F.col("locationid").alias("pulocationid"), F.col("income_quintile").alias("pu_q"))
    do = q.select(F.col("locationid").alias("dolocationid"), F.col("income_quintile").alias("do_q"))
    joined = lookup_join(lookup_join(clean, pu, "pulocationid"), do, "dolocationid")
    sided = joined.selectExpr("tip_amount", "fare_amount", "trip_distance",
                              "stack(2, 'pickup', pu_q, 'dropoff', do_q) AS (side, income_quintile)")
    return _summary(sided, "side", "income_quintile")


def top_bottom_zones(spark: SparkSession, data_dir: str, min_trips: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the highest and the lowest tip share.

    Zones are aggregated first (one row per zone), then each side is a
    top-k (``orderBy().limit(k)``, a bounded per-task heap), and the names
    come from a broadcast of the zone table.
    """
    clean = clean_yellow(spark, data_dir)
    per_zone = clean.groupBy(F.col("pulocationid").alias("locationid")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("tip_amount").alias("avg_tip"), tip_share_of_fare()
    ).where((F.col("trip_count") >= min_trips) & F.col("avg_tip_pct").isNotNull())
    sides = []
    for side, order in (("top", F.col("avg_tip_pct").desc()), ("bottom", F.col("avg_tip_pct").asc())):
        top = per_zone.orderBy(order, F.col("locationid").asc()).limit(k)
        rank = F.row_number().over(Window.partitionBy(F.lit(side)).orderBy(order, F.col("locationid").asc()))
        sides.append(top.select(F.lit(side).alias("side"), rank.alias("rank"), "*"))
    ranked = sides[0].unionByName(sides[1])
    zone_table = read_table(spark, data_dir, "taxi_zones")
    zones = zone_table.groupBy("locationid").agg(F.first("zone").alias("zone"), F.first("borough").alias("borough"))
    return lookup_join(ranked, zones, "locationid").select(
        "side", "rank", "locationid", "zone", "borough", "trip_count", "avg_tip", "avg_tip_pct")


def zone_tip_propensity(spark: SparkSession, data_dir: str, threshold: float = 20.0) -> DataFrame:
    """Per pickup zone, the share of card trips tipping at least
    ``threshold`` percent of the fare."""
    card = clean_yellow(spark, data_dir).where(
        (F.col("payment_type") == presets.CARD_CODE) & (F.col("fare_amount") > 0))
    return card.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.count_if(tip_percentage() >= F.lit(float(threshold))).alias("high_tip_trips"),
    ).withColumn("high_tip_share", F.col("high_tip_trips") / F.col("card_trips"))


def tips_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary per holiday (a name recurring across years is one group)
    and for all other days (NULL name)."""
    clean = clean_yellow(spark, data_dir).withColumn("trip_date", F.to_date("tpep_pickup_datetime"))
    holidays = read_table(spark, data_dir, "holidays")
    days = holidays.groupBy(F.col("holiday_date").alias("trip_date")).agg(F.min("holiday_name").alias("holiday_name"))
    return _summary(lookup_join(clean, days, "trip_date"), "holiday_name")


def tips_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary per pickup weekday name and hour of day."""
    clean = clean_yellow(spark, data_dir)
    return _summary(clean, weekday_name("tpep_pickup_datetime").alias("day"),
                    F.hour("tpep_pickup_datetime").alias("hour"))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean fare, tip and distance per pickup/drop-off zone pair.

    Partial aggregation before the shuffle means a pickup zone holding a
    tenth of all trips sends at most one row per pair and partition."""
    return clean_yellow(spark, data_dir).groupBy("pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"), F.avg("trip_distance").alias("avg_trip_dist"))


def zone_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fare, tip and total sums per pickup zone."""
    return clean_yellow(spark, data_dir).groupBy(
        F.to_date("tpep_pickup_datetime").alias("trip_date"), "pulocationid"
    ).agg(F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("fare_sum"),
          F.sum("tip_amount").alias("tip_sum"), F.sum("total_amount").alias("total_sum"))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of each payment label among clean trips.

    The month totals come from a window over the aggregated table, which
    holds at most (months x labels) rows per month partition."""
    clean = clean_yellow(spark, data_dir)
    counts = clean.groupBy(month_start("tpep_pickup_datetime").alias("month"),
                           code_label("payment_type", presets.PAYMENT_LABELS).alias("payment_type")
                           ).agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy("month")))


def _with_borough(spark: SparkSession, data_dir: str, trips: DataFrame) -> DataFrame:
    zone_table = read_table(spark, data_dir, "taxi_zones")
    zones = zone_boroughs(zone_table).withColumnRenamed("locationid", "pulocationid")
    return lookup_join(trips, zones, "pulocationid")


def cash_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash and card shares and the card tip level per pickup borough."""
    trips = _with_borough(spark, data_dir, clean_yellow(spark, data_dir))
    pay = F.col("payment_type")
    return trips.groupBy("borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(pay == presets.CASH_CODE).alias("_cash"),
        F.count_if(pay == presets.CARD_CODE).alias("_card"),
        F.avg(F.when(pay == presets.CARD_CODE, F.col("tip_amount"))).alias("card_avg_tip"),
    ).select("borough", "trip_count", (F.col("_cash") / F.col("trip_count")).alias("cash_share"),
             (F.col("_card") / F.col("trip_count")).alias("card_share"), "card_avg_tip")


def borough_tip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip summary per pickup borough (case and blanks never split one)."""
    return _summary(_with_borough(spark, data_dir, clean_yellow(spark, data_dir)), "borough")


def fare_per_mile_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per mile (ratio of sums) and mean fare per rate label."""
    moving = clean_yellow(spark, data_dir).where(F.col("trip_distance") > 0)
    return moving.groupBy(rate_code_label("ratecodeid").alias("ratecodeid")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        safe_ratio(F.sum("fare_amount"), F.sum("trip_distance")).alias("fare_per_mile"),
        F.avg("fare_amount").alias("avg_fare"))


def speed_by_ride_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed (ratio of sums) and exact median duration per rush-hour category,
    over trips lasting more than zero and under 24 hours."""
    trips = prepared_yellow(spark, data_dir)
    secs = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    timed = trips.where((secs > 0) & (secs < 86_400) & (F.col("trip_distance") > 0)).select(
        "category_ride_time", "trip_distance", (secs.cast("double") / 60.0).alias("duration_min"))
    return timed.groupBy("category_ride_time").agg(
        F.count(F.lit(1)).alias("trip_count"),
        safe_ratio(F.sum("trip_distance"), F.sum("duration_min") / 60.0).alias("avg_speed_mph"),
        F.percentile("duration_min", 0.5).alias("median_duration_min"))



# DuckDB SQL stating what the jobs above return, over the same tables.

def _corr_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return f"""SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {both}) AS n,
        CASE WHEN isnan(corr({y}, {x})) THEN NULL ELSE corr({y}, {x}) END AS corr FROM c"""


TIP_FACTOR_CORRELATIONS_SQL = f"""WITH c AS (SELECT tip_amount, fare_amount, trip_distance,
        {q.minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")} AS duration_min, passenger_count
    FROM {q.CLEAN_YELLOW})
{_corr_sql("tip_amount", "fare_amount")}
UNION ALL {_corr_sql("tip_amount", "trip_distance")}
UNION ALL {_corr_sql("tip_amount", "duration_min")}
UNION ALL {_corr_sql("tip_amount", "passenger_count")}
UNION ALL {_corr_sql("fare_amount", "passenger_count")}"""

FARE_DISTANCE_TREND_SQL = f"""WITH f AS (SELECT count(*) AS n, regr_sxx(fare_amount, trip_distance) AS sxx,
        regr_slope(fare_amount, trip_distance) AS slope, regr_intercept(fare_amount, trip_distance) AS intercept,
        regr_r2(fare_amount, trip_distance) AS r2 FROM {q.CLEAN_YELLOW})
SELECT n, CASE WHEN n >= 2 AND sxx > 0 THEN slope END AS slope,
    CASE WHEN n >= 2 AND sxx > 0 THEN intercept END AS intercept,
    CASE WHEN n >= 2 AND sxx > 0 THEN r2 END AS r2 FROM f"""


def _band_sql(value: str, edges) -> str:
    def fmt(v):
        return str(int(v)) if float(v).is_integer() else str(v)
    parts = [f"WHEN {value} < {float(edges[0])} THEN 'negative'"]
    for lo, hi in zip(edges, edges[1:]):
        parts.append(f"WHEN {value} < {float(hi)} THEN '[{fmt(lo)},{fmt(hi)})'")
    parts.append(f"WHEN {value} IS NOT NULL THEN '[{fmt(edges[-1])},inf)'")
    return "CASE " + " ".join(parts) + " END"


TIPS_BY_BAND_SQL = f"""WITH c AS (SELECT *, {q.minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")} AS dur
    FROM {q.CLEAN_YELLOW}),
b AS (SELECT 'distance' AS band_kind, {_band_sql("trip_distance", presets.DISTANCE_BAND_EDGES)} AS band,
        tip_amount, fare_amount, trip_distance FROM c
    UNION ALL SELECT 'fare', {_band_sql("fare_amount", presets.FARE_BAND_EDGES)}, tip_amount, fare_amount,
        trip_distance FROM c
    UNION ALL SELECT 'duration', {_band_sql("dur", presets.DURATION_BAND_EDGES)}, tip_amount, fare_amount,
        trip_distance FROM c)
{q.summary_sql("b", "band_kind", "band", tip_share=True)}"""

AIRPORT_TIPS_SQL = q.summary_sql(q.CLEAN_YELLOW, "coalesce(ratecodeid IN (2, 3), false) AS is_airport",
                                 tip_share=True)

DISPUTE_RATE_BY_FARE_SQL = f"""SELECT floor(fare_amount / 10.0) * 10.0 AS fare_band_start, count(*) AS trip_count,
    count(*) FILTER (WHERE payment_type = 4) AS dispute_count,
    count(*) FILTER (WHERE payment_type = 4) / count(*) AS dispute_rate
FROM {q.CLEAN_YELLOW} GROUP BY ALL"""

TIPS_BY_WEATHER_SQL = f"""WITH h AS (SELECT date_trunc('hour', obs_time) AS hour_start,
        arg_max(lower(trim(conditions)), obs_time) AS condition
    FROM weather_hourly WHERE station_id = 'WX01' GROUP BY ALL),
t AS (SELECT c.*, coalesce(h.condition, 'unknown') AS condition FROM {q.CLEAN_YELLOW} c
    LEFT JOIN h ON date_trunc('hour', c.tpep_pickup_datetime) = h.hour_start)
{q.summary_sql("t", "condition", tip_share=True)}"""

TIPS_BY_SEASON_SQL = q.summary_sql(q.CLEAN_YELLOW, """CASE WHEN month(tpep_pickup_datetime) IN (12, 1, 2) THEN 'winter'
    WHEN month(tpep_pickup_datetime) IN (3, 4, 5) THEN 'spring' WHEN month(tpep_pickup_datetime) IN (6, 7, 8)
    THEN 'summer' ELSE 'autumn' END AS season""", tip_share=True)

MONTHLY_TIP_TREND_SQL = f"""WITH m AS (SELECT {q.month("tpep_pickup_datetime")} AS month, count(*) AS trip_count,
        avg(tip_amount) AS avg_tip, {q.TIP_SHARE} FROM {q.CLEAN_YELLOW} GROUP BY ALL)
SELECT m.month, m.trip_count, m.avg_tip, m.avg_tip_pct, p.avg_tip AS prior_year_avg_tip,
    m.avg_tip - p.avg_tip AS yoy_change
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 YEAR AS DATE)"""

TIPS_BY_ZONE_INCOME_SQL = f"""WITH v AS (SELECT DISTINCT * FROM zone_income
        WHERE median_household_income IS NOT NULL AND median_household_income >= 0),
r AS (SELECT locationid, median_household_income AS income, row_number() OVER (PARTITION BY locationid
        ORDER BY survey_year DESC, median_household_income DESC) AS k FROM v),
z AS (SELECT locationid, income FROM r WHERE k = 1),
qz AS (SELECT locationid, ntile(5) OVER (ORDER BY income, locationid) AS income_quintile FROM z),
c AS (SELECT * FROM {q.CLEAN_YELLOW}),
s AS (SELECT 'pickup' AS side, qz.income_quintile, c.tip_amount, c.fare_amount, c.trip_distance
        FROM c LEFT JOIN qz ON c.pulocationid = qz.locationid
    UNION ALL SELECT 'dropoff', qz.income_quintile, c.tip_amount, c.fare_amount, c.trip_distance
        FROM c LEFT JOIN qz ON c.dolocationid = qz.locationid)
{q.summary_sql("s", "side", "income_quintile", tip_share=True)}"""

TOP_BOTTOM_ZONES_SQL = f"""WITH z AS (SELECT pulocationid AS locationid, count(*) AS trip_count,
        avg(tip_amount) AS avg_tip, {q.TIP_SHARE} FROM {q.CLEAN_YELLOW} GROUP BY ALL),
e AS (SELECT * FROM z WHERE trip_count >= 30 AND avg_tip_pct IS NOT NULL),
r AS (SELECT 'top' AS side, row_number() OVER (ORDER BY avg_tip_pct DESC, locationid) AS rank, * FROM e
    UNION ALL SELECT 'bottom', row_number() OVER (ORDER BY avg_tip_pct ASC, locationid), * FROM e)
SELECT r.side, CAST(r.rank AS INTEGER) AS rank, r.locationid, t.zone, t.borough, r.trip_count, r.avg_tip,
    r.avg_tip_pct
FROM r LEFT JOIN taxi_zones t ON t.locationid = r.locationid WHERE r.rank <= 10"""

ZONE_TIP_PROPENSITY_SQL = f"""SELECT pulocationid, count(*) AS card_trips,
    count(*) FILTER (WHERE {q.TIP_PCT} >= 20) AS high_tip_trips,
    count(*) FILTER (WHERE {q.TIP_PCT} >= 20) / count(*) AS high_tip_share
FROM {q.CLEAN_YELLOW} WHERE payment_type = 1 AND fare_amount > 0 GROUP BY ALL"""

TIPS_BY_HOLIDAY_SQL = f"""WITH t AS (SELECT c.*, h.holiday_name FROM {q.CLEAN_YELLOW} c
    LEFT JOIN holidays h ON CAST(c.tpep_pickup_datetime AS DATE) = h.holiday_date)
{q.summary_sql("t", "holiday_name", tip_share=True)}"""

TIPS_BY_HOUR_WEEKDAY_SQL = q.summary_sql(
    q.CLEAN_YELLOW, "dayname(tpep_pickup_datetime) AS day",
    "CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour", tip_share=True)

ZONE_PAIR_FLOWS_SQL = f"""SELECT pulocationid, dolocationid, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip, avg(trip_distance) AS avg_trip_dist FROM {q.CLEAN_YELLOW} GROUP BY ALL"""

ZONE_DAILY_REVENUE_SQL = f"""SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, pulocationid,
    count(*) AS trip_count, sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum,
    sum(total_amount) AS total_sum FROM {q.CLEAN_YELLOW} GROUP BY ALL"""

PAYMENT_MIX_BY_MONTH_SQL = f"""WITH m AS (SELECT {q.month("tpep_pickup_datetime")} AS month,
        {q.payment_label()} AS payment_type, count(*) AS trip_count FROM {q.CLEAN_YELLOW} GROUP BY ALL)
SELECT month, payment_type, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY month) AS share FROM m"""

_WITH_BOROUGH = f"""t AS (SELECT c.*, lower(trim(z.borough)) AS borough FROM {q.CLEAN_YELLOW} c
    LEFT JOIN taxi_zones z ON c.pulocationid = z.locationid)"""

CASH_SHARE_BY_BOROUGH_SQL = f"""WITH {_WITH_BOROUGH}
SELECT borough, count(*) AS trip_count, count(*) FILTER (WHERE payment_type = 2) / count(*) AS cash_share,
    count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share,
    avg(tip_amount) FILTER (WHERE payment_type = 1) AS card_avg_tip FROM t GROUP BY ALL"""

BOROUGH_TIP_SUMMARY_SQL = f"""WITH {_WITH_BOROUGH}
{q.summary_sql("t", "borough", tip_share=True)}"""

FARE_PER_MILE_BY_RATE_CODE_SQL = f"""SELECT {q.rate_label()} AS ratecodeid, count(*) AS trip_count,
    sum(fare_amount) / nullif(sum(trip_distance), 0) AS fare_per_mile, avg(fare_amount) AS avg_fare
FROM {q.CLEAN_YELLOW} WHERE trip_distance > 0 GROUP BY ALL"""

SPEED_BY_RIDE_TIME_SQL = f"""WITH t AS (SELECT {q.ride_time()} AS category_ride_time, trip_distance,
        date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS secs FROM {q.CLEAN_YELLOW})
SELECT category_ride_time, count(*) AS trip_count, sum(trip_distance) / (sum(secs / 60.0) / 60.0) AS avg_speed_mph,
    quantile_cont(secs / 60.0, 0.5) AS median_duration_min
FROM t WHERE secs > 0 AND secs < 86400 AND trip_distance > 0 GROUP BY ALL"""

AIRPORT_ZONE_TIPS_SQL = f"""WITH a AS (SELECT DISTINCT locationid FROM taxi_zones
        WHERE lower(trim(service_zone)) IN ('airports', 'ewr')),
t AS (SELECT c.*, (c.pulocationid IN (SELECT locationid FROM a)) OR (c.dolocationid IN (SELECT locationid FROM a))
        AS airport_trip FROM {q.CLEAN_YELLOW} c)
{q.summary_sql("t", "airport_trip", tip_share=True)}"""

TIPS_BY_SURCHARGES_SQL = q.summary_sql(
    q.CLEAN_YELLOW, "coalesce(congestion_surcharge > 0, false) AS paid_congestion",
    "coalesce(extra > 0, false) AS paid_extra", tip_share=True)
