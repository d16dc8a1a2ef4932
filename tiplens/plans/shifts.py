"""Where and when cabs are wanted: demand ahead, waits for the next ride, the
best route through a shift, and where cabs gather if nobody steers them.

Trips are summed up per zone and hour, or per pair of zones, in one pass.  The
later steps work on those sums, whose number depends on the map and the
calendar and not on the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiplens.functions.clock import hour_start, wall_micros
from tiplens.operators.lookups import zone_boroughs
from tiplens.plans import sql_text as q
from tiplens.plans.common import clean_yellow, raw_yellow
from tiplens.sources.readers import read_table
from tiplens.sources.workspace import stored

HOUR = 3_600_000_000  # microseconds
WEEK_HOURS = 168


def _drawn_towards(seen: Column, expected: Column, weight: float) -> Column:
    """A count estimated from what was ``seen`` and ``expected``; the more was seen, the less the expectation counts."""
    return (seen + F.lit(weight)) / (F.lit(1.0) + F.lit(weight) / expected)


def zone_demand_forecast(spark: SparkSession, data_dir: str, start: str = "2024-12-04 00:00", days: int = 28,
                         history_weeks: int = 52, recent_weeks: int = 8) -> DataFrame:
    """Predicted and actual yellow pickups per zone and clock hour for ``days`` days from ``start``, a full hour.

    Each zone has a rate per hour of the week, learnt from the weeks before
    ``start``.  Where few trips were seen, the rate is drawn towards the zone's
    share of its borough and the borough's own course of the week, which in turn
    is drawn towards the city's.  The recent weeks set the overall level.

    Every zone of the zone table gets every hour; predictions are above 0 even
    without any trips.  Trips from ``start`` on only enter ``pickups``.
    """
    begin = F.lit(start).cast("timestamp_ntz")

    def weeks_before(weeks: int) -> Column:
        return begin - F.expr(f"make_dt_interval({7 * weeks})")

    pickup, hour = F.col("tpep_pickup_datetime"), F.col("hour_start")
    hourly = stored(raw_yellow(spark, data_dir)
                    .where((pickup >= weeks_before(history_weeks)) & (pickup < begin + F.expr(f"make_dt_interval({days})")))
                    .groupBy(F.col("pulocationid").alias("locationid"), hour_start(pickup).alias("hour_start"))
                    .agg(F.count(F.lit(1)).alias("pickups")), "hourly-pickups")
    history = hourly.where(hour < begin).withColumns(
        {"week_hour": F.weekday(hour) * 24 + F.hour(hour), "week": F.ceil((wall_micros(begin) - wall_micros(hour)) / (WEEK_HOURS * HOUR))})
    learnt = history.groupBy("locationid", "week_hour").agg(F.sum("pickups").alias("seen"))
    # Weeks without any trip lie before the table begins, so rates don't count them.
    is_recent = F.col("week") <= recent_weeks
    total, weeks, recent, late_weeks = history.agg(
        F.coalesce(F.sum("pickups"), F.lit(0)), F.greatest(F.count_distinct("week"), F.lit(1)),
        F.coalesce(F.sum(F.when(is_recent, F.col("pickups"))), F.lit(0)), F.greatest(F.count_distinct(F.when(is_recent, F.col("week"))), F.lit(1))).first()

    def seen(*keys: str) -> Column:
        return F.sum("seen").over(Window.partitionBy(*keys))

    zones = zone_boroughs(read_table(spark, data_dir, "taxi_zones"))
    rates = (zones.withColumn("week_hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
             .join(learnt, ["locationid", "week_hour"], "left").na.fill(0, ["seen"])
             .withColumn("city_share", (seen("week_hour") + 1) / (total + WEEK_HOURS))
             .withColumn("share", (seen("borough", "week_hour") + WEEK_HOURS * F.col("city_share")) / (seen("borough") + WEEK_HOURS))
             .withColumn("typical", (seen("borough") + 1) * WEEK_HOURS / F.count(F.lit(1)).over(Window.partitionBy("borough")))
             .withColumn("zone_total", _drawn_towards(seen("locationid"), F.col("typical"), 0.5))
             .withColumn("rate", _drawn_towards(F.col("seen"), F.col("zone_total") * F.col("share"), 5.0) / weeks))
    level = (recent + 10) / (total * late_weeks / weeks + 10)
    first = F.pmod(F.col("week_hour") - (F.weekday(begin) * 24 + F.hour(begin)), F.lit(WEEK_HOURS))
    ahead = (rates.withColumn("ahead", F.explode(F.sequence(first, F.lit(24 * days - 1), F.lit(WEEK_HOURS))))
             .select((begin + F.expr("make_dt_interval(0, ahead)")).alias("hour_start"), "locationid", (F.col("rate") * F.lit(level)).alias("predicted_pickups")))
    return (ahead.join(hourly.where(hour >= begin), ["hour_start", "locationid"], "left")
            .select("hour_start", "locationid", "predicted_pickups", F.coalesce("pickups", F.lit(0)).alias("pickups")))


def cab_idle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after a drop-off the same zone has its next pickup, per zone and hour of the day.

    Copies of a trip count once; trips of no time or of a day and more are left
    out.  Drop-offs and pickups are summed per zone and instant, and the next
    pickup is looked up within the clock hour.  If the hour has none left, the
    first pickup of the zone's next hour with one is taken, from a table with a
    row per zone and hour.  So no task orders more than an hour's instants or a
    zone's hours.
    """
    rides = (raw_yellow(spark, data_dir).distinct()
             .select("pulocationid", "dolocationid", wall_micros("tpep_pickup_datetime").alias("start"), wall_micros("tpep_dropoff_datetime").alias("end"))
             .where((F.col("end") > F.col("start")) & (F.col("end") - F.col("start") < 24 * HOUR)))
    instants = (rides.selectExpr("stack(2, pulocationid, start, start, 0L, dolocationid, end, NULL, 1L) AS (locationid, at, pickup, dropoffs)")
                .groupBy("locationid", F.floor(F.col("at") / HOUR).alias("hour"), "at").agg(F.min("pickup").alias("pickup"), F.sum("dropoffs").alias("dropoffs")))
    instants = stored(instants, "zone-instants")
    later_hours = Window.partitionBy("locationid").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (instants.groupBy("locationid", "hour").agg(F.min("pickup").alias("first"))
             .select("locationid", "hour", F.min("first").over(later_hours).alias("later")))
    rest_of_hour = Window.partitionBy("locationid", "hour").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waits = (instants.withColumn("next", F.min("pickup").over(rest_of_hour)).where("dropoffs > 0").join(hours, ["locationid", "hour"])
             .withColumn("wait", F.coalesce("next", "later") - F.col("at")))
    return waits.groupBy("locationid", F.pmod("hour", F.lit(24)).cast("int").alias("hour")).agg(
        F.sum("dropoffs").alias("dropoffs"), F.sum(F.when(F.col("wait").isNull(), F.col("dropoffs")).otherwise(0)).alias("no_next_ride"),
        (F.percentile("wait", 0.5, F.col("dropoffs")) / 60_000_000).alias("median_wait_min"))


def best_shift_routes(spark: SparkSession, data_dir: str, start_hour: int = 18, min_trips: int = 10, hours: int = 8) -> DataFrame:
    """The zone to work next, for every zone and hour of a shift, and the most a driver can expect from there on.

    The last hour is solved first; each earlier one then knows what the hours
    after it are worth in every zone.  A driver waits (``work_zone`` NULL) or
    goes to a zone with enough trips: the drive there takes its mean time, the
    rest of the hour earns the zone's mean fares and tips, and the next hour
    starts where that zone's trips end.

    Trips are summed up per pair of zones and hour first, so an hour's solution
    joins tables no larger than the square of the number of zones.
    """
    taken = (wall_micros("tpep_dropoff_datetime") - wall_micros("tpep_pickup_datetime")) / HOUR
    trips = clean_yellow(spark, data_dir).select(
        F.col("pulocationid").alias("from_zone"), F.col("dolocationid").alias("to_zone"), taken.alias("taken"),
        F.pmod(F.hour("tpep_pickup_datetime") - F.lit(start_hour), F.lit(24)).alias("step"), (F.col("fare_amount") + F.col("tip_amount")).alias("earned"))
    flows = stored(trips.where((F.col("taken") > 0) & (F.col("taken") < 8)).groupBy("from_zone", "to_zone", "step").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("taken").alias("taken"), F.sum("earned").alias("earned")), "zone-flows")
    drives = (flows.groupBy("from_zone", "to_zone").agg((F.sum("taken") / F.sum("trips")).alias("drive")).where("from_zone <> to_zone AND drive < 1")
              .unionByName(flows.select("from_zone", F.col("from_zone").alias("to_zone"), F.lit(0.0).alias("drive")).distinct())
              .select(F.col("from_zone").alias("locationid"), F.col("to_zone").alias("work_zone"), "drive"))
    zones = flows.select(F.explode(F.array("from_zone", "to_zone")).alias("locationid")).distinct()
    drives = stored(drives, "zone-drives")
    worth, steps = stored(zones.withColumn("expected_earnings", F.lit(0.0)), "shift-end"), None
    for step in reversed(range(hours)):
        offers = (flows.where(F.col("step") == step).join(worth.withColumnRenamed("locationid", "to_zone"), "to_zone")
                  .groupBy(F.col("from_zone").alias("work_zone"))
                  .agg(F.sum("trips").alias("trips"), (F.sum("earned") / F.sum("taken")).alias("rate"),
                       (F.sum(F.col("trips") * F.col("expected_earnings")) / F.sum("trips")).alias("after"))
                  .where(F.col("trips") >= min_trips))
        best = (drives.join(offers, "work_zone").withColumn("value", (1 - F.col("drive")) * F.col("rate") + F.col("after"))
                .groupBy("locationid").agg(F.max(F.struct("value", (-F.col("work_zone")).alias("id"))).alias("best")))
        pays = F.coalesce(F.col("best.value") > F.col("expected_earnings"), F.lit(False))
        worth = stored(worth.join(best, "locationid", "left").select(
            F.lit(step).alias("step"), "locationid", F.when(pays, -F.col("best.id")).alias("work_zone"),
            F.when(pays, F.col("best.value")).otherwise(F.col("expected_earnings")).alias("expected_earnings")), "shift-step")
        steps = worth if steps is None else steps.unionByName(worth)
        worth = worth.select("locationid", "expected_earnings")
    return steps


def where_cabs_end_up(spark: SparkSession, data_dir: str, moves: int = 20) -> DataFrame:
    """Share of pickups and share of cabs per zone after every cab took ``moves`` rides from where it stood.

    Cabs start out as pickups are spread.  From a zone without pickups they
    spread like that again.  All such zones behave alike, so they are followed
    as one place until the last move.
    """
    flows = stored(clean_yellow(spark, data_dir).groupBy(F.col("pulocationid").alias("from_zone"), F.col("dolocationid").alias("to_zone"))
                   .agg(F.count(F.lit(1)).alias("trips")), "zone-flows")
    starts = (flows.groupBy(F.col("from_zone").alias("locationid")).agg(F.sum("trips").alias("pickups"))
              .withColumn("pickup_share", F.col("pickups") / flows.agg(F.sum("trips")).scalar()))
    starts = stored(starts, "zone-pickups")
    nowhere = F.lit("no pickups")
    place = F.coalesce(F.col("busy").cast("string"), nowhere)
    busy = starts.select(F.col("locationid").alias("busy"))
    routes = (flows.join(starts.select(F.col("locationid").alias("from_zone"), "pickups"), "from_zone").join(busy, F.col("busy") == F.col("to_zone"), "left")
              .select(F.col("from_zone").cast("string").alias("place"), "to_zone", place.alias("next_place"), (F.col("trips") / F.col("pickups")).alias("part")))
    spread = starts.select(nowhere.alias("place"), F.col("locationid").alias("to_zone"), F.col("locationid").cast("string").alias("next_place"), F.col("pickup_share").alias("part"))
    routes = stored(routes.unionByName(spread), "zone-routes")
    cabs = starts.select(F.col("locationid").cast("string").alias("place"), F.col("locationid").alias("to_zone"), F.col("pickup_share").alias("cabs"))
    for move in range(moves):
        if move:
            cabs = cabs.groupBy("next_place").agg(F.sum("cabs").alias("cabs")).withColumnRenamed("next_place", "place")
        cabs = cabs.select("place", "cabs").join(routes, "place").select("to_zone", "next_place", (F.col("cabs") * F.col("part")).alias("cabs"))
        if move % 5 == 4:
            cabs = stored(cabs, "cab-moves")
    gathered = cabs.groupBy(F.col("to_zone").alias("locationid")).agg(F.sum("cabs").alias("cab_share"))
    zones = flows.select(F.explode(F.array("from_zone", "to_zone")).alias("locationid")).distinct()
    shares = zones.join(starts.drop("pickups"), "locationid", "left").join(gathered, "locationid", "left").na.fill(0.0, ["pickup_share", "cab_share"])
    return shares.select("locationid", "pickup_share", "cab_share", (F.col("cab_share") - F.col("pickup_share")).alias("surplus"))


# DuckDB SQL stating what the jobs above return, over the same tables.

CAB_IDLE_TIMES_SQL = f"""WITH r AS (SELECT DISTINCT * FROM {q.YELLOW}
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_dropoff_datetime < tpep_pickup_datetime + INTERVAL 24 HOUR),
w AS (SELECT d.dolocationid AS locationid, hour(d.tpep_dropoff_datetime) AS hour,
        date_diff('microsecond', d.tpep_dropoff_datetime, p.tpep_pickup_datetime) / 60000000.0 AS wait
    FROM r d ASOF LEFT JOIN r p ON p.pulocationid = d.dolocationid AND p.tpep_pickup_datetime >= d.tpep_dropoff_datetime)
SELECT locationid, hour, count(*) AS dropoffs, count(*) - count(wait) AS no_next_ride, median(wait) AS median_wait_min FROM w GROUP BY ALL"""


def _shift_step(step: int) -> str:
    return f"""o{step} AS MATERIALIZED (SELECT pulocationid AS y, sum(earned) / sum(hours) AS rate, avg(v) AS after
    FROM t JOIN v{step + 1} ON locationid = dolocationid WHERE step = {step} GROUP BY y HAVING count(*) >= 10),
b{step} AS (SELECT z, y, (1 - drive) * rate + after AS value, row_number() OVER (PARTITION BY z ORDER BY value DESC, y) AS place FROM travel JOIN o{step} USING (y)),
v{step} AS MATERIALIZED (SELECT n.locationid, CASE WHEN value > n.v THEN y END AS work_zone, greatest(n.v, value) AS v
    FROM v{step + 1} n LEFT JOIN b{step} ON z = n.locationid AND place = 1)"""


BEST_SHIFT_ROUTES_SQL = f"""WITH t AS MATERIALIZED (SELECT pulocationid, dolocationid, (hour(tpep_pickup_datetime) + 6) % 24 AS step, fare_amount + tip_amount AS earned,
    date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0 AS hours FROM {q.CLEAN_YELLOW}
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_dropoff_datetime < tpep_pickup_datetime + INTERVAL 8 HOUR),
v8 AS (SELECT DISTINCT unnest([pulocationid, dolocationid]) AS locationid, NULL AS work_zone, 0.0::DOUBLE AS v FROM t),
travel AS (SELECT pulocationid AS z, dolocationid AS y, avg(hours) AS drive FROM t WHERE pulocationid <> dolocationid GROUP BY ALL HAVING avg(hours) < 1
    UNION ALL SELECT DISTINCT pulocationid, pulocationid, 0 FROM t),
{", ".join(_shift_step(step) for step in reversed(range(8)))}
{" UNION ALL ".join(f"SELECT {step} AS step, locationid, work_zone, v AS expected_earnings FROM v{step}" for step in range(8))}"""

_MOVES = 20

WHERE_CABS_END_UP_SQL = f"""WITH f AS MATERIALIZED (SELECT pulocationid AS z, dolocationid AS y, count(*) AS n FROM {q.CLEAN_YELLOW} GROUP BY ALL),
p AS MATERIALIZED (SELECT z, sum(n) AS n, sum(n) / (SELECT sum(n) FROM f) AS share FROM f GROUP BY z),
zones AS MATERIALIZED (SELECT DISTINCT unnest([z, y]) AS z FROM f),
ways AS MATERIALIZED (SELECT f.z, f.y, f.n / p.n AS part FROM f JOIN p USING (z)
    UNION ALL SELECT zones.z, p.z, share FROM zones, p WHERE zones.z NOT IN (SELECT z FROM p)),
c0 AS (SELECT z, share AS cabs FROM p),
{", ".join(f"c{i + 1} AS MATERIALIZED (SELECT y AS z, sum(cabs * part) AS cabs FROM c{i} JOIN ways USING (z) GROUP BY y)" for i in range(_MOVES))}
SELECT z AS locationid, coalesce(share, 0) AS pickup_share, coalesce(cabs, 0) AS cab_share, coalesce(cabs, 0) - coalesce(share, 0) AS surplus
FROM zones LEFT JOIN p USING (z) LEFT JOIN c{_MOVES} USING (z)"""
