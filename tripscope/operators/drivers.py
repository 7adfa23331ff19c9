"""Driver reports: working shifts, and licences that several cars use at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def driver_shifts(trips: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Each driver's trips in one car as shifts, with takings per hour.

    ``(driver_id, car_id, shift_start, shift_end, trips, earnings,
    hourly_earnings)``. A pickup more than ``gap_hours`` after the one before
    starts a new shift. Pickups of the same hour always share one, so trips are
    summed up by hour before the shuffle, and a licence used for a great many
    trips has at most one row per hour and car to sort.
    """
    if gap_hours < 1:
        raise ValueError("a gap of less than an hour can lie inside an hour")
    driver = ["driver_id", "car_id"]
    hours = trips.groupBy(*driver, F.to_date("pickup_ts").alias("date"), F.hour("pickup_ts").alias("hour")).agg(
        F.min("pickup_ts").alias("first"),
        F.max("pickup_ts").alias("last"),
        F.max(F.greatest("pickup_ts", "dropoff_ts")).alias("end"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("total").alias("earnings"),
    )
    in_order = Window.partitionBy(*driver).orderBy("first")
    is_new = F.col("first") > F.timestamp_add("HOUR", F.lit(gap_hours), F.lag("last").over(in_order))
    numbered = hours.withColumn("is_new", F.coalesce(is_new, F.lit(True)).cast("int"))
    shifts = numbered.withColumn("shift", F.sum("is_new").over(in_order)).groupBy(*driver, "shift").agg(
        F.min("first").alias("shift_start"),
        F.max("end").alias("shift_end"),
        F.sum("trips").alias("trips"),
        F.sum("earnings").cast("decimal(22,2)").alias("earnings"),
    )
    hours_worked = F.timestamp_diff("MICROSECOND", F.col("shift_start"), F.col("shift_end")) / 3.6e9
    return shifts.drop("shift").withColumn("hourly_earnings", F.try_divide(F.col("earnings").cast("double"), hours_worked))


def shared_driver_licences(trips: DataFrame) -> DataFrame:
    """Per driver licence, how many cars use it at the same moment.

    ``(driver_id, trips, cars, overlapping_trips, cars_at_once)``. A trip is
    under way from its pickup until just before its dropoff. Overlapping trips
    of one car count as one stretch, so the number of stretches under way is that
    of cars. Trips are cut where a month ends and swept month by month, as one
    licence may be used for a large part of all trips. One shuffle brings the trips
    of a month together, and each sweep looks at every trip once.
    """
    first, last = (F.trunc(c, "month") for c in ("pickup_ts", "dropoff_ts"))
    months = F.sequence(first, last, F.expr("interval 1 month"))
    trip = F.when(first < last, F.struct("car_id", "pickup_ts", "dropoff_ts"))
    parts = trips.where("dropoff_ts > pickup_ts").withColumn("month", F.explode(months)).select(
        "driver_id", "month", "car_id",
        F.greatest("pickup_ts", F.col("month").cast("timestamp_ntz")).alias("start"),
        F.least("dropoff_ts", F.add_months("month", 1).cast("timestamp_ntz")).alias("end"),
        trip.alias("over_months"),
        (F.col("month") == first).alias("is_first"),
    ).where("start < end")
    # A fixed number of tasks: these rows compress so well that a few tasks of the usual size would sort too many.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = parts.repartition(tasks, "driver_id", "month")

    of_car = Window.partitionBy("driver_id", "month", "car_id").orderBy("start", "end")
    reach = parts.withColumns({
        "reached": F.max("end").over(of_car.rowsBetween(Window.unboundedPreceding, 0)),
        "next_start": F.lead("start").over(of_car),
    }).withColumn("closes", F.coalesce(F.col("next_start") > F.col("reached"), F.lit(True)))
    begins = F.coalesce(F.lag("closes").over(of_car), F.lit(True)).cast("int")
    # At one moment, stretches end before others start. Every part of a trip has one row for its start.
    at_start = F.struct(F.col("start").alias("at"), F.lit(1).alias("order"), F.col("begins").alias("change"))
    at_end = F.struct(F.col("reached").alias("at"), F.lit(0).alias("order"), F.lit(-1).alias("change"))
    events = reach.withColumn("begins", begins).select(
        "driver_id", "month", "end", "over_months", "is_first",
        F.inline(F.when(F.col("closes"), F.array(at_start, at_end)).otherwise(F.array(at_start))),
    )
    of_month = Window.partitionBy("driver_id", "month")
    # Rows of the same moment and order count together.
    swept = events.withColumn("under_way", F.sum("change").over(of_month.orderBy("at", "order"))).where("order = 1")
    # Backwards, so that the next moment with several cars is the last one met.
    shared_from = F.min(F.when(F.col("under_way") > 1, F.col("at"))).over(of_month.orderBy(F.desc("at")))
    swept = swept.withColumn("overlaps", F.coalesce(shared_from < F.col("end"), F.lit(False)))
    # A trip that lasts into another month counts once, whichever of its months it overlaps in.
    found = swept.groupBy("driver_id", "over_months").agg(
        F.count_if("overlaps").alias("n"),
        F.when(F.max("overlaps"), F.count_if("is_first")).otherwise(0).alias("n_over_months"),
        F.max("under_way").alias("cars_at_once"),
    )
    overlapping = F.when(F.col("over_months").isNull(), F.col("n")).otherwise(F.col("n_over_months"))
    shared = found.groupBy("driver_id").agg(
        F.sum(overlapping).alias("overlapping_trips"), F.max("cars_at_once").alias("cars_at_once")
    )
    # By car first: a licence may be used for a large part of all trips.
    cars = trips.groupBy("driver_id", "car_id").agg(F.count(F.lit(1)).alias("n")).groupBy("driver_id").agg(
        F.sum("n").alias("trips"), F.count("car_id").alias("cars")
    )
    return cars.join(shared, "driver_id", "left").select("driver_id", "trips", "cars", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("overlapping_trips", "cars_at_once")])


DRIVER_SHIFTS_SQL = """
WITH marked AS (
  SELECT *, coalesce(pickup_ts > lag(pickup_ts) OVER w + INTERVAL 6 HOUR, true) AS is_new
  FROM trips WINDOW w AS (PARTITION BY driver_id, car_id ORDER BY pickup_ts)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE is_new) OVER (PARTITION BY driver_id, car_id ORDER BY pickup_ts) AS shift FROM marked
), shifts AS (
  SELECT driver_id, car_id, min(pickup_ts) AS shift_start, max(greatest(pickup_ts, dropoff_ts)) AS shift_end,
         count(*) AS trips, sum(total)::DECIMAL(22,2) AS earnings
  FROM numbered GROUP BY driver_id, car_id, shift
)
SELECT *, earnings::DOUBLE / nullif(epoch_us(shift_end) - epoch_us(shift_start), 0) * 3.6e9 AS hourly_earnings FROM shifts
"""

SHARED_DRIVER_LICENCES_SQL = """
WITH t AS (SELECT row_number() OVER () AS id, * FROM trips),
timed AS (SELECT * FROM t WHERE dropoff_ts > pickup_ts),
at_pickup AS (
  SELECT a.driver_id, a.id, count(DISTINCT b.car_id) AS cars
  FROM timed a JOIN timed b
    ON a.driver_id = b.driver_id AND b.pickup_ts <= a.pickup_ts AND a.pickup_ts < b.dropoff_ts
  GROUP BY ALL
), crossed AS (
  SELECT DISTINCT a.driver_id, a.id FROM timed a JOIN timed b
    ON a.driver_id = b.driver_id AND a.car_id <> b.car_id AND a.pickup_ts < b.dropoff_ts AND b.pickup_ts < a.dropoff_ts
)
SELECT driver_id, count(*) AS trips, count(DISTINCT car_id) AS cars,
       coalesce(any_value(c.n), 0) AS overlapping_trips, coalesce(any_value(p.cars), 0) AS cars_at_once
FROM t LEFT JOIN (SELECT driver_id, count(*) AS n FROM crossed GROUP BY ALL) c USING (driver_id)
LEFT JOIN (SELECT driver_id, max(cars) AS cars FROM at_pickup GROUP BY ALL) p USING (driver_id)
GROUP BY driver_id
"""
