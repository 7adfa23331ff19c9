"""Trip-volume reports: trip counts by calendar grain, distance band and driver.

Every row counts, duplicates included, with no filter unless stated. Each
report is one grouped count, so Spark aggregates partially inside every scan
task and shuffles only one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns, date_of
from tripscope.operators.filters import cash_or_card_trips, with_distance_band


def _count_by(trips: DataFrame, parts: list[str]) -> DataFrame:
    return trips.groupBy(*calendar_columns(parts)).agg(F.count(F.lit(1)).alias("trips"))


def trips_by_date_hour(trips: DataFrame) -> DataFrame:
    """Trips per calendar date and hour: ``(year, month, day, hour, trips)``."""
    return _count_by(trips, ["year", "month", "day", "hour"])


def trips_by_week(trips: DataFrame) -> DataFrame:
    """Trips per ISO week, years pooled: ``(week, trips)``."""
    return _count_by(trips, ["week"])


def trips_by_hour(trips: DataFrame) -> DataFrame:
    return _count_by(trips, ["hour"])


def trips_by_month(trips: DataFrame) -> DataFrame:
    """Trips per calendar month, years pooled."""
    return _count_by(trips, ["month"])


def trips_by_year(trips: DataFrame) -> DataFrame:
    return _count_by(trips, ["year"])


def trips_by_day(trips: DataFrame) -> DataFrame:
    """Trips per day of month, months pooled."""
    return _count_by(trips, ["day"])


def trips_by_year_month(trips: DataFrame) -> DataFrame:
    return _count_by(trips, ["year", "month"])


def trips_by_day_of_year(trips: DataFrame) -> DataFrame:
    """Trips per day of year, with the calendar month of that date alongside."""
    return _count_by(trips, ["year", "month", "day_of_year"])


def trips_by_distance_band(trips: DataFrame) -> DataFrame:
    """Charged cash and card trips per month, payment type and distance band.

    Band 0 (zero, negative or NULL distance) is dropped.
    """
    banded = with_distance_band(cash_or_card_trips(trips))
    return (
        banded.filter(F.col("distance_band") > 0)
        .groupBy(*calendar_columns(["year", "month"]), "payment_type", "distance_band")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def trips_by_driver(trips: DataFrame, grain: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Trips per driver and calendar grain: ``(driver_id, *grain, trips)``.

    A driver holding a large share of all rows is fine here: the count is
    combined inside each scan task before the shuffle.
    """
    return trips.groupBy("driver_id", *calendar_columns(list(grain))).agg(F.count(F.lit(1)).alias("trips"))


def trips_by_driver_month(trips: DataFrame) -> DataFrame:
    return trips_by_driver(trips, ("year", "month"))


def trips_by_driver_day(trips: DataFrame) -> DataFrame:
    """Trips per driver and pickup date: ``(driver_id, year, month, day, trips)``."""
    return trips_by_driver(trips, ("year", "month", "day"))


def trips_by_driver_year(trips: DataFrame) -> DataFrame:
    """Trips per driver and pickup year: ``(driver_id, year, trips)``."""
    return trips_by_driver(trips, ("year",))


def trips_by_driver_week(trips: DataFrame) -> DataFrame:
    """Trips per driver and ISO week: ``(driver_id, week_year, week, trips)``."""
    return trips_by_driver(trips, ("week_year", "week"))


def daily_volume_deviation(trips: DataFrame, first: str = "2010-01-01", last: str = "2013-12-31") -> DataFrame:
    """Each day's trips against the usual number for its weekday and season.

    ``(pickup_date, trips, usual_trips, ratio)`` for every date of the period,
    also those without trips. Usual is the median over the same weekday of the
    four weeks before and after, as far as they lie in the period.
    """
    counted = trips.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(F.count(F.lit(1)).alias("trips"))
    period = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    dates = trips.sparkSession.range(1).select(F.explode(period).alias("pickup_date"))
    daily = dates.join(counted, "pickup_date", "left").fillna(0, ["trips"])
    # One weekday of the period, so at most a row a week.
    weekday = Window.partitionBy(F.weekday("pickup_date")).orderBy("pickup_date")
    around = F.array_compact(F.array(*[F.lag("trips", k).over(weekday) for k in (*range(-4, 0), *range(1, 5))]))
    near = daily.withColumn("near", F.array_sort(around))
    n = F.size("near")
    middle = [F.try_element_at("near", F.floor(i).cast("int")) for i in ((n + 1) / 2, n / 2 + 1)]
    usual = F.when(n > 0, (middle[0] + middle[1]) / 2)
    return near.select("pickup_date", "trips", usual.cast("double").alias("usual_trips")).withColumn(
        "ratio", F.try_divide(F.col("trips").cast("double"), F.col("usual_trips"))
    )


def weekly_from_date_hour(date_hour: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Roll a date-hour aggregate up to ISO weeks (years pooled).

    ``measures`` maps each output column to how its date-hour values combine
    (``sum``). The week is a function of the date, so weekly figures follow
    exactly from date-hour ones without a second scan of the trips.
    """
    week = F.weekofyear(date_of(F.col("year"), F.col("month"), F.col("day"))).alias("week")
    aggs = [getattr(F, how)(col).alias(col) for col, how in measures.items()]
    return date_hour.groupBy(week).agg(*aggs)


TRIPS_BY_DATE_HOUR_SQL = """
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month,
       day(pickup_ts)::INT AS day, hour(pickup_ts)::INT AS hour, count(*) AS trips
FROM trips GROUP BY ALL
"""

TRIPS_BY_WEEK_SQL = """
SELECT weekofyear(pickup_ts)::INT AS week, count(*) AS trips FROM trips GROUP BY ALL
"""

TRIPS_BY_HOUR_SQL = """
SELECT hour(pickup_ts)::INT AS hour, count(*) AS trips FROM trips GROUP BY ALL
"""

TRIPS_BY_MONTH_SQL = """
SELECT month(pickup_ts)::INT AS month, count(*) AS trips FROM trips GROUP BY ALL
"""

TRIPS_BY_YEAR_SQL = """
SELECT year(pickup_ts)::INT AS year, count(*) AS trips FROM trips GROUP BY ALL
"""

TRIPS_BY_DAY_SQL = """
SELECT day(pickup_ts)::INT AS day, count(*) AS trips FROM trips GROUP BY ALL
"""

TRIPS_BY_YEAR_MONTH_SQL = """
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, count(*) AS trips
FROM trips GROUP BY ALL
"""

TRIPS_BY_DAY_OF_YEAR_SQL = """
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month,
       dayofyear(pickup_ts)::INT AS day_of_year, count(*) AS trips
FROM trips GROUP BY ALL
"""

TRIPS_BY_DISTANCE_BAND_SQL = """
WITH coded AS (
  SELECT pickup_ts, distance_mi,
         replace(replace(upper(trim(payment_type, ' ')), 'CAS', 'CSH'), 'CRD', 'CRE') AS payment_type
  FROM trips WHERE total > 0
), banded AS (
  SELECT pickup_ts, payment_type,
         CASE WHEN distance_mi IS NULL OR distance_mi <= 0 THEN 0
              WHEN distance_mi <= 10 THEN 10 WHEN distance_mi <= 20 THEN 20
              WHEN distance_mi <= 30 THEN 30 WHEN distance_mi <= 50 THEN 50
              WHEN distance_mi <= 70 THEN 70 WHEN distance_mi <= 100 THEN 100
              ELSE 200 END AS distance_band
  FROM coded WHERE payment_type IN ('CSH', 'CRE')
)
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, payment_type,
       distance_band::INT AS distance_band, count(*) AS trips
FROM banded WHERE distance_band > 0 GROUP BY ALL
"""

TRIPS_BY_DRIVER_MONTH_SQL = """
SELECT driver_id, year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, count(*) AS trips
FROM trips GROUP BY ALL
"""

TRIPS_BY_DRIVER_DAY_SQL = """
SELECT driver_id, year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month,
       day(pickup_ts)::INT AS day, count(*) AS trips
FROM trips GROUP BY ALL
"""

TRIPS_BY_DRIVER_YEAR_SQL = """
SELECT driver_id, year(pickup_ts)::INT AS year, count(*) AS trips FROM trips GROUP BY ALL
"""

TRIPS_BY_DRIVER_WEEK_SQL = """
SELECT driver_id, isoyear(pickup_ts)::INT AS week_year, weekofyear(pickup_ts)::INT AS week, count(*) AS trips
FROM trips GROUP BY ALL
"""

DAILY_VOLUME_DEVIATION_SQL = """
WITH dates AS (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2013-12-31', INTERVAL 1 DAY))::DATE AS pickup_date),
daily AS (
  SELECT pickup_date, count(pickup_ts) AS trips FROM dates LEFT JOIN trips ON pickup_ts::DATE = pickup_date GROUP BY ALL
), usual AS (
  SELECT a.pickup_date, a.trips, median(b.trips)::DOUBLE AS usual_trips
  FROM daily a JOIN daily b ON abs(a.pickup_date - b.pickup_date) IN (7, 14, 21, 28) GROUP BY ALL
)
SELECT *, trips / nullif(usual_trips, 0) AS ratio FROM usual
"""
