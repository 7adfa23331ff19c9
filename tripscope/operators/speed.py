"""Speed reports.

Means are unweighted means of per-trip speed over plausible trips (strictly
below 100 mph), not total miles over total hours. The histogram keeps every
usable trip with no cap, so that anomalous months and meters show. Months
whose durations are in another unit are reported as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns
from tripscope.functions.measures import DEFAULT_MAX_MPH, above_speed, share
from tripscope.operators.filters import plausible_speed_trips, with_speed_bin


def speed_by(trips: DataFrame, parts: list[str], max_mph: float | int = DEFAULT_MAX_MPH) -> DataFrame:
    return plausible_speed_trips(trips, max_mph).groupBy(*calendar_columns(parts)).agg(
        F.avg("speed_mph").alias("mean_mph")
    )


def speed_by_month(trips: DataFrame) -> DataFrame:
    """``(year, month, mean_mph)``."""
    return speed_by(trips, ["year", "month"])


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """``(hour, mean_mph)``."""
    return speed_by(trips, ["hour"])


def speed_histogram(trips: DataFrame) -> DataFrame:
    """``(speed_bin, trips)``: usable trips per 0.1 mph bin, truncated, no cap."""
    return with_speed_bin(trips).groupBy("speed_bin").agg(F.count(F.lit(1)).alias("trips"))


def speeding_trips(trips: DataFrame, limit_mph: float | int = 50) -> DataFrame:
    """``(trips, speeding, share)``: plausible trips strictly faster than ``limit_mph``."""
    counted = plausible_speed_trips(trips).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(above_speed(limit_mph)).alias("speeding"),
    )
    return counted.withColumn("share", share(F.col("speeding"), F.col("trips")))


def speeding_trips_by_month(trips: DataFrame, limit_mph: float | int = 50) -> DataFrame:
    """``(year, month, trips, speeding, share)``: per pickup month, plausible
    trips and those strictly faster than ``limit_mph``."""
    counted = plausible_speed_trips(trips).groupBy(*calendar_columns(["year", "month"])).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(above_speed(limit_mph)).alias("speeding"),
    )
    return counted.withColumn("share", share(F.col("speeding"), F.col("trips")))


_PLAUSIBLE_SQL = "duration_s > 0 AND distance_mi > 0 AND distance_mi * 3600 < 100 * duration_s::BIGINT"
_SPEED_SQL = "distance_mi::DOUBLE * 3600.0 / duration_s::DOUBLE"

SPEED_BY_MONTH_SQL = f"""
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, avg({_SPEED_SQL}) AS mean_mph
FROM trips WHERE {_PLAUSIBLE_SQL} GROUP BY ALL
"""

SPEED_BY_HOUR_SQL = f"""
SELECT hour(pickup_ts)::INT AS hour, avg({_SPEED_SQL}) AS mean_mph
FROM trips WHERE {_PLAUSIBLE_SQL} GROUP BY ALL
"""

SPEED_HISTOGRAM_SQL = """
SELECT (((distance_mi * 100)::HUGEINT * 360 // duration_s::HUGEINT)::DECIMAL(20,0) / 10)::DECIMAL(20,1)
         AS speed_bin,
       count(*) AS trips
FROM trips WHERE duration_s > 0 AND distance_mi > 0 GROUP BY ALL
"""

SPEEDING_TRIPS_SQL = f"""
SELECT count(*) AS trips,
       count(*) FILTER (WHERE distance_mi * 3600 > 50 * duration_s::BIGINT) AS speeding,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE distance_mi * 3600 > 50 * duration_s::BIGINT))::DOUBLE / count(*)
       END AS share
FROM trips WHERE {_PLAUSIBLE_SQL}
"""

SPEEDING_TRIPS_BY_MONTH_SQL = f"""
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, count(*) AS trips,
       count(*) FILTER (WHERE distance_mi * 3600 > 50 * duration_s::BIGINT) AS speeding,
       (count(*) FILTER (WHERE distance_mi * 3600 > 50 * duration_s::BIGINT))::DOUBLE / count(*) AS share
FROM trips WHERE {_PLAUSIBLE_SQL} GROUP BY ALL
"""
