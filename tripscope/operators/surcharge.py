"""Surcharge and passenger reports: sums by calendar grain over all rows.

Surcharges are summed, not counted (``surcharge_share`` has the count);
passenger reports sum the keyed-in passenger counts, implausible ones kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns
from tripscope.functions.measures import share


def sum_by(trips: DataFrame, measure: str, parts: list[str]) -> DataFrame:
    return trips.groupBy(*calendar_columns(parts)).agg(F.sum(measure).alias(measure))


def surcharge_by_period(trips: DataFrame, grain: tuple[str, ...]) -> DataFrame:
    """``(*grain, surcharge)``: exact sum of surcharges."""
    return sum_by(trips, "surcharge", list(grain))


def surcharge_by_date_hour(trips: DataFrame) -> DataFrame:
    return surcharge_by_period(trips, ("year", "month", "day", "hour"))


def surcharge_by_week(trips: DataFrame) -> DataFrame:
    """ISO weeks, years pooled."""
    return surcharge_by_period(trips, ("week",))


def surcharge_by_year_month(trips: DataFrame) -> DataFrame:
    return surcharge_by_period(trips, ("year", "month"))


def surcharge_by_day(trips: DataFrame) -> DataFrame:
    """Day of month, months pooled."""
    return surcharge_by_period(trips, ("day",))


def surcharge_by_year(trips: DataFrame) -> DataFrame:
    return surcharge_by_period(trips, ("year",))


def surcharge_share(trips: DataFrame) -> DataFrame:
    """``(trips, surcharged, share)``; NULL, zero and negative are not surcharged."""
    counted = trips.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("surcharge") > 0).alias("surcharged"),
    )
    return counted.withColumn("share", share(F.col("surcharged"), F.col("trips")))


def surcharge_schedule(trips: DataFrame) -> DataFrame:
    """``(weekday, hour, trips, usual_surcharge, share)``: the amount charged most often, the lowest among equals.

    ``weekday`` runs from 1 = Monday to 7 = Sunday. Trips without a surcharge
    value are left out. Amounts are counted first, so only one row per hour
    and amount is shuffled.
    """
    key = [(F.weekday("pickup_ts") + 1).alias("weekday"), F.hour("pickup_ts").alias("hour")]
    amounts = trips.where("surcharge is not null").groupBy(*key, "surcharge").agg(F.count(F.lit(1)).alias("n"))
    usual = F.min(F.struct((-F.col("n")).alias("order"), "surcharge"))
    return amounts.groupBy("weekday", "hour").agg(F.sum("n").alias("trips"), usual.alias("usual")).select(
        "weekday", "hour", "trips", F.col("usual.surcharge").alias("usual_surcharge"),
        share(-F.col("usual.order"), F.col("trips")).alias("share"),
    )


def passengers_by(trips: DataFrame, parts: list[str]) -> DataFrame:
    """``(*parts, passengers)``: sum of passenger counts."""
    return sum_by(trips, "passengers", parts).withColumn("passengers", F.col("passengers").cast("bigint"))


def passengers_by_hour(trips: DataFrame) -> DataFrame:
    return passengers_by(trips, ["hour"])


def passengers_by_day(trips: DataFrame) -> DataFrame:
    return passengers_by(trips, ["day"])


def passengers_by_month(trips: DataFrame) -> DataFrame:
    return passengers_by(trips, ["month"])


def passengers_by_year(trips: DataFrame) -> DataFrame:
    return passengers_by(trips, ["year"])


SURCHARGE_BY_DATE_HOUR_SQL = """
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, day(pickup_ts)::INT AS day,
       hour(pickup_ts)::INT AS hour, sum(surcharge)::DECIMAL(22,2) AS surcharge
FROM trips GROUP BY ALL
"""

SURCHARGE_BY_WEEK_SQL = """
SELECT weekofyear(pickup_ts)::INT AS week, sum(surcharge)::DECIMAL(22,2) AS surcharge
FROM trips GROUP BY ALL
"""

SURCHARGE_BY_YEAR_MONTH_SQL = """
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month,
       sum(surcharge)::DECIMAL(22,2) AS surcharge
FROM trips GROUP BY ALL
"""

SURCHARGE_BY_DAY_SQL = """
SELECT day(pickup_ts)::INT AS day, sum(surcharge)::DECIMAL(22,2) AS surcharge FROM trips GROUP BY ALL
"""

SURCHARGE_BY_YEAR_SQL = """
SELECT year(pickup_ts)::INT AS year, sum(surcharge)::DECIMAL(22,2) AS surcharge FROM trips GROUP BY ALL
"""

SURCHARGE_SHARE_SQL = """
SELECT count(*) AS trips, count(*) FILTER (WHERE surcharge > 0) AS surcharged,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE surcharge > 0))::DOUBLE / count(*) END AS share
FROM trips
"""

PASSENGERS_BY_HOUR_SQL = """
SELECT hour(pickup_ts)::INT AS hour, sum(passengers)::BIGINT AS passengers FROM trips GROUP BY ALL
"""

PASSENGERS_BY_DAY_SQL = """
SELECT day(pickup_ts)::INT AS day, sum(passengers)::BIGINT AS passengers FROM trips GROUP BY ALL
"""

PASSENGERS_BY_MONTH_SQL = """
SELECT month(pickup_ts)::INT AS month, sum(passengers)::BIGINT AS passengers FROM trips GROUP BY ALL
"""

PASSENGERS_BY_YEAR_SQL = """
SELECT year(pickup_ts)::INT AS year, sum(passengers)::BIGINT AS passengers FROM trips GROUP BY ALL
"""

SURCHARGE_SCHEDULE_SQL = """
WITH amounts AS (
  SELECT isodow(pickup_ts)::INT AS weekday, hour(pickup_ts)::INT AS hour, surcharge, count(*) AS n
  FROM trips WHERE surcharge IS NOT NULL GROUP BY ALL
)
SELECT weekday, hour, sum(n)::BIGINT AS trips,
       first(surcharge ORDER BY n DESC, surcharge) AS usual_surcharge, max(n) / sum(n)::DOUBLE AS share
FROM amounts GROUP BY ALL
"""
