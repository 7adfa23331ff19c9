"""Driver earnings: gross ``total`` per driver and period, and its means.

Earnings take every row with no filter, so negative, disputed and duplicate
trips count. A mean covers only drivers with a trip in the period, each
driver once; drivers whose sum is NULL (all totals NULL) are left out of it.

The per-driver sums are a two-level aggregation: the first ``groupBy`` is
combined inside each scan task, so a placeholder licence carrying a large
share of all rows reaches the shuffle as one row per task, not as a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns
from tripscope.functions.measures import decimal_mean


def driver_earnings(trips: DataFrame, grain: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """``(*grain, driver_id, earnings)``: exact sum of ``total`` per driver and period."""
    return trips.groupBy(*calendar_columns(list(grain)), "driver_id").agg(F.sum("total").alias("earnings"))


def driver_earnings_by_month(trips: DataFrame) -> DataFrame:
    return driver_earnings(trips, ("year", "month"))


def mean_earnings(trips: DataFrame, grain: tuple[str, ...]) -> DataFrame:
    """``(*grain, mean_earnings)``: mean over active drivers of their period sums."""
    return driver_earnings(trips, grain).groupBy(*grain).agg(decimal_mean("earnings").alias("mean_earnings"))


def mean_earnings_by_month(trips: DataFrame) -> DataFrame:
    return mean_earnings(trips, ("year", "month"))


def mean_earnings_by_year(trips: DataFrame) -> DataFrame:
    """Not derivable from the monthly means: a driver counts once per year."""
    return mean_earnings(trips, ("year",))


def mean_earnings_overall(trips: DataFrame) -> DataFrame:
    """``(drivers, mean_earnings)`` over each driver's all-time sum."""
    per_driver = trips.groupBy("driver_id").agg(F.sum("total").alias("earnings"))
    return per_driver.agg(
        F.count(F.lit(1)).alias("drivers"),
        decimal_mean("earnings").alias("mean_earnings"),
    )


DRIVER_EARNINGS_BY_MONTH_SQL = """
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, driver_id,
       sum(total)::DECIMAL(22,2) AS earnings
FROM trips GROUP BY ALL
"""

MEAN_EARNINGS_BY_MONTH_SQL = """
WITH per_driver AS (
  SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, driver_id,
         sum(total) AS earnings
  FROM trips GROUP BY ALL
)
SELECT year, month, sum(earnings)::DOUBLE / count(earnings) AS mean_earnings
FROM per_driver GROUP BY ALL
"""

MEAN_EARNINGS_BY_YEAR_SQL = """
WITH per_driver AS (
  SELECT year(pickup_ts)::INT AS year, driver_id, sum(total) AS earnings
  FROM trips GROUP BY ALL
)
SELECT year, sum(earnings)::DOUBLE / count(earnings) AS mean_earnings
FROM per_driver GROUP BY ALL
"""

MEAN_EARNINGS_OVERALL_SQL = """
WITH per_driver AS (SELECT driver_id, sum(total) AS earnings FROM trips GROUP BY ALL)
SELECT count(*) AS drivers, sum(earnings)::DOUBLE / count(earnings) AS mean_earnings
FROM per_driver
"""
