"""Approximate aggregates and sampling.

Distinct drivers use HyperLogLog++ and quantiles use Spark's mergeable
quantile sketch, so both are combined inside each scan task and no group is
ever gathered into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.calendar import calendar_columns
from tripscope.operators.filters import plausible_speed_trips
from tripscope.schema import TRIP_COLUMNS

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_active_drivers_by_month(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(year, month, drivers)``: estimated distinct drivers with a trip."""
    return trips.groupBy(*calendar_columns(["year", "month"])).agg(
        F.approx_count_distinct("driver_id", rsd).alias("drivers")
    )


def approx_speed_quantiles_by_hour(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(hour, trips, p50_mph, p90_mph)`` over plausible trips."""
    q = F.percentile_approx("speed_mph", [0.5, 0.9], accuracy)
    return (
        plausible_speed_trips(trips)
        .groupBy(*calendar_columns(["hour"]))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("hour", "trips", F.col("q")[0].alias("p50_mph"), F.col("q")[1].alias("p90_mph"))
    )


def approx_fare_quantiles_by_month(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(year, month, fares, p25, p50, p75, p99)`` over non-NULL fares."""
    q = F.percentile_approx("fare", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        trips.filter(F.col("fare").isNotNull())
        .groupBy(*calendar_columns(["year", "month"]))
        .agg(F.count(F.lit(1)).alias("fares"), q.alias("q"))
        .select(
            "year",
            "month",
            "fares",
            *[F.col("q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
        )
    )


def sample_trips_by_month(trips: DataFrame, one_in: int = 1000, seed: int = 25) -> DataFrame:
    """A reproducible sample of about one trip in ``one_in`` from every month.

    A row is kept when a seeded 64-bit hash of its contents falls in one
    residue class, so the sample is the same whatever the partitioning or
    row order, is spread evenly over months (each month keeps about
    ``1 / one_in`` of its rows) and needs no shuffle. Exact copies of a row
    are kept or dropped together. Output: the trip columns with the pickup
    ``year`` and ``month`` in front.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in TRIP_COLUMNS])
    return trips.filter(F.pmod(h, F.lit(one_in)) == 0).select(
        *calendar_columns(["year", "month"]), *TRIP_COLUMNS
    )


APPROX_ACTIVE_DRIVERS_BY_MONTH_SQL = """
SELECT year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month,
       count(DISTINCT driver_id) AS drivers
FROM trips GROUP BY ALL
"""
