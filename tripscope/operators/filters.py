"""Row filters the reports share.

Each report applies only the filters listed for it; there is no global
"clean trips" step. A NULL predicate drops the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.measures import (
    DEFAULT_MAX_MPH,
    distance_band,
    plausible_speed,
    speed_bin,
    speed_mph,
    usable_for_speed,
)
from tripscope.functions.payment import CARD, CASH, DISPUTED, normalized_payment


def charged_trips(trips: DataFrame) -> DataFrame:
    """Trips with a positive total (NULL total dropped)."""
    return trips.filter(F.col("total") > 0)


def with_normalized_payment(trips: DataFrame) -> DataFrame:
    """Replace ``payment_type`` by its normalized code."""
    return trips.withColumn("payment_type", normalized_payment("payment_type"))


def cash_or_card_trips(trips: DataFrame) -> DataFrame:
    """Charged trips whose normalized code is cash (CSH) or card (CRE)."""
    return with_normalized_payment(charged_trips(trips)).filter(F.col("payment_type").isin(CASH, CARD))


def disputed_trips(trips: DataFrame) -> DataFrame:
    """Charged trips whose normalized code is DIS."""
    return with_normalized_payment(charged_trips(trips)).filter(F.col("payment_type") == DISPUTED)


def tipped_trips(trips: DataFrame) -> DataFrame:
    """Trips with a positive tip."""
    return trips.filter(F.col("tip") > 0)


def with_speed(trips: DataFrame) -> DataFrame:
    """Trips usable for speed (positive duration and distance) with ``speed_mph``."""
    return trips.filter(usable_for_speed()).withColumn("speed_mph", speed_mph())


def plausible_speed_trips(trips: DataFrame, max_mph: float | int = DEFAULT_MAX_MPH) -> DataFrame:
    """Usable trips strictly slower than ``max_mph``, with ``speed_mph``."""
    return trips.filter(plausible_speed(max_mph)).withColumn("speed_mph", speed_mph())


def with_speed_bin(trips: DataFrame) -> DataFrame:
    """Usable trips with ``speed_bin``: speed truncated to 0.1 mph, no cap."""
    return trips.filter(usable_for_speed()).withColumn("speed_bin", speed_bin())


def with_distance_band(trips: DataFrame) -> DataFrame:
    """Trips with ``distance_band`` (10, 20, 30, 50, 70, 100, 200, or 0 for
    zero, negative or NULL distances)."""
    return trips.withColumn("distance_band", distance_band())


def day_locations(trips: DataFrame, date: str) -> DataFrame:
    """All trips picked up on ``date`` (``yyyy-MM-dd``, wall clock), whatever
    their source month: ``(hour, pickup_lon, pickup_lat, dropoff_lon,
    dropoff_lat, distance_mi)``. The half-open time range is a plain
    comparison on ``pickup_ts``, so the Parquet reader skips row groups
    outside that day."""
    start = F.to_timestamp_ntz(F.lit(f"{date} 00:00:00"))
    end = F.timestamp_add("DAY", F.lit(1), start)
    return trips.filter((F.col("pickup_ts") >= start) & (F.col("pickup_ts") < end)).select(
        F.hour("pickup_ts").alias("hour"), "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "distance_mi"
    )


def select_trips(trips: DataFrame, columns: dict[str, str] | list[str]) -> DataFrame:
    """Project (and, given a mapping of new name to column, rename) columns."""
    if isinstance(columns, dict):
        return trips.select(*[F.col(src).alias(dst) for dst, src in columns.items()])
    return trips.select(*columns)
