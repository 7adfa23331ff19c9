"""Trips condensed to a grid for maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.measures import decimal_mean

#: Cells a degree; a power of two, so that cell corners are exact.
CELLS_PER_DEGREE = 128


def trip_map_cells(trips: DataFrame) -> DataFrame:
    """``(cell_lon, cell_lat, hour, pickups, dropoffs, mean_distance)`` per cell and hour of pickup.

    A cell is named by its south-west corner. Both points of a trip count,
    except where coordinates are missing or impossible. The mean distance is
    that of the trips picked up in the cell.
    """
    ends = [
        F.struct(F.col(f"{end}_lon").alias("lon"), F.col(f"{end}_lat").alias("lat"), F.lit(end == "pickup").alias("is_pickup"))
        for end in ("pickup", "dropoff")
    ]
    points = trips.select(F.hour("pickup_ts").alias("hour"), "distance_mi", F.inline(F.array(*ends)))
    points = points.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    cell = [(F.floor(F.col(c) * CELLS_PER_DEGREE) / CELLS_PER_DEGREE).alias(f"cell_{c}") for c in ("lon", "lat")]
    return points.groupBy(*cell, "hour").agg(
        F.count_if("is_pickup").alias("pickups"),
        F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        decimal_mean(F.when(F.col("is_pickup"), F.col("distance_mi"))).alias("mean_distance"),
    )


TRIP_MAP_CELLS_SQL = """
WITH points AS (
  SELECT pickup_lon AS lon, pickup_lat AS lat, hour(pickup_ts)::INT AS hour, distance_mi, 1 AS pickup FROM trips
  UNION ALL
  SELECT dropoff_lon, dropoff_lat, hour(pickup_ts)::INT, NULL, 0 FROM trips
)
SELECT floor(lon * 128) / 128 AS cell_lon, floor(lat * 128) / 128 AS cell_lat, hour,
       sum(pickup)::BIGINT AS pickups, sum(1 - pickup)::BIGINT AS dropoffs,
       sum(distance_mi)::DOUBLE / count(distance_mi) AS mean_distance
FROM points WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY ALL
"""
