"""Tell usable trips from impossible, repeated and contradictory ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.measures import DEFAULT_MAX_MPH, below_speed, usable_for_speed
from tripscope.schema import JOIN_KEYS, TRIP_COLUMNS


def trip_defects(max_mph: float | int = DEFAULT_MAX_MPH) -> dict[str, Column]:
    """What makes a trip impossible, by name; a NULL never does."""
    return {
        "negative_fare": F.col("fare") < 0,
        "negative_tip": F.col("tip") < 0,
        "implausible_speed": usable_for_speed() & ~below_speed(max_mph),
    }


def with_defects(trips: DataFrame) -> DataFrame:
    """Add ``defects``, the names of all defects of a trip; an empty array for a clean one."""
    named = [F.when(found, F.lit(name)) for name, found in trip_defects().items()]
    return trips.withColumn("defects", F.array_compact(F.array(*named)))


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Every distinct row once, with ``contested``: whether another distinct row has the same trip key.

    Rows are copies if all columns are equal, NULL equal to NULL. Copies are
    combined before the shuffle. Rows that contradict each other all stay.
    """
    rows = trips.select(*TRIP_COLUMNS).distinct()
    same_trip = Window.partitionBy(*JOIN_KEYS)
    return rows.withColumn("contested", F.count(F.lit(1)).over(same_trip) > 1)


_DEFECTS_SQL = """fare < 0 AS negative_fare, tip < 0 AS negative_tip,
       duration_s > 0 AND distance_mi > 0 AND distance_mi * 3600 >= 100 * duration_s::BIGINT AS implausible_speed"""

CLEAN_TRIP_TABLE_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)} FROM (SELECT *, {_DEFECTS_SQL} FROM trips)
WHERE NOT (coalesce(negative_fare, false) OR coalesce(negative_tip, false) OR coalesce(implausible_speed, false))
"""

DEDUPLICATE_TRIP_TABLE_SQL = f"SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM trips"
