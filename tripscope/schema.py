"""Schemas of the trip table and of the two raw feeds.

Money and distance are exact ``decimal(12,2)``; times are wall-clock
``timestamp_ntz`` so that calendar parts never depend on a session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# Columns of the trip feed, in file order (store_flag is read and dropped).
TRIP_FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("car_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("vendor", T.StringType()),
    ("rate_code", T.IntegerType()),
    ("store_flag", T.StringType()),
    ("pickup_ts", T.TimestampNTZType()),
    ("dropoff_ts", T.TimestampNTZType()),
    ("passengers", T.IntegerType()),
    ("duration_s", T.IntegerType()),
    ("distance_mi", MONEY),
    ("pickup_lon", T.DoubleType()),
    ("pickup_lat", T.DoubleType()),
    ("dropoff_lon", T.DoubleType()),
    ("dropoff_lat", T.DoubleType()),
]

# Columns of the fare feed, in file order.
FARE_FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("car_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("vendor", T.StringType()),
    ("pickup_ts", T.TimestampNTZType()),
    ("payment_type", T.StringType()),
    ("fare", MONEY),
    ("surcharge", MONEY),
    ("mta_tax", MONEY),
    ("tip", MONEY),
    ("tolls", MONEY),
    ("total", MONEY),
]

# The columns both feeds carry; a trip and its fare match on them.
JOIN_KEYS = ["car_id", "driver_id", "vendor", "pickup_ts"]

FARE_VALUE_COLUMNS = ["payment_type", "fare", "surcharge", "mta_tax", "tip", "tolls", "total"]

PARTITION_COLUMNS = ["source_year", "source_month"]

TRIP_COLUMNS: list[str] = (
    [name for name, _ in TRIP_FEED_FIELDS if name != "store_flag"]
    + FARE_VALUE_COLUMNS
    + PARTITION_COLUMNS
)

_TYPES = dict(TRIP_FEED_FIELDS) | dict(FARE_FEED_FIELDS) | {
    "source_year": T.IntegerType(),
    "source_month": T.IntegerType(),
}

TRIP_SCHEMA = T.StructType([T.StructField(name, _TYPES[name], True) for name in TRIP_COLUMNS])
