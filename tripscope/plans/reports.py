"""Reports over a data folder: one function per report, ``(spark, data_dir)``.

``data_dir`` holds the stored trip table as ``trips.parquet`` (a Parquet file
or folder, flat or partitioned by source year and month). Each function reads
the whole table and returns the report as a lazy DataFrame; nothing runs
until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import (
    approx,
    drivers,
    earnings,
    filters,
    findings,
    map_cells,
    payments,
    profiles,
    speed,
    surcharge,
    tips,
    volume,
)
from tripscope.session import table_path
from tripscope.sources.tables import read_trip_table


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored trip table of ``data_dir``."""
    return read_trip_table(spark, table_path(data_dir, "trips"))


def trips_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_date_hour(read_trips(spark, data_dir))


def trips_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_week(read_trips(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_hour(read_trips(spark, data_dir))


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_month(read_trips(spark, data_dir))


def trips_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_year(read_trips(spark, data_dir))


def trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_day(read_trips(spark, data_dir))


def trips_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_year_month(read_trips(spark, data_dir))


def trips_by_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_day_of_year(read_trips(spark, data_dir))


def trips_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_distance_band(read_trips(spark, data_dir))


def trips_by_driver_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_driver_month(read_trips(spark, data_dir))


def payment_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_trips_by_month(read_trips(spark, data_dir))


def payment_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_amount_by_month(read_trips(spark, data_dir))


def payment_amount_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_amount_by_year(read_trips(spark, data_dir))


def disputes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.disputes_by_hour(read_trips(spark, data_dir))


def disputes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.disputes_by_month(read_trips(spark, data_dir))


def disputed_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.disputed_amount_by_month(read_trips(spark, data_dir))


def disputes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.disputes_by_year(read_trips(spark, data_dir))


def payment_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_code_audit(read_trips(spark, data_dir))


def driver_earnings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.driver_earnings_by_month(read_trips(spark, data_dir))


def mean_earnings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.mean_earnings_by_month(read_trips(spark, data_dir))


def mean_earnings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.mean_earnings_by_year(read_trips(spark, data_dir))


def mean_earnings_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.mean_earnings_overall(read_trips(spark, data_dir))


def speed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed.speed_by_month(read_trips(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed.speed_by_hour(read_trips(spark, data_dir))


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed.speed_histogram(read_trips(spark, data_dir))


def tips_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.tips_by_day_hour(read_trips(spark, data_dir))


def tips_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.tips_by_driver(read_trips(spark, data_dir))


def tips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.tips_by_day(read_trips(spark, data_dir))


def tips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.tips_by_hour(read_trips(spark, data_dir))


def tip_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.tip_trend_by_month(read_trips(spark, data_dir))


def surcharge_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.surcharge_by_date_hour(read_trips(spark, data_dir))


def surcharge_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.surcharge_by_week(read_trips(spark, data_dir))


def surcharge_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.surcharge_by_year_month(read_trips(spark, data_dir))


def surcharge_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.surcharge_share(read_trips(spark, data_dir))


def passengers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.passengers_by_hour(read_trips(spark, data_dir))


def passengers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.passengers_by_day(read_trips(spark, data_dir))


def passengers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.passengers_by_month(read_trips(spark, data_dir))


def passengers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.passengers_by_year(read_trips(spark, data_dir))


def monthly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.monthly_kpi_summary(read_trips(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hourly_profile(read_trips(spark, data_dir))


def driver_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.driver_month_profile(read_trips(spark, data_dir))


def time_grain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.time_grain_summary(read_trips(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.quality_profile(read_trips(spark, data_dir))


def approx_active_drivers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_active_drivers_by_month(read_trips(spark, data_dir))


def approx_speed_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_speed_quantiles_by_hour(read_trips(spark, data_dir))


def approx_fare_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles_by_month(read_trips(spark, data_dir))


def sample_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_trips_by_month(read_trips(spark, data_dir))


def trip_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.trip_time_audit(read_trips(spark, data_dir))


def surcharge_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.surcharge_schedule(read_trips(spark, data_dir))


def holiday_distance_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.holiday_distance_shift(read_trips(spark, data_dir))


def published_findings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.published_findings_check(read_trips(spark, data_dir))


def daily_volume_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.daily_volume_deviation(read_trips(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_shifts(read_trips(spark, data_dir))


def shared_driver_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.shared_driver_licences(read_trips(spark, data_dir))


def trip_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_cells.trip_map_cells(read_trips(spark, data_dir))


def trips_by_driver_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_driver_day(read_trips(spark, data_dir))


def trips_by_driver_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_driver_year(read_trips(spark, data_dir))


def trips_by_driver_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.trips_by_driver_week(read_trips(spark, data_dir))


def speeding_trips_by_month(spark: SparkSession, data_dir: str, limit_mph: float | int = 50) -> DataFrame:
    """Per pickup month, the share of plausible trips faster than ``limit_mph``."""
    return speed.speeding_trips_by_month(read_trips(spark, data_dir), limit_mph)


def surcharge_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.surcharge_by_day(read_trips(spark, data_dir))


def surcharge_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return surcharge.surcharge_by_year(read_trips(spark, data_dir))


def tip_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.tip_trend_by_year(read_trips(spark, data_dir))


def speeding_trips(spark: SparkSession, data_dir: str, limit_mph: float | int = 50) -> DataFrame:
    """Share of plausible trips faster than ``limit_mph`` (50 by default)."""
    return speed.speeding_trips(read_trips(spark, data_dir), limit_mph)


def scan_trip_years(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2011, 2012)) -> DataFrame:
    """The stored rows of the given source years, unchanged, duplicates kept."""
    return read_trip_table(spark, table_path(data_dir, "trips"), years=years)


def day_locations(spark: SparkSession, data_dir: str, date: str = "2010-12-25") -> DataFrame:
    """All trips picked up on ``date`` with hour and coordinates, for a map."""
    return filters.day_locations(read_trips(spark, data_dir), date)


SCAN_TRIP_YEARS_SQL = """
SELECT * FROM trips WHERE source_year IN (2011, 2012)
"""


DAY_LOCATIONS_SQL = """
SELECT hour(pickup_ts)::INT AS hour, pickup_lon, pickup_lat, dropoff_lon, dropoff_lat, distance_mi
FROM trips
WHERE pickup_ts >= TIMESTAMP '2010-12-25 00:00:00' AND pickup_ts < TIMESTAMP '2010-12-26 00:00:00'
"""
