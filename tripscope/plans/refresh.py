"""Stored reports that follow the monthly ingest.

``REPORTS`` says for each stored report what it is made from, and so what an
ingest changes in it:

* Monthly reports have rows per pickup year and month. Only the months that
  lost or gained trips are computed again.
* Rolled-up reports pool the months of a monthly report. They are summed up again
  from the stored one, not from the trips.
* The others need all trips, or all trips with their zones. Zones are assigned
  to new source months only.

A refresh compares the months of the trip table with those that the stored reports
were made from, as their record says. So it also makes up for earlier ingests whose
refresh was stopped or never ran. All reports of a refresh are published in one
step: readers see either the old ones or the new ones.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import Month, calendar_columns, date_of, in_months
from tripscope.functions.measures import decimal_mean
from tripscope.operators import (
    approx,
    drivers,
    earnings,
    findings,
    map_cells,
    payments,
    profiles,
    speed,
    surcharge,
    tips,
    volume,
)
from tripscope.operators import zones as zone_operators
from tripscope.plans import feeds as feed_jobs
from tripscope.plans import zones as zone_jobs
from tripscope.schema import PARTITION_COLUMNS
from tripscope.session import output_path, source_tag, table_path
from tripscope.sources.tables import read_trip_table
from tripscope.sources.versions import (
    changed_months,
    month_versions,
    new_version,
    publish_version,
    published_versions,
    read_months,
    source_months,
)

TRIPS, ZONED_TRIPS = "trips", "zoned trips"
PARALLEL_REPORTS = 4
_REFRESHED = "report string, months_refreshed bigint, rows_written bigint"


@dataclass(frozen=True)
class StoredReport:
    """``build`` makes the report from ``source``: the trips, the zoned trips or a monthly report."""

    build: Callable[[DataFrame], DataFrame]
    source: str = TRIPS
    monthly: bool = False


def _monthly(build: Callable[[DataFrame], DataFrame]) -> StoredReport:
    return StoredReport(build, monthly=True)


def _summed(source: str, measure: str, *keys: str) -> StoredReport:
    """Sum a measure of a monthly report over ``keys``; ``week`` and ``week_year`` follow from its dates."""

    def build(rows: DataFrame) -> DataFrame:
        if "week" in keys:
            day = date_of(F.col("year"), F.col("month"), F.col("day"))
            rows = rows.withColumn("pickup_ts", day).select(
                "*", *calendar_columns([k for k in keys if k in ("week", "week_year")])
            )
        kind = rows.schema[measure].dataType
        return rows.groupBy(*keys).agg(F.sum(measure).cast(kind).alias(measure))

    return StoredReport(build, source)


def _mean_earnings(*keys: str) -> Callable[[DataFrame], DataFrame]:
    def build(monthly: DataFrame) -> DataFrame:
        per_driver = monthly.groupBy(*keys, "driver_id").agg(F.sum("earnings").alias("earnings"))
        drivers = [] if keys else [F.count(F.lit(1)).alias("drivers")]
        return per_driver.groupBy(*keys).agg(*drivers, decimal_mean("earnings").alias("mean_earnings"))

    return build


REPORTS: dict[str, StoredReport] = {
    "trips_by_date_hour": _monthly(volume.trips_by_date_hour),
    "trips_by_year_month": _monthly(volume.trips_by_year_month),
    "trips_by_day_of_year": _monthly(volume.trips_by_day_of_year),
    "trips_by_distance_band": _monthly(volume.trips_by_distance_band),
    "trips_by_driver_month": _monthly(volume.trips_by_driver_month),
    "trips_by_driver_day": _monthly(volume.trips_by_driver_day),
    "payment_trips_by_month": _monthly(payments.payment_trips_by_month),
    "payment_amount_by_month": _monthly(payments.payment_amount_by_month),
    "disputes_by_month": _monthly(payments.disputes_by_month),
    "disputed_amount_by_month": _monthly(payments.disputed_amount_by_month),
    "driver_earnings_by_month": _monthly(earnings.driver_earnings_by_month),
    "mean_earnings_by_month": _monthly(earnings.mean_earnings_by_month),
    "speed_by_month": _monthly(speed.speed_by_month),
    "speeding_trips_by_month": _monthly(speed.speeding_trips_by_month),
    "surcharge_by_date_hour": _monthly(surcharge.surcharge_by_date_hour),
    "surcharge_by_year_month": _monthly(surcharge.surcharge_by_year_month),
    "tip_trend_by_month": _monthly(tips.tip_trend_by_month),
    "monthly_kpi_summary": _monthly(profiles.monthly_kpi_summary),
    "driver_month_profile": _monthly(profiles.driver_month_profile),
    "approx_active_drivers_by_month": _monthly(approx.approx_active_drivers_by_month),
    "approx_fare_quantiles_by_month": _monthly(approx.approx_fare_quantiles_by_month),
    "trips_by_week": _summed("trips_by_date_hour", "trips", "week"),
    "trips_by_hour": _summed("trips_by_date_hour", "trips", "hour"),
    "trips_by_day": _summed("trips_by_date_hour", "trips", "day"),
    "trips_by_month": _summed("trips_by_date_hour", "trips", "month"),
    "trips_by_year": _summed("trips_by_date_hour", "trips", "year"),
    "trips_by_driver_week": _summed("trips_by_driver_day", "trips", "driver_id", "week_year", "week"),
    "trips_by_driver_year": _summed("trips_by_driver_month", "trips", "driver_id", "year"),
    "payment_amount_by_year": _summed("payment_amount_by_month", "amount", "year", "payment_type"),
    "surcharge_by_week": _summed("surcharge_by_date_hour", "surcharge", "week"),
    "surcharge_by_day": _summed("surcharge_by_date_hour", "surcharge", "day"),
    "surcharge_by_year": _summed("surcharge_by_date_hour", "surcharge", "year"),
    "mean_earnings_by_year": StoredReport(_mean_earnings("year"), "driver_earnings_by_month"),
    "mean_earnings_overall": StoredReport(_mean_earnings(), "driver_earnings_by_month"),
    "disputes_by_hour": StoredReport(payments.disputes_by_hour),
    "disputes_by_year": StoredReport(payments.disputes_by_year),
    "payment_code_audit": StoredReport(payments.payment_code_audit),
    "speed_by_hour": StoredReport(speed.speed_by_hour),
    "speed_histogram": StoredReport(speed.speed_histogram),
    "speeding_trips": StoredReport(speed.speeding_trips),
    "approx_speed_quantiles_by_hour": StoredReport(approx.approx_speed_quantiles_by_hour),
    "surcharge_share": StoredReport(surcharge.surcharge_share),
    "passengers_by_hour": StoredReport(surcharge.passengers_by_hour),
    "passengers_by_day": StoredReport(surcharge.passengers_by_day),
    "passengers_by_month": StoredReport(surcharge.passengers_by_month),
    "passengers_by_year": StoredReport(surcharge.passengers_by_year),
    "tips_by_day_hour": StoredReport(tips.tips_by_day_hour),
    "tips_by_driver": StoredReport(tips.tips_by_driver),
    "tips_by_day": StoredReport(tips.tips_by_day),
    "tips_by_hour": StoredReport(tips.tips_by_hour),
    "tip_trend_by_year": StoredReport(tips.tip_trend_by_year),
    "hourly_profile": StoredReport(profiles.hourly_profile),
    "time_grain_summary": StoredReport(profiles.time_grain_summary),
    "quality_profile": StoredReport(profiles.quality_profile),
    "trip_time_audit": StoredReport(profiles.trip_time_audit),
    "surcharge_schedule": StoredReport(surcharge.surcharge_schedule),
    "holiday_distance_shift": StoredReport(findings.holiday_distance_shift),
    "published_findings_check": StoredReport(findings.published_findings_check),
    "daily_volume_deviation": StoredReport(volume.daily_volume_deviation),
    "driver_shifts": StoredReport(drivers.driver_shifts),
    "shared_driver_licences": StoredReport(drivers.shared_driver_licences),
    "trip_map_cells": StoredReport(map_cells.trip_map_cells),
    "borough_hourly_flows": StoredReport(zone_operators.borough_hourly_flows, ZONED_TRIPS),
    "pickup_neighborhood_summary": StoredReport(zone_operators.pickup_neighborhood_summary, ZONED_TRIPS),
    "dropoff_neighborhood_summary": StoredReport(zone_operators.dropoff_neighborhood_summary, ZONED_TRIPS),
    "pickup_borough_summary": StoredReport(zone_operators.pickup_borough_summary, ZONED_TRIPS),
    "dropoff_borough_summary": StoredReport(zone_operators.dropoff_borough_summary, ZONED_TRIPS),
    "borough_flows": StoredReport(zone_operators.borough_flows, ZONED_TRIPS),
    "zone_hourly_pickups": StoredReport(zone_operators.zone_hourly_pickups, ZONED_TRIPS),
    "zone_speed_summary": StoredReport(zone_operators.zone_speed_summary, ZONED_TRIPS),
}


def months_of(trips: DataFrame, *columns: str) -> set[Month]:
    """Distinct years and months of some trips, by pickup or by ``columns``; one row a month reaches the driver."""
    keys = [F.col(c) for c in columns] or [F.year("pickup_ts"), F.month("pickup_ts")]
    return {tuple(r) for r in trips.select(*keys).distinct().collect() if None not in r}


def trips_of_pickup_months(trips: DataFrame, months: set[Month]) -> DataFrame:
    """Trips picked up in ``months``, wherever their feed files put them.

    A first scan of the pickup times finds the source months that hold such
    trips, so that the reports read only those.
    """
    picked_up = trips.where(in_months(F.year("pickup_ts"), F.month("pickup_ts"), months))
    return picked_up.where(in_months(*PARTITION_COLUMNS, months_of(picked_up, *PARTITION_COLUMNS)))


def _reports_root(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "stored_reports", source_tag(data_dir))


def refresh_zoned_trips(spark: SparkSession, data_dir: str, trips: DataFrame, now: dict[Month, str]) -> DataFrame:
    """All trips with their zones; only source months that changed are assigned again.

    ``now`` names the folder of each ingested month of ``trips``.
    """
    root = output_path(spark, "zoned_trips", source_tag(data_dir))
    records = published_versions(spark, root)
    changed = changed_months(source_months(records[-1]), now) if records else months_of(trips, *PARTITION_COLUMNS)
    zoned = zone_jobs.with_zones(spark, data_dir, trips)
    if changed:
        folder = new_version(root)
        rows = zone_jobs.with_zones(spark, data_dir, trips.where(in_months(*PARTITION_COLUMNS, changed)))
        rows.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).parquet(folder)
        publish_version(spark, root, folder, changed, now)
        records = published_versions(spark, root)
    return read_months(spark, month_versions(records), zoned.schema, PARTITION_COLUMNS)


def refresh_reports(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Bring all stored reports up to date with the trip table.

    Returns ``(report, months_refreshed, rows_written)``; a report that pools
    all months shows 0 months. If no month was ingested since the last refresh,
    nothing is written and the result is empty. Only ingested months count
    as changes, not changes to the stored ``trips`` themselves.
    """
    table = table or feed_jobs.stored_trip_table(spark, data_dir)
    root = _reports_root(spark, data_dir)
    records = published_versions(spark, root)
    now = month_versions(published_versions(spark, table))
    base = read_trip_table(spark, table_path(data_dir, "trips"))
    trips = feed_jobs.ingested_trips(spark, table, base, now)
    stored = month_versions(records)
    if records and set(records[-1].parts) == set(REPORTS):
        before = source_months(records[-1])
        changed = changed_months(before, now)
        if not changed:
            return spark.createDataFrame([], _REFRESHED)
        lost = feed_jobs.ingested_trips(spark, table, base, before)
        months = months_of(lost.unionAll(trips).where(in_months(*PARTITION_COLUMNS, changed)))
        recent = trips_of_pickup_months(trips, months)
    else:
        # A first run, or one with other reports than before.
        months, recent = months_of(trips) | set(stored), trips
    version = new_version(root)
    stored |= dict.fromkeys(months, version)
    zoned = refresh_zoned_trips(spark, data_dir, trips, now)

    def write(name: str) -> tuple[str, int, int]:
        report = REPORTS[name]
        if report.monthly:
            source = recent
        elif report.source in REPORTS:
            source = _read_monthly(spark, report.source, trips, stored)
        else:
            source = zoned if report.source == ZONED_TRIPS else trips
        rows, path = report.build(source), f"{version}/{name}"
        rows.write.parquet(path)
        # Counted from the files: a session that has observed a query can't score newly trained models.
        written = spark.read.schema(rows.schema).parquet(path).count()
        return name, len(months) if report.monthly else 0, written

    results = []
    # Small reports leave most executors idle, so a few are written at a time.
    with ThreadPoolExecutor(PARALLEL_REPORTS) as pool:
        for monthly in (True, False):
            results += pool.map(write, [name for name, r in REPORTS.items() if r.monthly == monthly])
    publish_version(spark, root, version, months, now, REPORTS)
    return spark.createDataFrame(results, _REFRESHED)


def _read_monthly(spark: SparkSession, name: str, trips: DataFrame, versions: dict[Month, str]) -> DataFrame:
    schema = REPORTS[name].build(trips).schema
    return read_months(spark, versions, schema, ("year", "month"), part=name)


def ingest_and_refresh(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Ingest the feed files of ``data_dir``, then refresh the stored reports; see :func:`refresh_reports`."""
    table = table or feed_jobs.stored_trip_table(spark, data_dir)
    feed_jobs.ingest_feeds(spark, feed_jobs.trip_lines(spark, data_dir), feed_jobs.fare_lines(spark, data_dir), table)
    return refresh_reports(spark, data_dir, table)


def read_stored_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored report as the last refresh left it."""
    records = published_versions(spark, _reports_root(spark, data_dir))
    if not records:
        raise ValueError(f"no reports are stored for {data_dir}")
    if REPORTS[name].monthly:
        return _read_monthly(spark, name, read_trip_table(spark, table_path(data_dir, "trips")), month_versions(records))
    return spark.read.parquet(f"{records[-1].version}/{name}")
