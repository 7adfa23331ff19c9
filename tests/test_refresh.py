"""After each refresh, every stored report equals the report made afresh from the trips."""

from __future__ import annotations

import inspect
import os

import pytest

from oracle_check import assert_equal_rows
from tripscope.plans import feeds as feed_jobs
from tripscope.plans import models, refresh, reports, zones
from tripscope.sources.tables import read_trip_table

#: These return trips, not a report on them.
TRIP_LISTS = {"read_trips", "sample_trips_by_month", "scan_trip_years", "day_locations"}
#: Quantile sketches depend on the order in which they are merged.
INEXACT = {"approx_fare_quantiles_by_month", "approx_speed_quantiles_by_hour"}


def test_no_report_is_forgotten():
    made_here = {n for n, f in inspect.getmembers(reports, inspect.isfunction) if f.__module__ == reports.__name__}
    assert set(refresh.REPORTS) == (made_here - TRIP_LISTS) | set(zones.ZONE_REPORTS)


def _check(spark, data_dir, table, monkeypatch):
    trips = feed_jobs.current_trips(spark, data_dir, table).cache()
    for module in (reports, zones):
        monkeypatch.setattr(module, "read_trips", lambda *_: trips)
    for name in sorted(refresh.REPORTS):
        fresh = getattr(reports, name, None) or getattr(zones, name)
        kept, fresh = refresh.read_stored_report(spark, data_dir, name), fresh(spark, data_dir)
        assert kept.dtypes == fresh.dtypes, name
        if name in INEXACT:
            kept, fresh = (x.select(x.columns[0]) for x in (kept, fresh))
        assert_equal_rows(kept, fresh)
    trips.unpersist()


def test_refresh_keeps_reports_equal_to_fresh_ones(spark, small_dir, scratch, monkeypatch):
    spark.conf.set("spark.tripscope.outputDir", os.path.join(scratch, "refresh-output"))
    try:
        table = os.path.join(scratch, "refresh-trips")
        # Reports over the table before any ingest, then an ingest whose refresh is stopped.
        first = {r.report: r for r in refresh.refresh_reports(spark, small_dir, table).collect()}
        assert set(first) == set(refresh.REPORTS)
        tl, fl = feed_jobs.trip_lines(spark, small_dir), feed_jobs.fare_lines(spark, small_dir)
        feed_jobs.ingest_feeds(spark, tl.where("file_name like 'trip_data_2013_03_%'"), fl, table)
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(refresh, "publish_version", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
            refresh.refresh_reports(spark, small_dir, table)
        assert refresh.read_stored_report(spark, small_dir, "trips_by_year").count() == first["trips_by_year"].rows_written
        # The next run has another month, and makes up for March.
        feed_jobs.ingest_feeds(spark, tl.where("file_name like 'trip_data_2013_07_%'"), fl, table)
        second = {r.report: r for r in refresh.refresh_reports(spark, small_dir, table).collect()}
        assert 2 <= second["speed_by_month"].months_refreshed <= 6 < first["speed_by_month"].months_refreshed
        _check(spark, small_dir, table, monkeypatch)
        assert refresh.refresh_reports(spark, small_dir, table).isEmpty()
    finally:
        spark.conf.set("spark.tripscope.outputDir", os.path.join(scratch, "output"))


def test_models_can_be_trained_after_a_refresh(spark, small_dir, tmp_path, scratch, monkeypatch):
    monkeypatch.setattr(refresh, "REPORTS", {"speed_by_month": refresh.REPORTS["speed_by_month"]})
    spark.conf.set("spark.tripscope.outputDir", str(tmp_path))
    try:
        (row,) = refresh.refresh_reports(spark, small_dir, str(tmp_path / "trips")).collect()
        assert row.rows_written == refresh.read_stored_report(spark, small_dir, "speed_by_month").count() > 0
        assert models.train_surcharge_model(spark, small_dir).first().test_rows > 0
    finally:
        spark.conf.set("spark.tripscope.outputDir", os.path.join(scratch, "output"))


def test_trips_of_a_pickup_month_are_found_in_all_source_months(spark, small_dir):
    trips = read_trip_table(spark, os.path.join(small_dir, "trips.parquet"))
    picked = refresh.trips_of_pickup_months(trips, {(2012, 1)})
    direct = trips.where("year(pickup_ts) = 2012 and month(pickup_ts) = 1")
    assert_equal_rows(picked, direct)
