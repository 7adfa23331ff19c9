"""Results do not depend on the session time zone or on how the input is
partitioned: times are wall-clock and every aggregate is exact or
order-free."""

from __future__ import annotations

import contextlib
import math

import pytest

from tripscope.operators import feeds, profiles, volume
from tripscope.plans import feeds as feed_jobs
from tripscope.plans import models, reports


@contextlib.contextmanager
def session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _close(a, b):
    """Equal rows, doubles within a relative 1e-12 (sums of doubles depend on order)."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-12, abs_tol=0.0):
                    return False
            elif u != v:
                return False
    return True


@pytest.mark.parametrize(
    "run",
    [
        reports.trips_by_date_hour,
        reports.trips_by_week,
        reports.day_locations,
        reports.quality_profile,
        models.surcharge_train_test_split,
        models.evaluate_surcharge_rule,
        feed_jobs.parse_trip_feed,
        feed_jobs.parse_fare_feed,
    ],
)
def test_results_ignore_the_session_time_zone(spark, small_dir, run):
    with session_time_zone(spark, "UTC"):
        utc = _rows(run(spark, small_dir))
    with session_time_zone(spark, "America/New_York"):
        eastern = _rows(run(spark, small_dir))
    with session_time_zone(spark, "Asia/Kolkata"):
        india = _rows(run(spark, small_dir))
    assert utc == eastern == india


def test_results_ignore_partitioning(spark, medium_dir):
    trips = reports.read_trips(spark, medium_dir)
    for build in (volume.trips_by_distance_band, profiles.monthly_kpi_summary, profiles.quality_profile):
        assert _close(_rows(build(trips.coalesce(1))), _rows(build(trips.repartition(13))))
    lines = feed_jobs.trip_lines(spark, medium_dir)
    assert _rows(feeds.parse_trip_feed(lines.repartition(7))) == _rows(feeds.parse_trip_feed(lines))
