"""Approximate aggregates and the sample, against exact brute-force answers."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tripscope.operators import approx
from tripscope.operators.filters import plausible_speed_trips
from tripscope.plans import reports


def _rank_ok(sorted_values, value, q, tolerance=0.01):
    """Some position of ``value`` lies within tolerance * n of rank q * n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value) - 1
    if lo > hi:
        return False
    target = q * n
    return lo - tolerance * n <= target <= hi + 1 + tolerance * n


def test_speed_quantiles_within_one_percent_of_rank(spark, medium_dir):
    trips = reports.read_trips(spark, medium_dir)
    speeds = defaultdict(list)
    for r in plausible_speed_trips(trips).select(F.hour("pickup_ts").alias("h"), "speed_mph").collect():
        speeds[r.h].append(r.speed_mph)
    result = reports.approx_speed_quantiles_by_hour(spark, medium_dir).collect()
    assert {r.hour for r in result} == set(speeds)
    for r in result:
        values = sorted(speeds[r.hour])
        assert r.trips == len(values)
        assert _rank_ok(values, r.p50_mph, 0.5) and _rank_ok(values, r.p90_mph, 0.9)


def test_fare_quantiles_within_one_percent_of_rank(spark, odd_dir):
    trips = reports.read_trips(spark, odd_dir)
    fares = defaultdict(list)
    for r in trips.filter(F.col("fare").isNotNull()).select(
        F.year("pickup_ts").alias("y"), F.month("pickup_ts").alias("m"), "fare"
    ).collect():
        fares[(r.y, r.m)].append(r.fare)
    result = reports.approx_fare_quantiles_by_month(spark, odd_dir).collect()
    assert {(r.year, r.month) for r in result} == set(fares)
    for r in result:
        values = sorted(fares[(r.year, r.month)])
        assert r.fares == len(values)
        assert r.p25 <= r.p50 <= r.p75 <= r.p99
        for value, q in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75), (r.p99, 0.99)):
            assert _rank_ok(values, value, q)


def test_active_drivers_within_five_percent(spark, medium_dir):
    trips = reports.read_trips(spark, medium_dir)
    exact = {
        (r.year, r.month): r.n
        for r in trips.groupBy(F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month"))
        .agg(F.countDistinct("driver_id").alias("n"))
        .collect()
    }
    for r in reports.approx_active_drivers_by_month(spark, medium_dir).collect():
        assert abs(r.drivers - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]


def test_sample_is_reproducible_and_about_one_in_a_thousand(spark, data_root):
    trips = reports.read_trips(spark, os.path.join(data_root, "sf0.1"))
    first = approx.sample_trips_by_month(trips)
    again = approx.sample_trips_by_month(trips.repartition(7))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    n, kept = trips.count(), first.count()
    assert 0.5 * n / 1000 < kept < 1.5 * n / 1000
    assert first.select("year", "month").distinct().count() > 24
    assert first.columns[:2] == ["year", "month"]
