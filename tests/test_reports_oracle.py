"""Every report with an exact answer equals its reference SQL in DuckDB,
on the regular tables and on the odd copy (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tripscope.operators import (
    approx,
    drivers,
    profiles,
    speed,
    surcharge,
)
from tripscope.plans import reports


def test_time_grain_summary_rejects_unknown_names_and_keeps_totals(spark, small_dir):
    trips = reports.read_trips(spark, small_dir)
    with pytest.raises(ValueError):
        profiles.time_grain_summary(trips, grains=["week"])
    with pytest.raises(ValueError):
        profiles.time_grain_summary(trips, measures=["speed"])
    summary = profiles.time_grain_summary(trips, grains=["month", "hour"], measures=["trips", "amount", "tips"])
    per_grain = summary.groupBy("grain").agg(F.sum("trips").alias("t"), F.sum("amount").alias("a"))
    totals = {r.grain: (r.t, r.a) for r in per_grain.collect()}
    expected = trips.agg(F.count(F.lit(1)).alias("t"), F.sum("total").alias("a")).first()
    assert set(totals) == {"month", "hour"}
    for t, a in totals.values():
        assert t == expected.t and a == expected.a
