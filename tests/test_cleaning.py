"""Clean and distinct copies of the trip table, and what they set apart."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle_check import assert_same_rows
from tripscope.operators import cleaning
from tripscope.plans import cleaning as jobs
from tripscope.plans import reports
from tripscope.schema import JOIN_KEYS


def _rows(trips):
    return Counter(tuple(r) for r in trips.collect())


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_clean_and_quarantined_trips_are_all_trips(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clean = jobs.clean_trip_table(spark, data_dir)
    quarantine = jobs.quarantined_trips(spark, data_dir)
    trips = reports.read_trips(spark, data_dir)
    assert clean.schema == trips.schema
    assert _rows(clean) + _rows(quarantine.drop("defects")) == _rows(trips)
    assert_same_rows(clean, data_dir, cleaning.CLEAN_TRIP_TABLE_SQL)

    # Per month, each defect is named as often as the quality profile counts it.
    names = {"negative_fare": "negative_fares", "negative_tip": "negative_tips", "implausible_speed": "implausible_speeds"}
    months = ["source_year", "source_month"]
    named = quarantine.groupBy(*months).agg(*[F.count_if(F.array_contains("defects", d)).alias(c) for d, c in names.items()])
    profile = reports.quality_profile(spark, data_dir).select(*months, *names.values())
    assert _rows(named) == _rows(profile.where(" + ".join(names.values()) + " > 0"))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_distinct_trips_keep_contradictions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    distinct = jobs.deduplicate_trip_table(spark, data_dir)
    trips = _rows(reports.read_trips(spark, data_dir))
    assert _rows(distinct) == Counter(set(trips))
    keys = Counter(tuple(r) for r in distinct.select(*JOIN_KEYS).collect())
    contested = jobs.contested_trips(spark, data_dir)
    expected = {r for r, key in zip(map(tuple, distinct.collect()), map(tuple, distinct.select(*JOIN_KEYS).collect())) if keys[key] > 1}
    assert _rows(contested) == Counter(expected)
    repeated = reports.quality_profile(spark, data_dir).agg(F.sum("duplicate_rows")).first()[0]
    assert distinct.count() == sum(trips.values()) - repeated


def test_a_reader_keeps_its_table_while_others_are_published(spark, small_dir):
    before = jobs.clean_trip_table(spark, small_dir)
    n = before.count()
    jobs.clean_trip_table(spark, small_dir)
    assert before.count() == n
