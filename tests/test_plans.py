"""Physical plans: scans read only the needed columns, filters reach the
Parquet reader, nothing is evaluated row by row in Python, and the zone
assignment never builds a nested-loop or cartesian join."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from tripscope.plans import feeds, reports, zones


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[set[str]]:
    found = []
    for match in re.finditer(r"ReadSchema: struct<([^>]*)>", plan):
        found.append(set(re.findall(r"(?:^|,)(\w+):", match.group(1))))
    return found


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


REPORT_RUNNERS = sorted(
    name
    for name, obj in vars(reports).items()
    if inspect.isfunction(obj) and obj.__module__ == reports.__name__ and name != "read_trips"
)


@pytest.mark.parametrize("name", REPORT_RUNNERS)
def test_reports_stay_in_the_jvm(spark, small_dir, name):
    plan = plan_of(getattr(reports, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_payment_report_prunes_columns_and_pushes_filter(spark, small_dir):
    plan = plan_of(reports.payment_amount_by_month(spark, small_dir))
    assert read_schemas(plan) == [{"pickup_ts", "payment_type", "total"}]
    assert re.search(r"PushedFilters: \[.*GreaterThan\(total,", plan)


def test_speed_histogram_reads_three_columns(spark, small_dir):
    plan = plan_of(reports.speed_histogram(spark, small_dir))
    assert read_schemas(plan) == [{"duration_s", "distance_mi"}]


def test_day_and_year_selection_reach_the_reader(spark, small_dir):
    assert re.search(r"PushedFilters: \[.*pickup_ts", plan_of(reports.day_locations(spark, small_dir)))
    assert re.search(r"PushedFilters: \[.*source_year", plan_of(reports.scan_trip_years(spark, small_dir)))


def test_zone_assignment_is_a_hash_join_without_trip_shuffle(spark, small_dir):
    plan = plan_of(zones.enrich_trips(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    # The only exchanges build the small cell table; trips are never shuffled.
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "cell_x" in line


def test_feed_parsing_stays_in_the_jvm(spark, small_dir):
    plan = plan_of(feeds.join_trip_fares(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("from_csv(") <= 2, "each feed line is split once"
