"""Reports delivered as CSV files: same rows as the lazy report, one file, in order."""

from __future__ import annotations

import csv
import glob
import inspect

import pytest

from tripscope.plans import report_files, reports

HEADERLESS = {
    "trips_by_week", "payment_trips_by_month", "mean_earnings_by_month", "mean_earnings_by_year",
    "speed_by_month", "speed_by_hour", "speed_histogram", "surcharge_by_date_hour", "surcharge_by_week",
}
DELIVERED = sorted(
    name
    for name, obj in vars(report_files).items()
    if inspect.isfunction(obj) and obj.__module__ == report_files.__name__ and hasattr(reports, name)
)


def file_lines(spark, data_dir, name) -> list[list[str]]:
    (path,) = glob.glob(report_files.newest_report_file(spark, data_dir, name) + "/part-*.csv")
    with open(path, newline="") as f:
        return list(csv.reader(f))


def sums_rounded(rows) -> list:
    return sorted(repr([round(x, 9) if isinstance(x, float) else x for x in r]) for r in rows)


@pytest.mark.parametrize("name", DELIVERED)
def test_file_and_result_hold_the_report(spark, small_dir, name):
    expected = getattr(reports, name)(spark, small_dir)
    result = getattr(report_files, name)(spark, small_dir)
    assert result.dtypes == expected.dtypes
    assert sums_rounded(result.collect()) == sums_rounded(expected.collect())
    lines = file_lines(spark, small_dir, name)
    if name not in HEADERLESS:
        assert lines.pop(0) == result.columns
    assert len(lines) == result.count() > 0


def test_file_is_ordered_and_replaced(spark, small_dir):
    first = report_files.trips_by_distance_band(spark, small_dir)
    before = report_files.newest_report_file(spark, small_dir, "trips_by_distance_band")
    report_files.trips_by_distance_band(spark, small_dir)
    assert report_files.newest_report_file(spark, small_dir, "trips_by_distance_band") > before
    assert first.count() > 0, "an earlier result outlives a later run"
    header, *lines = file_lines(spark, small_dir, "trips_by_distance_band")
    keys = [
        (int(r["month"]), int(r["distance_band"]), int(r["year"]), r["payment_type"])
        for r in (dict(zip(header, x, strict=True)) for x in lines)
    ]
    assert keys == sorted(keys)


def test_unwritten_report_has_no_file(spark, small_dir):
    assert report_files.newest_report_file(spark, small_dir, "never_written") is None
