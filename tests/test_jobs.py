"""Report-writing jobs: each report file holds exactly its query's rows."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from oracle_check import assert_same_rows
from tripscope.plans import jobs, reports, zones

JOBS = {
    "trip_count_job": {"trips_by_date_hour": True, "trips_by_week": False},
    "payment_type_job": {"payment_trips_by_month": False, "payment_amount_by_month": True},
    "dispute_job": {"disputes_by_hour": True, "disputes_by_month": True, "disputed_amount_by_month": True},
    "salary_job": {"mean_earnings_by_month": False, "mean_earnings_by_year": False},
    "speed_job": {"speed_by_month": False, "speed_by_hour": False, "speed_histogram": False},
    "tips_job": {"tips_by_day_hour": True, "tips_by_driver": True},
    "surcharge_stats_job": {"surcharge_by_date_hour": False, "surcharge_by_week": False},
    "passenger_count_job": {
        "passengers_by_hour": True, "passengers_by_day": True, "passengers_by_month": True, "passengers_by_year": True,
    },
}


def _read(folder):
    files = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(files) == 1, files
    with open(files[0]) as f:
        return list(csv.reader(f))


def _text(v):
    if v is None:
        return ""
    return str(v)


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_writes_each_report_once(spark, medium_dir, job):
    written = {r.report: r.rows for r in getattr(jobs, job)(spark, medium_dir).collect()}
    assert set(written) == set(JOBS[job])
    for name, header in JOBS[job].items():
        expected = getattr(reports, name)(spark, medium_dir)
        lines = _read(jobs.report_dir(spark, medium_dir, name))
        if header:
            assert lines[0] == expected.columns
            lines = lines[1:]
        assert written[name] == len(lines) == expected.count()
        if name in ("trips_by_week", "trips_by_date_hour", "payment_amount_by_month", "disputed_amount_by_month",
                    "surcharge_by_week", "passengers_by_year", "tips_by_driver"):
            want = sorted(tuple(_text(v) for v in r) for r in expected.collect())
            got = sorted(tuple(line) for line in lines)
            assert got == want, name


def test_rerun_replaces_reports(spark, small_dir):
    first = {r.report: r.rows for r in jobs.trip_count_job(spark, small_dir).collect()}
    second = {r.report: r.rows for r in jobs.trip_count_job(spark, small_dir).collect()}
    assert first == second
    assert len(_read(jobs.report_dir(spark, small_dir, "trips_by_week"))) == first["trips_by_week"]


def test_tips_by_driver_file_is_in_rank_order(spark, medium_dir):
    jobs.tips_job(spark, medium_dir)
    lines = _read(jobs.report_dir(spark, medium_dir, "tips_by_driver"))[1:]
    ranks = [int(line[0]) for line in lines]
    assert ranks == list(range(1, len(ranks) + 1))


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_rows_match_sql(spark, medium_dir, job):
    sql = getattr(jobs, job.upper() + "_SQL")
    assert_same_rows(getattr(jobs, job)(spark, medium_dir), medium_dir, sql)


def test_zone_enriched_reports_match_sql(spark, medium_dir):
    assert_same_rows(zones.zone_enriched_reports(spark, medium_dir), medium_dir, zones.ZONE_ENRICHED_REPORTS_SQL)
