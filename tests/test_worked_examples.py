"""Reports on a few hand-made trips whose results can be worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from tripscope.operators import drivers, filters, findings, profiles, surcharge, volume
from tripscope.schema import TRIP_SCHEMA


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


@pytest.fixture
def trips(spark):
    """Build trips from a few columns; the others are null."""

    def build(*rows: dict):
        return spark.createDataFrame([tuple(r.get(c) for c in TRIP_SCHEMA.names) for r in rows], TRIP_SCHEMA)

    return build


def test_usual_surcharge_is_the_lowest_of_the_most_frequent(trips):
    amounts = [Decimal(x) for x in ("0.50", "0.50", "0.00", "0.00", "1.00")] + [None]
    rows = trips(*[{"pickup_ts": at("2012-03-05 17:10:00"), "surcharge": a} for a in amounts])
    assert [tuple(r) for r in surcharge.surcharge_schedule(rows).collect()] == [(1, 17, 5, Decimal("0.00"), 0.4)]


def test_a_gap_of_exactly_six_hours_keeps_the_shift(trips):
    times = ("2012-01-01 08:00:00", "2012-01-01 14:00:00", "2012-01-01 20:01:00")
    shifts = drivers.driver_shifts(trips(*[{"driver_id": 1, "car_id": 1, "pickup_ts": at(t)} for t in times])).collect()
    assert sorted((r.shift_start, r.trips, r.hourly_earnings) for r in shifts) == [(at(times[0]), 2, None), (at(times[2]), 1, None)]


def test_a_licence_in_two_cars_at_once(trips):
    used = [(1, "10:00", "10:20"), (2, "10:10", "10:30"), (1, "10:20", "10:40"), (3, "10:40", "10:50"), (3, "10:41", None)]
    day = "2012-01-01 "
    rows = [{"driver_id": 9, "car_id": c, "pickup_ts": at(day + a), "dropoff_ts": b and at(day + b)} for c, a, b in used]
    # Across midnight, and a trip of one car inside another of the same car.
    rows += [
        {"driver_id": 8, "car_id": 1, "pickup_ts": at("2012-01-01 23:00"), "dropoff_ts": at("2012-01-03 01:00")},
        {"driver_id": 8, "car_id": 1, "pickup_ts": at("2012-01-02 10:00"), "dropoff_ts": at("2012-01-02 11:00")},
        {"driver_id": 8, "car_id": 2, "pickup_ts": at("2012-01-03 00:30"), "dropoff_ts": at("2012-01-03 02:00")},
        {"driver_id": 7, "car_id": 1, "pickup_ts": at("2012-01-03 00:30")},
    ]
    got = sorted(tuple(r) for r in drivers.shared_driver_licences(trips(*rows)).collect())
    assert got == [(7, 1, 1, 0, 0), (8, 3, 2, 2, 2), (9, 5, 3, 3, 2)]


def test_a_trip_into_another_month_overlaps_once(trips):
    used = [(1, "01-31 20:00", "02-01 04:00"), (2, "01-31 21:00", "01-31 22:00"), (3, "02-01 01:00", "02-01 02:00")]
    rows = [{"driver_id": 9, "car_id": c, "pickup_ts": at(f"2012-{a}"), "dropoff_ts": at(f"2012-{b}")} for c, a, b in used]
    found = drivers.shared_driver_licences(trips(*rows, rows[0]))
    assert [tuple(r) for r in found.collect()] == [(9, 4, 3, 4, 2)]


def test_no_trip_of_a_licence_looks_at_all_later_ones(trips, capsys):
    drivers.shared_driver_licences(trips()).explain()
    assert "unboundedfollowing" not in capsys.readouterr().out


def test_trip_time_in_another_unit(trips):
    rows = [(600, 120), (300, 60), (-5, 10), (60, 0)]
    start = at("2010-02-01 10:00:00")
    table = trips(*[
        {"source_year": 2010, "source_month": 2, "pickup_ts": start, "duration_s": d, "dropoff_ts": start + datetime.timedelta(seconds=e)}
        for e, d in rows
    ])
    assert [tuple(r) for r in profiles.trip_time_audit(table).collect()] == [(2010, 2, 4, 2, 2, 5.0)]


def test_usual_trips_leave_out_the_day_itself(trips):
    days = [1] * 7 + [8] * 10 + [15] * 40 + [22] * 20
    table = trips(*[{"pickup_ts": at(f"2010-01-{d:02d} 09:00:00")} for d in days])
    first = volume.daily_volume_deviation(table).where("pickup_date = '2010-01-01'").first()
    assert (first.trips, first.usual_trips) == (7, 15.0)


def test_holiday_means_count_days_without_a_trip_of_the_band(trips):
    def trip(day, miles, total="5.00"):
        return {"pickup_ts": at(day + " 12:00:00"), "distance_mi": Decimal(miles), "total": Decimal(total), "payment_type": "CSH"}

    # Two holidays (25 December, and Thanksgiving with an uncharged trip only) and two other days.
    rows = trips(
        trip("2012-12-25", "5.00"), trip("2012-12-25", "60.00"), trip("2012-11-22", "5.00", "0.00"),
        trip("2012-12-26", "5.00"), trip("2012-12-27", "5.00"),
    )
    got = sorted(tuple(r) for r in findings.holiday_distance_shift(rows).collect())
    assert got == [(10, 1, 2, 0.5, 1.0, 0.5), (70, 1, 0, 0.5, 0.0, None)]


def test_select_trips_picks_and_renames(trips):
    rows = trips({"driver_id": 4, "pickup_ts": at("2012-01-01 10:00:00")})
    assert filters.select_trips(rows, ["driver_id"]).columns == ["driver_id"]
    assert filters.select_trips(rows, {"driver": "driver_id", "start": "pickup_ts"}).first().driver == 4
