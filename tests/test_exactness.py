"""Rules that only unusual rows bring out, with answers worked out by hand."""

from __future__ import annotations

import datetime
import glob
import os

from pyspark.sql import functions as F

from tripscope.functions.csv_fields import csv_fields
from tripscope.operators import payments, profiles, surcharge_model
from tripscope.plans.refresh import trips_of_pickup_months
from tripscope.plans.reports import read_trips
from tripscope.sources.reports import write_report


def test_quotes_inside_quoted_fields(spark):
    lines = spark.createDataFrame([('"a""b",2',), ('"a\\",2',), ('"1,5",x',)], "line string")
    rows = lines.select(csv_fields(F.col("line"), 2).alias("f")).select("f.*").collect()
    assert [tuple(r) for r in rows] == [('a"b', "2"), ("a\\", "2"), ("1,5", "x")]


def test_split_ignores_the_session_time_zone(spark):
    row = [(1, 2, "VTS", datetime.datetime(2010, 3, 14, 2, 30) + datetime.timedelta(minutes=i)) for i in range(30)]
    trips = spark.createDataFrame(row, "car_id long, driver_id long, vendor string, pickup_ts timestamp_ntz")
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append([r.t for r in trips.select(surcharge_model.is_test_row().alias("t")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]


def test_rows_that_differ_by_microseconds_are_no_duplicates(spark, small_dir):
    one = read_trips(spark, small_dir).limit(1)
    later = one.withColumn("pickup_ts", F.expr("pickup_ts + interval 3 microseconds"))
    distinct = one.union(later).select(profiles.row_fingerprint(one.columns)).distinct().count()
    assert distinct == 2


def test_refresh_finds_pickups_far_from_their_source_month(spark, small_dir):
    trips = read_trips(spark, small_dir)
    stray = trips.filter("source_year = 2013 and source_month = 5").limit(1)
    stray = stray.withColumn("pickup_ts", F.expr("timestamp_ntz'2010-01-15 10:00:00'"))
    table = trips.union(stray)
    expected = table.filter("year(pickup_ts) = 2010 and month(pickup_ts) = 1").count()
    assert trips_of_pickup_months(table, {(2010, 1)}).count() == expected


def test_report_rows_stay_in_order(spark, tmp_path):
    path = str(tmp_path / "report")
    assert write_report(spark.range(1000).repartition(7), path, order_by=[F.col("id").desc()]) == 1000
    (file,) = glob.glob(os.path.join(path, "part-*.csv"))
    with open(file) as lines:
        assert [int(x) for x in lines] == list(range(999, -1, -1))


def test_spellings_of_cash_add_up(spark, small_dir):
    trips = read_trips(spark, small_dir).limit(1)
    trips = trips.withColumn("pickup_ts", F.expr("timestamp_ntz'2012-02-03 04:05:06'"))

    def paid(code, total):
        return trips.withColumn("payment_type", F.lit(code)).withColumn("total", F.lit(total).cast("decimal(12,2)"))

    rows = payments.payment_amount_by_month(paid("Cas", "10.00").union(paid("CSH", "30.00"))).collect()
    assert [(r.year, r.month, str(r.amount)) for r in rows] == [(2012, 2, "40.00")]
