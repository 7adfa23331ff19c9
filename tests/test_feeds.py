"""Feed parsing, joining and ingest, checked against a plain-Python reading
of the same lines (the ``csv`` module and explicit type rules)."""

from __future__ import annotations

import csv
import datetime
import decimal
import glob
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle_check import assert_same_rows
from tripscope.operators import feeds
from tripscope.plans import feeds as feed_jobs
from tripscope.sources.feeds import read_fare_feed, read_feed_files, read_trip_feed
from tripscope.sources.tables import read_trip_table
from tripscope.sources.versions import newest_version

TRIP_TYPES = ["long", "long", "str", "int", "str", "ts", "ts", "int", "int", "dec", "dbl", "dbl", "dbl", "dbl"]
FARE_TYPES = ["long", "long", "str", "ts", "str", "dec", "dec", "dec", "dec", "dec", "dec"]


def _value(text: str, kind: str):
    """Parsed value, None for empty, or raise ValueError when invalid."""
    if text == "":
        return None
    if kind == "str":
        return text
    if kind in ("long", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            raise ValueError(text)
        v = int(text)
        bits = 63 if kind == "long" else 31
        if not -(2**bits) <= v < 2**bits:
            raise ValueError(text)
        return v
    if kind == "dec":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})", text):
            raise ValueError(text)
        v = decimal.Decimal(text)
        if abs(v) >= 10**10:
            raise ValueError(text)
        return v.quantize(decimal.Decimal("0.01"))
    if kind == "dbl":
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            raise ValueError(text)
        return float(text)
    if kind == "ts":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]", text):
            raise ValueError(text)
        return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    raise AssertionError(kind)


def _file_month(name: str) -> tuple[int, int, int]:
    m = re.search(r"_([0-9]{4})_([0-9]{2})_([0-9]+)\.csv$", name)
    return int(m.group(1)), int(m.group(2)), int(m.group(3))


def python_trip_rows(lines):
    rows = []
    for name, no, line in lines:
        if no == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) != 14:
            continue
        try:
            values = [_value(f, k) for f, k in zip(fields, TRIP_TYPES)]
        except ValueError:
            continue
        del values[4]
        y, m, part = _file_month(name)
        rows.append((name, no, *values, y, m, part))
    return rows


def python_fare_rows(lines):
    rows = []
    for name, no, line in lines:
        if no == 1 or line == "":
            continue
        fields = (next(csv.reader([line])) + [""] * 11)[:11]
        values = []
        for f, k in zip(fields, FARE_TYPES):
            try:
                values.append(_value(f, k))
            except ValueError:
                values.append(None)
        y, m, part = _file_month(name)
        rows.append((name, no, *values, y, m, part))
    return rows


@pytest.fixture(scope="module", params=["medium", "odd"])
def feed_dir(request, medium_dir, odd_dir):
    return {"medium": medium_dir, "odd": odd_dir}[request.param]


def _lines(spark, data_dir, name):
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return df, [(r.file_name, r.line_no, r.line) for r in df.collect()]


def test_parse_trip_feed_matches_python(spark, feed_dir):
    df, lines = _lines(spark, feed_dir, "trip_feed_lines")
    got = Counter(tuple(r) for r in feeds.parse_trip_feed(df).collect())
    want = Counter(r[:-1] for r in python_trip_rows(lines))
    assert got == want
    assert feeds.parse_trip_feed(df).count() > 0.9 * len(lines) - 30


def test_trip_line_drops_whatever_columns_are_read(spark, feed_dir):
    df, _ = _lines(spark, feed_dir, "trip_feed_lines")
    parsed = feeds.parse_trip_feed(df)
    n = parsed.count()
    assert parsed.select("car_id").count() == n
    assert len(parsed.select("distance_mi").collect()) == n


def test_parse_fare_feed_matches_python(spark, feed_dir):
    df, lines = _lines(spark, feed_dir, "fare_feed_lines")
    got = Counter(tuple(r) for r in feeds.parse_fare_feed(df).collect())
    want = Counter(r[:-1] for r in python_fare_rows(lines))
    assert got == want


def test_join_trip_fares_matches_python(spark, feed_dir):
    tdf, tl = _lines(spark, feed_dir, "trip_feed_lines")
    fdf, fl = _lines(spark, feed_dir, "fare_feed_lines")
    fares = {}
    for r in python_fare_rows(fl):
        key = (r[-3], r[-2], r[-1], r[2], r[3], r[4], r[5])
        if None in key:
            continue
        fares.setdefault(key, []).append(r[6:13])
    want = Counter()
    for t in python_trip_rows(tl):
        key = (t[-3], t[-2], t[-1], t[2], t[3], t[4], t[6])
        for fare in fares.get(key, []):
            want[(*t[2:15], *fare, t[-3], t[-2])] += 1
    joined = feeds.join_trip_fares(feeds.parse_trip_feed(tdf), feeds.parse_fare_feed(fdf))
    got = Counter(tuple(r) for r in joined.collect())
    assert got == want and sum(got.values()) > 0


def test_trip_feed_rejects_laws(spark, feed_dir):
    df, lines = _lines(spark, feed_dir, "trip_feed_lines")
    rejects = {r.file_name: r for r in feeds.trip_feed_rejects(df).collect()}
    per_file = Counter(name for name, _, _ in lines)
    assert set(rejects) == set(per_file)
    for name, r in rejects.items():
        assert r.lines == per_file[name]
        assert r.kept + r.dropped + 1 == r.lines
    assert sum(r.kept for r in rejects.values()) == feeds.parse_trip_feed(df).count()


def test_quoted_and_padded_fields(spark):
    # Made-up feed lines for the test.
    lines = spark.createDataFrame(
        [
            ("trip_fare_2013_05_001.csv", 1, "car_id,driver_id,vendor,pickup_time,payment_type,fare"),
            ("trip_fare_2013_05_001.csv", 2, '1,2,"VTS",2013-05-01 10:00:00, Cre\t,"1,5",0.50,n/a,,--'),
            ("trip_fare_2013_05_001.csv", 3, "1,2,VTS,2013-05-01 10:00:00,CSH,1.234,1.00,0.50,0.00,0.00,2.00,extra"),
            ("trip_fare_2013_05_001.csv", 4, ""),
        ],
        "file_name string, line_no bigint, line string",
    )
    rows = {r.line_no: r for r in feeds.parse_fare_feed(lines).collect()}
    assert set(rows) == {2, 3}
    assert rows[2].vendor == "VTS" and rows[2].payment_type == " Cre\t"
    assert rows[2].fare is None and rows[2].surcharge == decimal.Decimal("0.50") and rows[2].mta_tax is None
    assert rows[2].total is None
    assert rows[3].fare is None and rows[3].total == decimal.Decimal("2.00")
    assert (rows[3].source_year, rows[3].source_month) == (2013, 5)


def _rows(trips):
    return Counter(tuple(r) for r in trips.collect())


def test_ingest_replaces_only_delivered_months(spark, small_dir, scratch):
    table = os.path.join(scratch, "ingest-small")
    base = read_trip_table(spark, os.path.join(small_dir, "trips.parquet"))
    tl = feed_jobs.trip_lines(spark, small_dir)
    fl = feed_jobs.fare_lines(spark, small_dir)
    months = feed_jobs.ingest_feeds(spark, tl, fl, table)
    joined = feeds.join_trip_fares(feeds.parse_trip_feed(tl), feeds.parse_fare_feed(fl))
    delivered = F.lit(False)
    for y, m in months:
        delivered = delivered | ((F.col("source_year") == y) & (F.col("source_month") == m))
    before = _rows(base.filter(~delivered)) + _rows(joined)
    assert _rows(feed_jobs.ingested_trips(spark, table, base)) == before

    # Again on the same files: the same table.
    feed_jobs.ingest_feeds(spark, tl, fl, table)
    assert _rows(feed_jobs.ingested_trips(spark, table, base)) == before

    # One month alone: the other months are unchanged and that month holds its new rows.
    one = tl.filter(F.col("file_name").startswith("trip_data_2013_03_"))
    feed_jobs.ingest_feeds(spark, one, fl, table)
    assert _rows(feed_jobs.ingested_trips(spark, table, base)) == before
    newest = newest_version(spark, table)
    assert {os.path.basename(p) for p in glob.glob(f"{newest}/*/*")} == {"source_month=3"}


def test_ingest_empties_a_delivered_month_without_rows(spark, small_dir, scratch):
    table = os.path.join(scratch, "ingest-empty")
    tl = feed_jobs.trip_lines(spark, small_dir)
    fl = feed_jobs.fare_lines(spark, small_dir)
    feed_jobs.ingest_feeds(spark, tl, fl, table)
    # A re-delivered May file with a header only: May must end up empty.
    header_only = tl.filter((F.col("file_name").startswith("trip_data_2013_05_")) & (F.col("line_no") == 1))
    feed_jobs.ingest_feeds(spark, header_only, fl, table)
    after = feed_jobs.ingested_trips(spark, table, read_trip_table(spark, os.path.join(small_dir, "trips.parquet")))
    assert after.filter((F.col("source_year") == 2013) & (F.col("source_month") == 5)).count() == 0
    assert after.filter((F.col("source_year") == 2013) & (F.col("source_month") == 4)).count() > 0


@pytest.mark.parametrize("stopped_at", ["write_trip_table", "publish_version"])
def test_a_stopped_ingest_changes_nothing(spark, small_dir, scratch, monkeypatch, stopped_at):
    table = os.path.join(scratch, f"ingest-stopped-{stopped_at}")
    work = getattr(feed_jobs, stopped_at)

    def stopped(*args, **options):
        if stopped_at == "write_trip_table":
            work(args[0].where("source_month < 4"), *args[1:], **options)
        raise KeyboardInterrupt

    before = _rows(feed_jobs.current_trips(spark, small_dir, table))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(feed_jobs, stopped_at, stopped)
        feed_jobs.ingest_monthly_feeds(spark, small_dir, table)
    assert _rows(feed_jobs.current_trips(spark, small_dir, table)) == before
    feed_jobs.ingest_monthly_feeds(spark, small_dir, table)
    assert_same_rows(feed_jobs.current_trips(spark, small_dir, table), small_dir, feeds.INGEST_MONTHLY_FEEDS_SQL)


def _write_feed_files(lines_df, folder):
    """Write each file of a lines table back out as a raw CSV file."""
    os.makedirs(folder, exist_ok=True)
    by_file = {}
    for r in lines_df.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(line for _, line in sorted(rows)) + "\n")
    return folder


def test_raw_feed_files_parse_like_the_lines_table(spark, small_dir, scratch):
    tl = feed_jobs.trip_lines(spark, small_dir)
    fl = feed_jobs.fare_lines(spark, small_dir)
    trip_dir = _write_feed_files(tl, os.path.join(scratch, "raw-trips"))
    fare_dir = _write_feed_files(fl, os.path.join(scratch, "raw-fares"))
    raw_trips = read_feed_files(spark, trip_dir)
    raw_fares = read_feed_files(spark, fare_dir)
    assert raw_trips.filter(F.col("line_no") == 1).count() == tl.select("file_name").distinct().count()

    def drop_no(df):
        return Counter(tuple(r)[:1] + tuple(r)[2:] for r in df.collect())

    assert drop_no(feeds.parse_trip_feed(raw_trips)) == drop_no(feeds.parse_trip_feed(tl))
    assert drop_no(feeds.parse_fare_feed(raw_fares)) == drop_no(feeds.parse_fare_feed(fl))

    table = os.path.join(scratch, "raw-ingest")
    months = feed_jobs.ingest_feed_files(spark, trip_dir, fare_dir, table)
    assert months == feed_jobs.delivered_months(tl)
    joined = feeds.join_trip_fares(feeds.parse_trip_feed(tl), feeds.parse_fare_feed(fl))
    assert feed_jobs.ingested_trips(spark, table).count() == joined.count()


def test_named_feed_readers(spark, small_dir, scratch):
    tl = feed_jobs.trip_lines(spark, small_dir)
    fl = feed_jobs.fare_lines(spark, small_dir)
    trip_dir = _write_feed_files(tl, os.path.join(scratch, "named-trips"))
    fare_dir = _write_feed_files(fl, os.path.join(scratch, "named-fares"))
    assert read_trip_feed(spark, trip_dir).count() == feeds.parse_trip_feed(tl).count()
    assert read_fare_feed(spark, fare_dir).count() == feeds.parse_fare_feed(fl).count()


@pytest.mark.parametrize(
    "name, sql",
    [
        ("parse_trip_feed", feeds.PARSE_TRIP_FEED_SQL),
        ("parse_fare_feed", feeds.PARSE_FARE_FEED_SQL),
        ("join_trip_fares", feeds.JOIN_TRIP_FARES_SQL),
        ("trip_feed_rejects", feeds.TRIP_FEED_REJECTS_SQL),
        ("feed_match_audit", feeds.FEED_MATCH_AUDIT_SQL),
        ("redelivery_preview", feeds.REDELIVERY_PREVIEW_SQL),
    ],
)
def test_feed_queries_match_sql(spark, feed_dir, name, sql):
    assert_same_rows(getattr(feed_jobs, name)(spark, feed_dir), feed_dir, sql)


def test_audit_counts_what_the_join_does(spark):
    # Feed lines made up for the test: file 001 has repeated and unmatched rows, 002 no fares, 003 no trips.
    trip = "{},7,VTS,1,N,2013-01-01 10:00:00,2013-01-01 10:10:00,1,600,1.5,-73.9,40.7,-73.9,40.7"
    fare = "{},7,VTS,2013-01-01 10:00:00,CSH,5.00,0.00,0.50,0.00,0.00,5.50"

    def lines(kind, files):
        rows = [(f"trip_{kind}_2013_01_{n}.csv", i, line) for n, x in files.items() for i, line in enumerate(["header", *x], 1)]
        return spark.createDataFrame(rows, "file_name string, line_no long, line string")

    trips = lines("data", {"001": [trip.format(c) for c in (1, 1, 2, 3, "")], "002": [trip.format(1), "junk"]})
    fares = lines("fare", {"001": [fare.format(c) for c in (1, 1, 2, 4, "")], "003": []})
    got = sorted(tuple(r) for r in feeds.feed_match_audit(trips, fares).collect())
    assert got == [(2013, 1, "001", 5, 5, 2, 2, 2, 5), (2013, 1, "002", 1, 0, 1, 0, 0, 0), (2013, 1, "003", 0, 0, 0, 0, 0, 0)]
    joined = feeds.join_trip_fares(feeds.parse_trip_feed(trips), feeds.parse_fare_feed(fares))
    assert joined.count() == 5


def test_ingest_matches_sql(spark, medium_dir, scratch):
    table = os.path.join(scratch, "ingest-sql")
    after = feed_jobs.ingest_monthly_feeds(spark, medium_dir, table)
    assert_same_rows(after, medium_dir, feeds.INGEST_MONTHLY_FEEDS_SQL)
