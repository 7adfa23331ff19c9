"""Streamed reports and the streamed ingest: rows arrive over several files
in shuffled order, the query stops part way and resumes; the final result
equals the batch result exactly."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripscope.operators import feeds
from tripscope.plans.reports import read_trips
from tripscope.sources.versions import published_versions
from tripscope.streaming import aggregates, ingest


def _spread(df, folder, pieces, seed):
    """Write ``df`` into ``pieces`` Parquet files of ``folder`` in shuffled row order."""
    shuffled = df.withColumn("_piece", (F.rand(seed) * pieces).cast("int"))
    paths = []
    for piece in range(pieces):
        path = os.path.join(folder, f"piece-{piece:03d}")
        shuffled.filter(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(src_dirs, dest):
    """Expose written pieces to the stream by moving their data files in."""
    os.makedirs(dest, exist_ok=True)
    for d in src_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.rename(os.path.join(d, name), os.path.join(dest, f"{os.path.basename(d)}-{name}"))


@pytest.mark.parametrize("name", sorted(aggregates.STREAMED_REPORTS))
def test_streamed_report_resumes_to_batch_result(spark, odd_dir, name, monkeypatch):
    monkeypatch.setattr(aggregates, "KEPT_BATCHES", 2)
    build, keys = aggregates.STREAMED_REPORTS[name]
    trips = read_trips(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="stream-")
    pieces = _spread(trips, os.path.join(work, "pieces"), 6, seed=7)
    source = os.path.join(work, "source")
    state = dict(sink=os.path.join(work, "sink"), checkpoint=os.path.join(work, "checkpoint"))

    _move_files(pieces[:2], source)
    partial = aggregates.keep_report_current(spark, source, build, keys, max_files_per_trigger=1, **state)
    assert partial.count() > 0
    _move_files(pieces[2:], source)
    final = aggregates.keep_report_current(spark, source, build, keys, max_files_per_trigger=1, **state)
    again = aggregates.keep_report_current(spark, source, build, keys, **state)

    expected = build(trips)
    assert final.columns == expected.columns
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    assert again.exceptAll(final).count() == 0 and final.count() == again.count()
    assert len(os.listdir(state["sink"])) == 4


def test_replayed_batches_keep_the_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(aggregates, "KEPT_BATCHES", 2)
    write = aggregates._batch_writer(str(tmp_path / "sink"), ["k"])
    expected = {}
    for batch in range(9):
        rows = [(k, 10 * batch + k) for k in range(batch % 4, 6)]
        changed = spark.createDataFrame(rows, "k int, n int")
        for _ in range(2):
            write(changed, batch)
        expected |= dict(rows)
        got = aggregates.current_report(spark, str(tmp_path / "sink"), ["k"], changed.schema)
        assert {r.k: r.n for r in got.collect()} == expected


def test_only_months_with_new_lines_are_joined(spark, small_dir, tmp_path):
    source = {k: str(tmp_path / k) for k in ("trip", "fare")}
    lines = {k: spark.read.parquet(os.path.join(small_dir, f"{k}_feed_lines.parquet")) for k in source}
    run = (spark, source["trip"], source["fare"], str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    for month in ("02", "03"):
        for kind, folder in source.items():
            lines[kind].where(F.col("file_name").contains(f"_2013_{month}_")).write.mode("append").parquet(folder)
        ingest.stream_ingest(*run)
    ingest.stream_ingest(*run)
    joined = [[m.month for m in r.months] for r in published_versions(spark, run[3])]
    assert joined == [[2], [3]]


def test_streamed_ingest_matches_batch_join(spark, odd_dir):
    trip_lines = spark.read.parquet(os.path.join(odd_dir, "trip_feed_lines.parquet"))
    fare_lines = spark.read.parquet(os.path.join(odd_dir, "fare_feed_lines.parquet"))
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    trip_pieces = _spread(trip_lines, os.path.join(work, "trip-pieces"), 4, seed=3)
    fare_pieces = _spread(fare_lines, os.path.join(work, "fare-pieces"), 4, seed=5)
    trips_src, fares_src = os.path.join(work, "trip-lines"), os.path.join(work, "fare-lines")
    table, checkpoint = os.path.join(work, "trips"), os.path.join(work, "checkpoint")

    # Fares run ahead of trips at first; then trips catch up; then the rest.
    _move_files(trip_pieces[:1], trips_src)
    _move_files(fare_pieces[:3], fares_src)
    ingest.stream_ingest(spark, trips_src, fares_src, table, checkpoint, max_files_per_trigger=1)
    _move_files(trip_pieces[1:], trips_src)
    ingest.stream_ingest(spark, trips_src, fares_src, table, checkpoint, max_files_per_trigger=1)
    _move_files(fare_pieces[3:], fares_src)
    final = ingest.stream_ingest(spark, trips_src, fares_src, table, checkpoint)

    expected = feeds.join_trip_fares(feeds.parse_trip_feed(trip_lines), feeds.parse_fare_feed(fare_lines))
    assert final.count() == expected.count() > 0
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_long_running_report_stream(spark, small_dir):
    build, keys = aggregates.STREAMED_REPORTS["stream_disputes_by_hour"]
    trips = read_trips(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-long-")
    source = os.path.join(work, "source")
    _move_files(_spread(trips, os.path.join(work, "pieces"), 2, seed=1), source)
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    report = build(aggregates.read_trip_stream(spark, source))
    query = aggregates.start_report_stream(report, keys, sink, checkpoint, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    current = aggregates.current_report(spark, sink, keys, report.schema)
    expected = build(trips)
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0
