"""Stored tables are Parquet partitioned by source year and month."""

from __future__ import annotations

import glob
import os

from tripscope.plans import feeds as feed_jobs
from tripscope.plans import streams, zones
from tripscope.session import output_path, source_tag
from tripscope.sources.versions import newest_version


def _month_folders(root):
    return sorted(
        os.path.relpath(p, root)
        for p in glob.glob(os.path.join(root, "source_year=*", "source_month=*"))
        if glob.glob(os.path.join(p, "*.parquet"))
    )


def test_ingested_months_are_partitioned_by_source_month(spark, small_dir, scratch):
    table = os.path.join(scratch, "layout-ingest")
    feed_jobs.ingest_monthly_feeds(spark, small_dir, table)
    delivered = feed_jobs.delivered_months(feed_jobs.trip_lines(spark, small_dir))
    folders = _month_folders(newest_version(spark, table))
    assert folders == sorted(f"source_year={y}/source_month={m}" for y, m in delivered)


def test_enriched_table_is_partitioned_by_source_month(spark, small_dir):
    zones.assign_trip_zones(spark, small_dir)
    folders = _month_folders(newest_version(spark, zones.enriched_table_path(spark, small_dir)))
    assert len(folders) >= 48


def test_streamed_ingest_is_partitioned_by_source_month(spark, small_dir):
    rows = streams.stream_ingest_feeds(spark, small_dir)
    root = output_path(spark, "streams", "stream_ingest_feeds", source_tag(small_dir), "trips")
    months = {(r.source_year, r.source_month) for r in rows.select("source_year", "source_month").distinct().collect()}
    assert _month_folders(newest_version(spark, root)) == sorted(f"source_year={y}/source_month={m}" for y, m in months)
