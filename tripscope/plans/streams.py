"""Streaming jobs over a data folder.

Each job streams the folder's tables, keeps its progress and state under
``<output dir>/streams/<job>/<input tag>`` and returns the result as it
stands once everything available has been processed. Running a job again
resumes from that progress: rows already counted are not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.session import output_path, source_tag, table_path
from tripscope.streaming import aggregates, ingest


def _state(spark: SparkSession, job: str, data_dir: str, part: str) -> str:
    return output_path(spark, "streams", job, source_tag(data_dir), part)


def _streamed_report(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    build, keys = aggregates.STREAMED_REPORTS[job]
    return aggregates.keep_report_current(
        spark,
        table_path(data_dir, "trips"),
        build,
        keys,
        sink=_state(spark, job, data_dir, "report"),
        checkpoint=_state(spark, job, data_dir, "checkpoint"),
    )


def stream_trips_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_report(spark, data_dir, "stream_trips_by_date_hour")


def stream_payment_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_report(spark, data_dir, "stream_payment_amount_by_month")


def stream_disputes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_report(spark, data_dir, "stream_disputes_by_hour")


def stream_driver_earnings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_report(spark, data_dir, "stream_driver_earnings_by_month")


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    job = "stream_ingest_feeds"
    return ingest.stream_ingest(
        spark,
        table_path(data_dir, "trip_feed_lines"),
        table_path(data_dir, "fare_feed_lines"),
        table=_state(spark, job, data_dir, "trips"),
        checkpoint=_state(spark, job, data_dir, "checkpoint"),
    )
