"""Reports that are also delivered as CSV files, one function of ``(spark, data_dir)`` each.

A run computes its report once, stores it in a folder of its own under
``<output dir>/report_files/<input tag>/<report>``, writes the CSV file from
that copy and then publishes the folder, which replaces the previous file for
readers (:func:`newest_report_file`). The returned report reads the stored
copy, so it stays the same when the trips change or a later run publishes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripscope.plans import reports
from tripscope.session import output_path, source_tag
from tripscope.sources.reports import write_report
from tripscope.sources.versions import new_version, newest_version, publish_version


def _folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, "report_files", source_tag(data_dir), name)


def newest_report_file(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """The folder of the newest CSV file of report ``name``, or None if it was never written."""
    version = newest_version(spark, _folder(spark, data_dir, name))
    return f"{version}/csv" if version else None


def _delivered(
    report: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
    order_by: Sequence[str],
    header: bool = False,
) -> DataFrame:
    folder = _folder(spark, data_dir, report.__name__)
    version = new_version(folder)
    rows = report(spark, data_dir)
    rows.write.parquet(f"{version}/table")
    stored = spark.read.schema(rows.schema).parquet(f"{version}/table")
    write_report(stored, f"{version}/csv", order_by, header)
    publish_version(spark, folder, version)
    return stored


def trips_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.trips_by_date_hour, spark, data_dir, ["year", "month", "day", "hour"], header=True)


def trips_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.trips_by_week, spark, data_dir, ["week"])


def trips_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    order = ["month", "distance_band", "year", "payment_type"]
    return _delivered(reports.trips_by_distance_band, spark, data_dir, order, header=True)


def payment_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.payment_trips_by_month, spark, data_dir, ["month", "year", "payment_type"])


def payment_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.payment_amount_by_month, spark, data_dir, ["month", "year", "payment_type"], header=True)


def disputes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.disputes_by_hour, spark, data_dir, ["hour"], header=True)


def disputes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.disputes_by_month, spark, data_dir, ["year", "month"], header=True)


def disputed_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.disputed_amount_by_month, spark, data_dir, ["year", "month"], header=True)


def mean_earnings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.mean_earnings_by_month, spark, data_dir, ["year", "month"])


def mean_earnings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.mean_earnings_by_year, spark, data_dir, ["year"])


def speed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.speed_by_month, spark, data_dir, ["year", "month"])


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.speed_by_hour, spark, data_dir, ["hour"])


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.speed_histogram, spark, data_dir, ["speed_bin"])


def tips_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.tips_by_day_hour, spark, data_dir, ["day", "hour"], header=True)


def tips_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.tips_by_driver, spark, data_dir, ["rank"], header=True)


def surcharge_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.surcharge_by_date_hour, spark, data_dir, ["year", "month", "day", "hour"])


def surcharge_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(reports.surcharge_by_week, spark, data_dir, ["week"])
