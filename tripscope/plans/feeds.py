"""Feed jobs over a data folder: parse, join, count rejects, ingest.

``data_dir`` holds ``trip_feed_lines.parquet`` and ``fare_feed_lines.parquet``
(one row per physical line of a feed file) and the stored trip table
``trips.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import in_months
from tripscope.operators import feeds
from tripscope.schema import PARTITION_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from tripscope.session import output_path, source_tag, table_path
from tripscope.sources.feeds import read_feed_files
from tripscope.sources.tables import read_trip_table, write_trip_table
from tripscope.sources.versions import (
    month_versions,
    new_version,
    publish_version,
    published_versions,
    read_months,
)


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "trip_feed_lines"))


def fare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "fare_feed_lines"))


def parse_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_trip_feed(trip_lines(spark, data_dir))


def parse_fare_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_fare_feed(fare_lines(spark, data_dir))


def join_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.join_trip_fares(parse_trip_feed(spark, data_dir), parse_fare_feed(spark, data_dir))


def trip_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.trip_feed_rejects(trip_lines(spark, data_dir))


def feed_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that joining each pair of feed files loses or multiplies, to notice incomplete deliveries."""
    return feeds.feed_match_audit(trip_lines(spark, data_dir), fare_lines(spark, data_dir))


def redelivery_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ingesting the delivered feeds would change in the stored ``trips``, before it does."""
    stored = read_trip_table(spark, table_path(data_dir, "trips"))
    return feeds.redelivery_preview(
        stored, join_trip_fares(spark, data_dir), delivered_months(trip_lines(spark, data_dir))
    )


def delivered_months(lines: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) named by any trip file among ``lines``.

    One row per distinct file name reaches the driver (a handful per month).
    """
    pattern = feeds.TRIP_FILE_PATTERN
    months = (
        lines.select("file_name")
        .distinct()
        .select(
            F.regexp_extract("file_name", pattern, 1).try_cast("int").alias("y"),
            F.regexp_extract("file_name", pattern, 2).try_cast("int").alias("m"),
        )
        .filter(F.col("y").isNotNull() & F.col("m").isNotNull())
        .distinct()
        .collect()
    )
    return sorted((r["y"], r["m"]) for r in months)


def ingest_feeds(
    spark: SparkSession, trip_feed_lines: DataFrame, fare_feed_lines: DataFrame, table: str
) -> list[tuple[int, int]]:
    """Parse and join the delivered feed files and replace exactly their
    source months in the trip table at ``table``.

    The new rows are written to a folder of their own, partitioned by source
    year and month, and then published with the delivered months in one step.
    A run that stops earlier changes nothing, and running it again gives the
    same table. Other months are neither written nor copied. A delivered month
    keeps only the new joined rows, even when there are none.

    Returns the delivered (year, month) pairs.
    """
    months = delivered_months(trip_feed_lines)
    version = new_version(table)
    trips, fares = feeds.parse_trip_feed(trip_feed_lines), feeds.parse_fare_feed(fare_feed_lines)
    write_trip_table(feeds.join_trip_fares(trips, fares), version, replace="all")
    if months:
        publish_version(spark, table, version, months)
    return months


def ingested_trips(
    spark: SparkSession, table: str, base: DataFrame | None = None, versions: dict[tuple[int, int], str] | None = None
) -> DataFrame:
    """The trip table at ``table``: its ingested months, and all other months of ``base``.

    ``versions`` names the folder of each ingested month, to read the table as
    it was then; the default is its present state.
    """
    if versions is None:
        versions = month_versions(published_versions(spark, table))
    ingested = read_months(spark, versions, TRIP_SCHEMA, PARTITION_COLUMNS)
    if base is None:
        return ingested
    return base.where(~in_months(*PARTITION_COLUMNS, versions)).select(*TRIP_COLUMNS).unionAll(ingested)


def ingest_feed_files(
    spark: SparkSession,
    trip_files: str | list[str],
    fare_files: str | list[str],
    table: str,
) -> list[tuple[int, int]]:
    """Ingest raw ``trip_data_*`` and ``trip_fare_*`` CSV files into the trip
    table at ``table``, replacing exactly their months."""
    return ingest_feeds(spark, read_feed_files(spark, trip_files), read_feed_files(spark, fare_files), table)


def stored_trip_table(spark: SparkSession, data_dir: str) -> str:
    """Where the ingested months of ``data_dir`` are kept."""
    return output_path(spark, "trip_table", source_tag(data_dir))


def current_trips(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The trips of ``data_dir`` with the months that were ingested since."""
    base = read_trip_table(spark, table_path(data_dir, "trips"))
    return ingested_trips(spark, table or stored_trip_table(spark, data_dir), base)


def ingest_monthly_feeds(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Ingest the feed files of ``data_dir`` and return the trip table after the ingest.

    The source months named by a trip file are replaced; all others are those
    of the stored ``trips``, which stay where they are.
    """
    target = table or stored_trip_table(spark, data_dir)
    ingest_feeds(spark, trip_lines(spark, data_dir), fare_lines(spark, data_dir), target)
    return current_trips(spark, data_dir, target)
