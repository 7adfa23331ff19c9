"""Zone jobs over a data folder holding ``trips.parquet`` and ``zones.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import zones
from tripscope.plans.reports import read_trips
from tripscope.schema import PARTITION_COLUMNS, TRIP_COLUMNS
from tripscope.session import output_path, source_tag, table_path
from tripscope.sources.reports import write_report
from tripscope.sources.versions import new_version, publish_version
from tripscope.sources.zones import zone_polygons


def read_zone_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per polygon with its rings and the extent of its outer ring."""
    return zone_polygons(spark.read.parquet(table_path(data_dir, "zones")))


def _grid(spark: SparkSession, data_dir: str) -> zones.ZoneGrid:
    return zones.zone_grid(read_zone_polygons(spark, data_dir))


def with_zones(
    spark: SparkSession, data_dir: str, trips: DataFrame, ends: tuple[str, ...] = ("pickup", "dropoff")
) -> DataFrame:
    """Some trips with the zones of ``data_dir`` that the given ends lie in (lazy)."""
    return zones.assign_trip_zones(trips, _grid(spark, data_dir), ends)


def enrich_trips(spark: SparkSession, data_dir: str, ends: tuple[str, ...] = ("pickup", "dropoff")) -> DataFrame:
    """The trips of ``data_dir`` with the zones of the given ends (lazy)."""
    return with_zones(spark, data_dir, read_trips(spark, data_dir), ends)


def enriched_table_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "zone_enriched_trips", source_tag(data_dir))


def write_enriched_trips(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write the zone-enriched trip table as Parquet partitioned by source year
    and month, publish it as the newest version under ``path`` and return its
    folder."""
    root = path or enriched_table_path(spark, data_dir)
    target = new_version(root)
    (
        enrich_trips(spark, data_dir)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.partitionBy(*PARTITION_COLUMNS)
        .parquet(target)
    )
    publish_version(spark, root, target)
    return target


def assign_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with pickup and dropoff zones, written partitioned by source
    month and read back from what was written."""
    target = write_enriched_trips(spark, data_dir)
    zone_cols = [f"{end}_{field}" for end in ("pickup", "dropoff") for field in zones.ZONE_FIELDS]
    return spark.read.parquet(target).select(*TRIP_COLUMNS, *zone_cols)


def pickup_neighborhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.pickup_neighborhood_summary(enrich_trips(spark, data_dir, ("pickup",)))


def dropoff_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.dropoff_borough_summary(enrich_trips(spark, data_dir, ("dropoff",)))


def pickup_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.pickup_borough_summary(enrich_trips(spark, data_dir, ("pickup",)))


def dropoff_neighborhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.dropoff_neighborhood_summary(enrich_trips(spark, data_dir, ("dropoff",)))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.borough_flows(enrich_trips(spark, data_dir))


def borough_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.borough_hourly_flows(enrich_trips(spark, data_dir))


def zone_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_hourly_pickups(enrich_trips(spark, data_dir, ("pickup",)))


def zone_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_speed_summary(enrich_trips(spark, data_dir, ("pickup",)))


ZONE_REPORTS = {
    "pickup_neighborhood_summary": (zones.pickup_neighborhood_summary, ["pickup_neighborhood"]),
    "dropoff_borough_summary": (zones.dropoff_borough_summary, ["dropoff_borough"]),
    "pickup_borough_summary": (zones.pickup_borough_summary, ["pickup_borough"]),
    "dropoff_neighborhood_summary": (zones.dropoff_neighborhood_summary, ["dropoff_neighborhood"]),
    "borough_flows": (zones.borough_flows, ["pickup_borough", "dropoff_borough"]),
    "borough_hourly_flows": (zones.borough_hourly_flows, ["pickup_borough", "dropoff_borough", "hour"]),
    "zone_hourly_pickups": (zones.zone_hourly_pickups, ["pickup_neighborhood", "hour"]),
    "zone_speed_summary": (zones.zone_speed_summary, ["pickup_neighborhood", "hour"]),
}


def zone_enriched_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the trips with zones once, store that table, and write every
    neighborhood and borough report from the stored enrichment.

    Returns ``(report, rows)``: the rows written for each report.
    """
    stored = spark.read.parquet(write_enriched_trips(spark, data_dir))
    base = output_path(spark, "zone_reports", source_tag(data_dir))
    folder = new_version(base)
    written = []
    for name, (build, order) in ZONE_REPORTS.items():
        rows = write_report(build(stored), f"{folder}/{name}", order_by=order, header=True)
        written.append((name, rows))
    publish_version(spark, base, folder, parts=ZONE_REPORTS)
    return spark.createDataFrame(written, "report string, rows bigint")


ZONE_ENRICHED_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*)::BIGINT AS rows FROM ({sql})"
    for name, sql in {
        "pickup_neighborhood_summary": zones.PICKUP_NEIGHBORHOOD_SUMMARY_SQL,
        "dropoff_borough_summary": zones.DROPOFF_BOROUGH_SUMMARY_SQL,
        "pickup_borough_summary": zones.PICKUP_BOROUGH_SUMMARY_SQL,
        "dropoff_neighborhood_summary": zones.DROPOFF_NEIGHBORHOOD_SUMMARY_SQL,
        "borough_flows": zones.BOROUGH_FLOWS_SQL,
        "borough_hourly_flows": zones.BOROUGH_HOURLY_FLOWS_SQL,
        "zone_hourly_pickups": zones.ZONE_HOURLY_PICKUPS_SQL,
        "zone_speed_summary": zones.ZONE_SPEED_SUMMARY_SQL,
    }.items()
)
