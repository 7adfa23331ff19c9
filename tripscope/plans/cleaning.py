"""Cleaned copies of the trip table over a data folder holding ``trips.parquet``.

Each job scans the trips once and writes one folder that holds two tables side by
side, told apart by its first partition column. The folder is then published in
one step, so both tables always belong to the same run, and runs may overlap.
The stored trips themselves stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripscope.operators import cleaning
from tripscope.plans.reports import read_trips
from tripscope.schema import PARTITION_COLUMNS, TRIP_SCHEMA
from tripscope.session import output_path, source_tag
from tripscope.sources.versions import new_version, newest_version, publish_version


def _folder(spark: SparkSession, data_dir: str, job: str) -> str:
    return output_path(spark, job, source_tag(data_dir))


def _write_split(rows: DataFrame, path: str, split: str) -> str:
    """Write and publish both sides of the boolean column ``split``, by source year and month."""
    version = new_version(path)
    columns = [split, *PARTITION_COLUMNS]
    rows.hint("rebalance", *columns).write.partitionBy(*columns).parquet(version)
    publish_version(rows.sparkSession, path, version)
    return version


def _read_split(spark: SparkSession, version: str, split: str, sides: tuple[bool, ...], *extra: T.StructField) -> DataFrame:
    """The rows of a written table whose column ``split`` is one of ``sides``; other folders aren't read."""
    schema = T.StructType([*TRIP_SCHEMA.fields, *extra, T.StructField(split, T.BooleanType())])
    rows = spark.read.schema(schema).parquet(version)
    return rows.where(rows[split].isin(*sides)).drop(split)


def clean_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trips into a clean table and a quarantine, and return the clean one.

    A trip with a negative fare or tip or an implausible speed is quarantined
    with the names of its defects; see :func:`quarantined_trips`.
    """
    rows = cleaning.with_defects(read_trips(spark, data_dir)).selectExpr("*", "size(defects) > 0 as quarantined")
    version = _write_split(rows, _folder(spark, data_dir, "clean_trips"), "quarantined")
    return _read_split(spark, version, "quarantined", (False,))


def quarantined_trips(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The trips that the newest clean table leaves out, with ``defects``; None before the first run."""
    version = newest_version(spark, _folder(spark, data_dir, "clean_trips"))
    defects = T.StructField("defects", T.ArrayType(T.StringType()))
    return _read_split(spark, version, "quarantined", (True,), defects) if version else None


def deduplicate_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trips without repeated rows.

    Trips whose records contradict each other all stay, and can be read on
    their own; see :func:`contested_trips`.
    """
    rows = cleaning.distinct_trips(read_trips(spark, data_dir))
    version = _write_split(rows, _folder(spark, data_dir, "distinct_trips"), "contested")
    return _read_split(spark, version, "contested", (False, True))


def contested_trips(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The distinct rows that share a trip key but differ elsewhere, as last written; None before the first run."""
    version = newest_version(spark, _folder(spark, data_dir, "distinct_trips"))
    return _read_split(spark, version, "contested", (True,)) if version else None
