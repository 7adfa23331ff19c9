"""Raw feed CSV files read as lines.

Feed files are read as text, one row per physical line, with the file's
name from Spark's file metadata: ``(file_name, line_no, line)``. A text read
splits large files across tasks and does not number lines, so ``line_no`` is
1 for the header line (recognized by its first field name) and NULL for every
other line; the feed parsers drop line 1 and keep the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.feeds import parse_fare_feed, parse_trip_feed

# First field name of the header line of both feeds.
HEADER_FIRST_FIELD = "car_id"


def read_feed_files(
    spark: SparkSession, paths: str | Sequence[str], header_first_field: str = HEADER_FIRST_FIELD
) -> DataFrame:
    """Lines of raw feed files: ``(file_name, line_no, line)``."""
    roots = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.option("lineSep", "\n").text(roots)
    line = F.regexp_replace(F.col("value"), "\r$", "")
    header = line.startswith(header_first_field + ",") | (line == header_first_field)
    return text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.when(header, F.lit(1).cast("bigint")).alias("line_no"),
        line.alias("line"),
    )


def read_trip_feed(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parsed rows of raw ``trip_data_*`` files (malformed lines dropped)."""
    return parse_trip_feed(read_feed_files(spark, paths))


def read_fare_feed(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parsed rows of raw ``trip_fare_*`` files (unparsable fields NULL)."""
    return parse_fare_feed(read_feed_files(spark, paths))
