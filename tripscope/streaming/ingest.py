"""Feed files ingested continuously into the trip table.

Trip lines and fare lines arrive as two streams, in any order. A streaming query
stores them by source month through Spark's file sink, whose log and checkpoint
make every line land exactly once across stops and restarts. It keeps no state.

Joined rows follow from the stored lines. A month is joined again when it has more
lines than at its last join, and then replaces its earlier rows in one step. So a line
still finds its partner however late it arrives, months without news are left
alone, and a stop between storing and joining is made up for by the next join.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripscope.functions.calendar import in_months
from tripscope.operators import feeds
from tripscope.schema import PARTITION_COLUMNS, TRIP_SCHEMA
from tripscope.sources.tables import write_trip_table
from tripscope.sources.versions import (
    changed_months,
    month_versions,
    new_version,
    publish_version,
    published_versions,
    read_months,
    source_months,
)
from tripscope.streaming.sources import stream_source_path

_LINE_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
]
LINE_SCHEMA = T.StructType(_LINE_FIELDS)
_STORED_SCHEMA = T.StructType(
    [*_LINE_FIELDS, T.StructField("is_trip", T.BooleanType()), *[TRIP_SCHEMA[c] for c in PARTITION_COLUMNS]]
)


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def _line_folder(table: str) -> str:
    return f"{table}/lines"


def start_line_stream(
    spark: SparkSession,
    trip_lines: str,
    fare_lines: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = "1 minute",
) -> StreamingQuery:
    """Start storing feed lines for ``table`` as they arrive.

    With ``every`` the query runs until stopped, one micro-batch per
    interval; with ``None`` it stores what is there now and stops.
    """
    trips, fares = (read_line_stream(spark, path, max_files_per_trigger) for path in (trip_lines, fare_lines))
    writer = (
        feeds.lines_by_month(trips, fares)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(_line_folder(table))


def join_stored_lines(spark: SparkSession, table: str) -> None:
    """Join the months of ``table`` that have new lines, and replace their rows."""
    try:
        lines = spark.read.schema(_STORED_SCHEMA).parquet(_line_folder(table)).where("source_month is not null")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    counts = lines.groupBy(*PARTITION_COLUMNS).count().collect()
    now = {(r.source_year, r.source_month): str(r["count"]) for r in counts}
    records = published_versions(spark, table)
    changed = changed_months(source_months(records[-1]) if records else {}, now)
    if not changed:
        return
    # The counts name the lines joined here; later ones make the month change again.
    lines = lines.where(in_months(*PARTITION_COLUMNS, changed))
    trips = feeds.parse_trip_feed(lines.where("is_trip").select(*LINE_SCHEMA.names))
    fares = feeds.parse_fare_feed(lines.where("not is_trip").select(*LINE_SCHEMA.names))
    version = new_version(table)
    write_trip_table(feeds.join_trip_fares(trips, fares), version, replace="all")
    publish_version(spark, table, version, changed, now)


def start_join_stream(spark: SparkSession, table: str, checkpoint: str, every: str = "10 minutes") -> StreamingQuery:
    """Start joining stored lines whenever new ones were stored, once per interval."""
    stored = spark.readStream.schema(_STORED_SCHEMA).parquet(_line_folder(table))
    writer = stored.select(F.lit(1)).writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda *_: join_stored_lines(spark, table)).trigger(processingTime=every).start()


def stream_ingest(
    spark: SparkSession,
    trip_lines: str,
    fare_lines: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every feed line available now into ``table`` and return the
    rows joined there so far."""
    start_line_stream(
        spark, trip_lines, fare_lines, table, checkpoint, max_files_per_trigger, every=None
    ).awaitTermination()
    join_stored_lines(spark, table)
    return joined_trips(spark, table)


def joined_trips(spark: SparkSession, table: str) -> DataFrame:
    """The trips of ``table`` as last published."""
    return read_months(spark, month_versions(published_versions(spark, table)), TRIP_SCHEMA, PARTITION_COLUMNS)
