"""Reports kept current while trip rows arrive as a stream.

The batch report functions are applied unchanged to a streaming read of the
trip table; Structured Streaming keeps each group's running count or sum in
its state store. No watermark is set, because no row may be dropped for
arriving late however old its pickup; the state therefore holds one entry
per group, which these reports bound by the calendar (date-hours, months,
hours) or by drivers times months.

Each micro-batch emits the groups it changed (update mode), and the current
report is the latest version of every group. A sink has ``KEPT_BATCHES`` folders
for changes, used in turn. Before they are used again, the report is
stored as a whole in one of two folders, also in turn. So the number of
folders stays the same however long the query runs. Every row carries its batch
number, and no folder is replaced before what it holds is stored elsewhere,
so a batch that is replayed after a failure gives the same report. Progress
(source offsets and state) lives in the checkpoint folder, so a stopped query
resumes where it stopped without counting any row twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripscope.operators import earnings, payments, volume
from tripscope.schema import TRIP_SCHEMA
from tripscope.streaming.sources import stream_source_path

BATCH_COLUMN, ROUND_COLUMN = "batch_id", "round_no"
#: Batches whose changes are kept before the report is stored as a whole.
KEPT_BATCHES = 16


def read_trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the trip table's Parquet files."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def _latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest version of every group."""
    values = [c for c in changes.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, "v.*")


def _store_report(spark: SparkSession, sink: str, keys: Sequence[str], round_no: int) -> None:
    """Store the report as it was before this round of batches."""
    here, other = round_no % 2, (round_no + 1) % 2
    stored = spark.read.option("recursiveFileLookup", "true").parquet(sink)
    if not stored.where(F.col(ROUND_COLUMN) == round_no).isEmpty():
        return  # a replayed batch; the changes it was made from may be replaced by now
    kept = spark.read.parquet(f"{sink}/{{changes-*,report-{other}}}")
    whole = _latest(kept, keys).withColumn(ROUND_COLUMN, F.lit(round_no))
    whole.write.mode("overwrite").parquet(f"{sink}/report-{here}")


def _batch_writer(sink: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def write(changed: DataFrame, batch_id: int) -> None:
        round_no, turn = divmod(batch_id, KEPT_BATCHES)
        if round_no and not turn:
            _store_report(changed.sparkSession, sink, keys, round_no)
        numbered = changed.withColumns({BATCH_COLUMN: F.lit(batch_id).cast("bigint"), ROUND_COLUMN: F.lit(0)})
        numbered.write.mode("overwrite").parquet(f"{sink}/changes-{turn}")

    return write


def start_report_stream(
    report: DataFrame, keys: Sequence[str], sink: str, checkpoint: str, every: str | None = "1 minute"
) -> StreamingQuery:
    """Start keeping ``report`` (a streaming aggregate by ``keys``) current in ``sink``.

    With ``every`` (for example ``"1 minute"``) the query runs until stopped,
    one micro-batch per interval; with ``None`` it processes what the source
    holds now and stops.
    """
    writer = (
        report.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(sink, keys))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(report: DataFrame, keys: Sequence[str], sink: str, checkpoint: str) -> None:
    """Process everything the source holds now, then stop (the query can be
    started again later to pick up newer files)."""
    start_report_stream(report, keys, sink, checkpoint, every=None).awaitTermination()


def current_report(spark: SparkSession, sink: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The report as it stands in ``sink``, with the columns of ``schema``.

    Folders are used again, so read it anew after further batches.
    """
    try:
        changes = spark.read.option("recursiveFileLookup", "true").parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return _latest(changes, keys).select(*schema.names)


def keep_report_current(
    spark: SparkSession,
    source: str,
    build: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the streamed report ``build`` up to date with ``source`` and return it."""
    report = build(read_trip_stream(spark, source, max_files_per_trigger))
    run_until_caught_up(report, keys, sink, checkpoint)
    return current_report(spark, sink, keys, report.schema)


# What each streamed report computes and which columns identify its groups.
STREAMED_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "stream_trips_by_date_hour": (volume.trips_by_date_hour, ["year", "month", "day", "hour"]),
    "stream_payment_amount_by_month": (payments.payment_amount_by_month, ["year", "month", "payment_type"]),
    "stream_disputes_by_hour": (payments.disputes_by_hour, ["hour"]),
    "stream_driver_earnings_by_month": (earnings.driver_earnings_by_month, ["year", "month", "driver_id"]),
}
