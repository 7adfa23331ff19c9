"""Report sink: one CSV file per report, replacing the previous one.

Reports are small aggregates read by charting tools, so each is written as a
single CSV file inside its own folder, sorted by the task that writes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def write_report(
    report: DataFrame,
    path: str,
    order_by: Sequence[str | Column] | None = None,
    header: bool = False,
) -> int:
    """Write ``report`` as one CSV file under ``path`` and return its row count.

    The count is read back from what was written, so it is the number of data
    rows in the file.
    """
    # Sorted in the one task that writes: an order made before doesn't survive merging partitions.
    out = report.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    (
        out.write.mode("overwrite")
        .option("header", str(bool(header)).lower())
        .csv(path)
    )
    return count_report_rows(report.sparkSession, path, header)


def count_report_rows(spark: SparkSession, path: str, header: bool) -> int:
    # Count physical lines, so that a row of NULLs (an empty line) still counts.
    lines = spark.read.text(path).count()
    return lines - 1 if header and lines > 0 else lines
