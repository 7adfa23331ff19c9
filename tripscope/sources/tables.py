"""The stored trip table: read, restrict by source month, write.

The table is Parquet. Its rows carry ``source_year`` and ``source_month``, the
month of the feed file they came from; the stored layout is partitioned by
those two columns, so that a month can be replaced on its own and a scan
restricted to some months reads only their folders. A flat Parquet file with
the same columns reads the same way (the filters are then pushed into the
Parquet reader instead of pruning folders).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.schema import PARTITION_COLUMNS, TRIP_COLUMNS

# Spark writes at most this many rows into one file of a partition.
DEFAULT_MAX_ROWS_PER_FILE = 5_000_000


def read_trip_table(
    spark: SparkSession,
    paths: str | Sequence[str],
    years: Iterable[int] | None = None,
    months: Iterable[int] | None = None,
) -> DataFrame:
    """Scan one or more trip-table roots as one table, duplicates kept.

    ``years`` and ``months`` restrict the *source* year and month (the feed
    file's), not the pickup time; on a partitioned root they prune folders.
    """
    roots = [paths] if isinstance(paths, str) else list(paths)
    if not roots:
        raise ValueError("no trip-table path given")
    frames = [spark.read.parquet(root) for root in roots]
    trips = frames[0]
    for other in frames[1:]:
        trips = trips.unionByName(other)
    if years is not None:
        trips = trips.filter(F.col("source_year").isin([int(y) for y in years]))
    if months is not None:
        trips = trips.filter(F.col("source_month").isin([int(m) for m in months]))
    return trips.select(*TRIP_COLUMNS)


def write_trip_table(
    trips: DataFrame,
    path: str,
    replace: str = "months",
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
) -> None:
    """Write trips as Parquet partitioned by source year and month.

    ``replace="months"`` replaces only the source months present in
    ``trips`` and leaves every other month as it was (dynamic partition
    overwrite: new files are staged and swapped in at commit, so a failed run
    leaves the old months intact and a rerun gives the same table).
    ``replace="all"`` replaces the whole table.

    A rebalance on the partition columns lets adaptive execution size the
    output files instead of a fixed ``coalesce`` that would also cap the
    parallelism of the work before it.
    """
    if replace not in ("months", "all"):
        raise ValueError(f"replace must be 'months' or 'all', not {replace!r}")
    mode = "dynamic" if replace == "months" else "static"
    (
        trips.select(*TRIP_COLUMNS)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
