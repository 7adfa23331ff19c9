"""Outputs that are replaced in one step: one folder a run, and a record of what it holds.

A run writes to a folder of its own and then publishes it with one small file.
Readers go by the published records, so they never meet a half-written folder,
and what they have open stays whole when a later run publishes another. A run
that stops before it publishes leaves nothing but an unused folder.

A run may replace a whole output or only some months of it. Then every month is
read from the newest folder that replaced it, and no other month is written again.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.calendar import Month, in_months

_MONTHS = "array<struct<year: int, month: int, version: string>>"
_RECORD = f"version string, months {_MONTHS}, source {_MONTHS}, parts array<string>"
_FOLDER = "version="


def new_version(path: str) -> str:
    """A folder under ``path`` that no other run uses; names sort by time."""
    return f"{path}/versions/{_FOLDER}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _months(versions: Mapping[Month, str]) -> list[dict]:
    return [{"year": y, "month": m, "version": v} for (y, m), v in sorted(versions.items())]


def publish_version(
    spark: SparkSession,
    path: str,
    version: str,
    months: Iterable[Month] = (),
    source: Mapping[Month, str] | None = None,
    parts: Iterable[str] = (),
) -> None:
    """Make a finished folder the newest under ``path``, or the newest of ``months`` alone.

    ``source`` and ``parts`` are kept with the record: the state of the table
    that the output was made from, and the names of what it holds.
    """
    record = {
        "version": version,
        "months": _months(dict.fromkeys(months, version)),
        "source": _months(source or {}),
        "parts": list(parts),
    }
    # Every record has a folder of its own, as jobs that append to one folder can remove each other's files.
    folder = f"{path}/published/{version.rsplit(_FOLDER, 1)[-1]}"
    spark.range(0, 1, 1, 1).select(F.lit(json.dumps(record)).alias("value")).write.text(folder)


def published_versions(spark: SparkSession, path: str) -> list[Row]:
    """The records of all published folders under ``path``, oldest first."""
    try:
        records = spark.read.schema(_RECORD).option("recursiveFileLookup", "true").json(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(records.collect(), key=lambda r: r.version)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest published folder under ``path``, or None if nothing was published yet."""
    return max((r.version for r in published_versions(spark, path)), default=None)


def month_versions(records: Iterable[Row]) -> dict[Month, str]:
    """For every month that some record replaces, the newest folder that holds it."""
    return {(m.year, m.month): m.version for r in records for m in r.months}


def source_months(record: Row) -> dict[Month, str]:
    """The state of the table that an output was made from."""
    return {(m.year, m.month): m.version for m in record.source}


def changed_months(before: Mapping[Month, str], now: Mapping[Month, str]) -> set[Month]:
    """The months in another state than before."""
    return {m for m in {*before, *now} if before.get(m) != now.get(m)}


def read_months(
    spark: SparkSession, versions: Mapping[Month, str], schema: T.StructType, keys: tuple[str, str], part: str = ""
) -> DataFrame:
    """The rows of every month from the folder named for it; months without rows give none.

    ``keys`` are the columns of year and month. Folders of one run may hold
    several tables; ``part`` is the name of the one to read. Only the folders
    in use are listed, and Parquet partitions of other months are skipped.
    """
    folders = sorted(set(versions.values()))
    if not folders:
        return spark.createDataFrame([], schema)
    table = None
    for folder in folders:
        rows = spark.read.schema(schema).parquet(f"{folder}/{part}" if part else folder)
        rows = rows.where(in_months(*keys, [m for m, v in versions.items() if v == folder]))
        table = rows if table is None else table.unionAll(rows)
    return table
