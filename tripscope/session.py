"""Where a job writes, read from the Spark session.

Nothing here changes session settings. Paths come from the session so that a
cluster can point every job at shared storage:

* ``spark.tripscope.outputDir`` - root for written reports, models, stored tables
  and streaming progress; defaults to ``<spark.sql.warehouse.dir>/tripscope``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.tripscope.outputDir"


def output_root(spark: SparkSession) -> str:
    """Root folder for everything a job writes."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/tripscope"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def source_tag(path: str) -> str:
    """A short stable name for an input folder, so that state kept for one
    input (a stored table, streaming progress) is never mixed with another's."""
    norm = os.path.abspath(path) if "://" not in path else path
    base = os.path.basename(norm.rstrip("/")) or "root"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder holding ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
