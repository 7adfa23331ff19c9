"""Store intermediate tables where every executor can read them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripscope.session import output_path


def stored(table: DataFrame) -> DataFrame:
    """Write a table once and go on from the written copy.

    What follows neither recomputes the table nor loses it with an executor.
    The copy lies in the folder that ``spark.checkpoint.dir`` names, or under
    the session's output folder where that is unset.
    """
    spark = table.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or output_path(spark, "checkpoints")
    path = f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
