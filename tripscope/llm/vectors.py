"""Add up one long vector from every task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = 64


def sum_over_tasks(table: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], size: int) -> np.ndarray:
    """Sum the vectors of ``size`` numbers that ``work`` makes of each task's batches.

    The vectors are cut into pieces, and each piece is added up in two steps of
    about equal fan-in, so no task holds more than the square root of the
    number of tasks. The driver receives one vector. ``work`` may return None.
    """
    fan_in = math.ceil(math.sqrt(table.rdd.getNumPartitions() or 1))

    def cut(batches):
        total = work(batches)
        if total is not None:
            pieces = [x.tobytes() for x in np.array_split(total.astype(np.float32), PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(pieces)], ["piece", "part"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_py(), np.float32) for x in rows["part"]], 0, dtype=np.float64)
        return pa.table({"piece": rows["piece"][:1], "part": [total.astype(np.float32).tobytes()]})

    parts = table.mapInArrow(cut, "piece int, part binary").withColumn("task", F.spark_partition_id() % fan_in)
    some = parts.groupBy("piece", "task").applyInArrow(add, "piece int, part binary")
    rows = some.groupBy("piece").applyInArrow(add, "piece int, part binary").orderBy("piece").toArrow()
    if not len(rows):
        return np.zeros(size, np.float32)
    return np.frombuffer(b"".join(x.as_py() for x in rows["part"]), np.float32)
