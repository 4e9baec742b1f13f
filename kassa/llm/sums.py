"""Sums of large arrays over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_arrays(frame: DataFrame, run, size: int) -> np.ndarray:
    """Sum of the float64 arrays of ``size`` that ``run`` yields, one per task.

    Tasks are a few per core, however many partitions there are, and their
    arrays are added up by four tasks before the driver.
    """
    tasks = 2 * frame.sparkSession.sparkContext.defaultParallelism

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in batch.column(0).to_pylist():
                total += np.frombuffer(part)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    parts = frame.coalesce(tasks).mapInArrow(run, "part binary").repartition(4).mapInArrow(add, "part binary").collect()
    return sum((np.frombuffer(p[0]) for p in parts), np.zeros(size))
