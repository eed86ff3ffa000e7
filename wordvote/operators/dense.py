"""Vectorized arithmetic on rows of scores, for iterative fits that scan the same rows many times.

Spark interprets higher-order array functions element by element. NumPy on Arrow batches is many
times faster, which matters when that arithmetic dominates each pass.

Functions passed to these operators run on the executors. They receive each batch column as an
array, or as a matrix for an array column. They must not reference module-level names from this
package, so that it need not be installed on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def sum_over_rows(
    frame: DataFrame, function: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``function`` computes for each row."""
    batch_fn = _wrap_batch_function(function)

    def sum_partition(batches: Batches) -> Batches:
        total = sum(
            (batch_fn(batch).sum(axis=0) for batch in filter(len, batches)),
            np.zeros(size),
        )
        yield pa.record_batch({"place": np.arange(size), "value": total})

    return sum_by_index(
        frame.mapInArrow(sum_partition, "place bigint, value double"), size
    )


def sum_by_index(values: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by the index in ``place`` and collect a single vector of length ``size``."""
    total = np.zeros(size)
    for index, value in values.groupBy("place").sum("value").collect():
        total[index] = value
    return total


def _wrap_batch_function(function: Callable) -> Callable:
    def as_numpy(column: pa.Array) -> np.ndarray:
        if pa.types.is_nested(column.type):
            return column.flatten().to_numpy().astype(float).reshape(len(column), -1)
        return column.to_numpy(zero_copy_only=False)

    return lambda batch: function(*map(as_numpy, batch.columns))
