"""Distributed summation of fixed-size matrices over a DataFrame of any size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the resulting matrices.

    Each task sums its own batches and Spark aggregates the partial sums, so the driver collects only one matrix.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).reshape(shape[0], -1)
        yield pa.record_batch({"row": np.arange(shape[0]), "values": list(partial_sum)})

    partial_sums_df = df.mapInArrow(sum_partition, "row long, values array<double>")
    total = np.zeros(shape)
    for row_index, values in (
        partial_sums_df.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("values")))
        .collect()
    ):
        total[row_index] = values.toArray().reshape(shape[1:])
    return total
