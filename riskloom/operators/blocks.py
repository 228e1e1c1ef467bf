"""Sum a NumPy function over a numeric DataFrame in repeated passes.

Rows are packed once into cached matrices. Each pass applies the function to whole matrices on the
executors and collects only the partial sums.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame

from riskloom.storage.scratch import cached

# Maximum number of partial sums that a task receives during tree aggregation.
FAN_IN = 64

# Pickle this module by value so that it does not need to be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RowBlocks:
    """DataFrame rows cached as float matrices with ``width`` columns."""

    def __init__(self, packed: DataFrame, width: int):
        self._packed = packed
        self._width = width
        self._partitions = packed.rdd.getNumPartitions()

    def total(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``function`` to every block and sum the results, which must all have the same shape."""
        width = self._width
        zero = function(np.empty((0, width)))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _encode_sum(
                function(block.reshape(width, -1).T).ravel()
                for block in _decode(batches)
            )

        def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _encode_sum(_decode(batches))

        partial_sums, num_partitions = (
            self._packed.mapInArrow(sum_partition, "numbers binary"),
            self._partitions,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
                merge_sums, "numbers binary"
            )
        return sum(
            (
                np.frombuffer(row.numbers).reshape(zero.shape)
                for row in partial_sums.collect()
            ),
            zero,
        )


@contextmanager
def row_blocks(df: DataFrame, columns: Sequence[Column]) -> Iterator[RowBlocks]:
    """Pack non-null numeric columns into blocks that stay cached until the context exits."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _encode(
                np.concatenate([column.to_numpy() for column in batch.columns])
            )

    numeric_df = df.select(
        [column.cast("double").alias(f"c{i}") for i, column in enumerate(columns)]
    )
    with cached(numeric_df.mapInArrow(pack_batches, "numbers binary")) as packed:
        yield RowBlocks(packed, len(columns))


def _encode(numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"numbers": [numbers.tobytes()]})


def _encode_sum(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (first := next(arrays, None)) is not None:
        yield _encode(sum(arrays, first))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(scalar.as_py()) for batch in batches for scalar in batch.column(0)
    )
