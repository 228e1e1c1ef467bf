"""Batched grouped map for processing many small groups in one NumPy call."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import run_start_mask, run_offsets
from riskloom.llm.texts import BATCH_BYTES, arrow_schema, limit_arrow_batch_size


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    schema: str,
    chunk_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Shuffle by non-null numeric keys and call ``func`` on about ``chunk_bytes`` of complete groups at a time.

    ``func`` receives the rows and their group offsets, and yields lists of result columns. Batching avoids
    the per-group call overhead of ``applyInArrow``, which would dominate. The caller must bound group sizes.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in _iter_group_chunks(batches, keys, chunk_bytes):
            for columns in func(rows, offsets):
                yield pa.record_batch(list(columns), schema=output_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )


def _iter_group_chunks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        offsets = run_offsets(
            np.logical_or.reduce(
                [run_start_mask(buffer[key].to_numpy()) for key in keys]
            )
        )
        chunk_rows = chunk_bytes * len(buffer) / buffer.nbytes
        # Keep the last group buffered because it may continue in the next batch.
        while (num_groups := np.searchsorted(offsets, chunk_rows)) < len(offsets) - 1:
            yield buffer[: offsets[num_groups]], offsets[: num_groups + 1]
            buffer, offsets = (
                buffer[offsets[num_groups] :],
                offsets[num_groups:] - offsets[num_groups],
            )
    if buffer is not None:
        yield buffer, offsets
