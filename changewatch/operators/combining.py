"""Map-side combining to reduce rows before a shuffle when Spark has no partial aggregate."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target amount of partition data that a task buffers in memory at a time.
CHUNK_BYTES = 128 * 2**20


def combine_within_partitions(
    df: DataFrame, combine: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``combine`` to chunks of consecutive rows within each partition."""

    def combine_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield from combine(chunk).to_batches(max_chunksize=50_000)

    return df.mapInArrow(combine_chunks, schema.toNullable())


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunk, size_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        size_bytes += batch.nbytes
        if size_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(chunk).combine_chunks()
            chunk, size_bytes = [], 0
    if chunk:
        yield pa.Table.from_batches(chunk).combine_chunks()
