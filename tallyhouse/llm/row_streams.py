"""Process partitions as iterators of Python tuples, for inherently sequential transformations."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 128


def map_row_streams(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, in order. Its output must match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(_iter_rows(batches))
        while batch := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch, strict=True)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            columns = batch.slice(offset, _ROWS_PER_BATCH).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)
