"""Helpers for running Python code in Spark tasks with bounded memory, regardless of partition size."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

_BATCH_BYTES = 2 << 20
_VALUE_BYTES = 32


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one slice at a time."""
    for batch in batches:
        slice_size = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, slice_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, slice_size).columns
                )
            )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, transferring data between the JVM and Python with Arrow."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for rows in batch_by_size(
            func(iter_rows(batches)), _estimate_row_bytes, _BATCH_BYTES
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    """Convert a structured array to an Arrow record batch with one column per field."""
    return pa.record_batch(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def _estimate_row_bytes(row: tuple) -> int:
    return sum(
        _VALUE_BYTES
        + (
            len(value)
            if isinstance(value, (bytes, str))
            else getattr(value, "nbytes", 0)
        )
        for value in row
    )
