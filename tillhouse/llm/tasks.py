"""Apply Python functions to DataFrame rows with Arrow transfer and bounded memory.

Rows are passed to the functions as tuples, with numeric arrays converted to NumPy arrays.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Number of rows held as Python objects at a time.
ROW_BATCH_SIZE = 256


def batch_by_count(items: Iterable, size: int) -> Iterator[list]:
    """Yield consecutive batches of at most ``size`` items."""
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch


def batch_by_weight(
    items: Iterable, get_weight: Callable[[object], int], limit: int
) -> Iterator[list]:
    """Yield consecutive batches, flushing each as soon as its total weight reaches ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += get_weight(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def _to_python_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def iter_arrow_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Yield row tuples from Arrow columns, converting one small batch at a time."""
    for start in range(0, len(columns[0]), ROW_BATCH_SIZE):
        yield from zip(
            *[
                _to_python_values(column.slice(start, ROW_BATCH_SIZE))
                for column in columns
            ]
        )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    lot_size: int = ROW_BATCH_SIZE,
) -> DataFrame:
    """Stream each partition through ``func``, emitting batches of up to ``lot_size`` rows."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in iter_arrow_rows(batch.columns)
        )
        for output_rows in batch_by_count(func(input_rows), lot_size):
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*output_rows), arrow_schema.types)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    lot_size: int = ROW_BATCH_SIZE,
) -> DataFrame:
    """Call ``func`` with each group's key and an iterator of its rows, sorted by ``order_by``.

    The rows exclude the key columns. Spark handles sorting and spilling, so ``func`` only holds
    the rows it chooses to buffer.
    """
    num_keys = len(keys)

    def process_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:num_keys]):
            yield from func(key, (row[num_keys:] for row in group))

    value_columns = [name for name in df.columns if name not in keys]
    sorted_df = (
        df.select(*keys, *value_columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
    )
    return map_rows(sorted_df, process_groups, schema, lot_size)


def make_column_udf(
    func: Callable[[Iterator[tuple]], Iterable], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function that takes a row iterator and yields one value per row.

    Only the argument columns leave the JVM, so a table's other columns may be of any type.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(func(iter_arrow_rows(columns))), arrow_type)

    return arrow_udf(process_batch, return_type)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that filter pushdown cannot make Spark evaluate it twice."""
    return explode(array(expr))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return (
        sorted_values[starts],
        np.append(starts[1:], len(sorted_values))[: len(starts)] - starts,
    )
