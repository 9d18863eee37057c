"""Streaming grouped map: apply a Python function to each key's rows in sorted order."""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.session import register_module_by_value

register_module_by_value(__name__)

_BATCH_SIZE = 10_000


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. A faster, vectorized ``to_pylist`` that avoids an Arrow scalar per value."""
    dtype = column.type
    if column.null_count:
        non_null_values = iter(python_values(column.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in python_values(column.is_valid())
        ]
    if pa.types.is_struct(dtype) and dtype.num_fields:
        field_names = [field.name for field in dtype]
        return [
            dict(zip(field_names, values))
            for values in zip(*map(python_values, column.flatten()))
        ]
    if pa.types.is_list(dtype):
        items = python_values(column.flatten())
        offsets = accumulate(python_values(column.value_lengths()), initial=0)
        return [items[start:end] for start, end in pairwise(offsets)]
    if (
        pa.types.is_integer(dtype)
        or pa.types.is_boolean(dtype)
        or pa.types.is_string(dtype)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def map_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    func: Callable[[Iterable[dict]], Iterable[dict]],
    output_ddl: str,
    partitioning: tuple[int, Column] | None = None,
) -> DataFrame:
    """Apply ``func`` to each key's sorted rows and return its output with the schema ``output_ddl``.

    Groups are streamed rather than loaded fully into memory. Rows are hash-partitioned by ``keys`` unless
    ``partitioning`` specifies the number of partitions and a column giving each key's partition id.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row for batch in batches for row in python_values(batch.to_struct_array())
        )
        groups = groupby(records, itemgetter(*keys))
        for output_rows in batched(
            (output_row for _, group in groups for output_row in func(group)),
            _BATCH_SIZE,
        ):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    partitioned = (
        df.repartitionById(*partitioning) if partitioning else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        map_partition, output_ddl
    )
