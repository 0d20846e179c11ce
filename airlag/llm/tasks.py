"""Apply NumPy and Arrow functions to Spark partitions, batches and groups."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since tasks need many times the text size in memory."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a size-bounded value with its class definition, so executors do not need the class installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def explode_range(count: int | Column) -> Column:
    """Explode each row into one row per integer from 0 to ``count - 1``."""
    return explode(sequence(lit(0), lit(count).cast("int") - 1))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields any number of batches as name-to-column mappings."""
    limit_batch_size(df.sparkSession)
    arrow_schema = _layout(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each input batch to one output batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_column(
    spark: SparkSession,
    column: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    result_type: str,
) -> Column:
    """Apply ``func`` to a column as a scalar Arrow UDF. The other columns stay in the JVM."""
    limit_batch_size(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        _release_memory()

    return arrow_udf(process_batches, result_type)(column)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each group to any number of rows. The caller must ensure that group sizes are bounded."""
    arrow_schema = _layout(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Columns],
    result_schema: str,
) -> DataFrame:
    """Aggregate each group into one row containing its keys and the ``result_schema`` columns.

    Groups are streamed in batches, so they do not need to fit in memory.
    """
    limit_batch_size(df.sparkSession)
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(result_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def aggregate(
        key_values: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        key_columns = {key: [value.as_py()] for key, value in zip(keys, key_values)}
        yield from _to_arrow_table(
            {**key_columns, **func(batches)}, arrow_schema
        ).to_batches()

    return df.groupBy(*keys).applyInArrow(aggregate, schema)


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but cogroup two DataFrames on the keys present in both. Key types must match."""
    arrow_schema = _layout(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not (left_group.num_rows and right_group.num_rows):
            return arrow_schema.empty_table()
        result = _to_arrow_table(func(left_group, right_group), arrow_schema)
        _release_memory()
        return result

    # Alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    right = right.select([col(name).alias(name) for name in right.columns])
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def _release_memory() -> None:
    """Release unused memory. Workers are reused, and the Arrow and libc allocators would each retain their peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _layout(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    return pa.table(
        {name: _to_signed(columns[name]) for name in arrow_schema.names},
        schema=arrow_schema,
    )


def _to_signed(column: Any) -> Any:
    """Reinterpret uint64 hashes as int64, since Spark has no unsigned integer types."""
    is_unsigned = isinstance(column, np.ndarray) and column.dtype == np.uint64
    return column.view(np.int64) if is_unsigned else column
