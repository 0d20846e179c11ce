"""Many-to-one left joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from airlag.errors import DuplicateKeyError
from airlag.functions.general import all_of, quoted
from airlag.scratch import materialize
from airlag.session import broadcast_bytes

# Salting limits each salted key to roughly 1 / _SALT_PARTS of the rows. Fewer than _SALT_PARTS keys
# can exceed that share, which bounds the number of hot keys.
_SALT_PARTS = 10_000
# A stream's hot keys are not known in advance, so every key is spread over this many salts.
_STREAM_SALTS = 16
_SALT, _SALTS = "_salt", "_salts"


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, and whether it is small enough to broadcast."""

    table: DataFrame
    keys: Sequence[str]
    broadcastable: bool

    @classmethod
    def measured(cls, df: DataFrame, *keys: str) -> Self:
        """Create a lookup from a stored or materialized table, checking its size against the broadcast limit."""
        return cls(df, keys, fits_broadcast(df))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated hash table size of ``df`` is within the broadcast limit."""
    return df.agg(_within_broadcast_limit(df)).first().fits


def parts_fitting_broadcast(df: DataFrame, group_col: str) -> set[str]:
    """Return the ``group_col`` values whose rows pass :func:`fits_broadcast`, for a table holding a few lookups."""
    return {
        row[group_col]
        for row in df.groupBy(group_col).agg(_within_broadcast_limit(df)).collect()
        if row.fits
    }


def require_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``DuplicateKeyError`` if any key value, including null, is duplicated."""
    duplicates = df.groupBy(key).count().filter("count > 1").orderBy(key).take(5)
    if duplicates:
        examples = ", ".join(repr(row[key]) for row in duplicates)
        raise DuplicateKeyError(
            f"{table_name}.{key} must be unique but repeats, for example: {examples}"
        )


def left_join(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Add each lookup's non-key columns to ``df`` with a null-safe left join.

    Small lookups are broadcast to avoid shuffling ``df``. Large lookups use a shuffle join with
    hot keys salted.
    """
    joined = df
    for lookup in lookups:
        if lookup.broadcastable:
            joined = _null_safe_left_join(joined, broadcast(lookup.table), lookup.keys)
        elif df.isStreaming:
            joined = _salted_stream_join(joined, lookup)
        else:
            joined = _salted_join(joined, lookup, _find_hot_keys(df, lookup.keys))
    return joined


def _within_broadcast_limit(df: DataFrame) -> Column:
    row_bytes = " + ".join(
        [
            "32L",
            *[
                _byte_size_sql(quoted(field.name), field.dataType)
                for field in df.schema
            ],
        ]
    )
    return F.expr(
        f"nvl(sum({row_bytes}), 0) <= {broadcast_bytes(df.sparkSession)} AS fits"
    )


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the size in bytes of ``expr`` within a row."""
    if isinstance(dtype, StringType | BinaryType):
        return f"8 + nvl(octet_length({expr}), 0)"
    if isinstance(dtype, ArrayType):
        return f"nvl(aggregate({expr}, 24L, (total, item) -> total + {_byte_size_sql('item', dtype.elementType)}), 8)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16",
                *[
                    _byte_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in dtype
                ],
            ]
        )
    return "8"


def _null_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    right_keys = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(col(key).eqNullSafe(col(right_keys[key])) for key in keys)
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_condition, "left"
    ).drop(*right_keys.values())


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the repeated keys holding over ``1 / _SALT_PARTS`` of the rows, with the number of salts for each."""
    key_counts = materialize(df.groupBy(*keys).count())
    (total_rows,) = key_counts.agg(F.sum("count")).first()
    num_salts = ceil(col("count") / (total_rows or 1) * _SALT_PARTS).cast("int")
    return key_counts.select(*keys, least(num_salts, "count").alias(_SALTS)).filter(
        col(_SALTS) > 1
    )


def _salted_stream_join(df: DataFrame, lookup: Lookup) -> DataFrame:
    salted = df.withColumn(
        _SALT, pmod(F.hash(*map(quoted, df.columns)), lit(_STREAM_SALTS))
    )
    replicated = lookup.table.withColumn(
        _SALT, explode(sequence(lit(0), lit(_STREAM_SALTS - 1)))
    )
    return _null_safe_left_join(
        salted, replicated.hint("merge"), [*lookup.keys, _SALT]
    ).drop(_SALT)


def _salted_join(df: DataFrame, lookup: Lookup, hot_keys: DataFrame) -> DataFrame:
    hot_keys = broadcast(hot_keys)
    num_salts = coalesce(_SALTS, lit(1))
    # Salting by input partition id spreads even identical rows and is deterministic across task retries.
    salted = _null_safe_left_join(df, hot_keys, lookup.keys).withColumn(
        _SALT, spark_partition_id() % num_salts
    )
    salt_values = explode(sequence(lit(0), num_salts - 1))
    replicated = _null_safe_left_join(lookup.table, hot_keys, lookup.keys).withColumn(
        _SALT, salt_values
    )
    return _null_safe_left_join(
        salted.drop(_SALTS),
        replicated.drop(_SALTS).hint("merge"),
        [*lookup.keys, _SALT],
    ).drop(_SALT)
