"""Expressions and column helpers that are not specific to flights."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_existing_columns(df: DataFrame, *names: str) -> list[str]:
    """Return the names that exist as columns in ``df``. Matching is case-insensitive, as in Spark."""
    columns = {column.lower() for column in df.columns}
    return [name for name in names if name.lower() in columns]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for null operands or division by zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for groups with no non-null values."""
    return coalesce(F.sum(column), lit(0))


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    )


def double_array(values: Sequence[float]) -> Column:
    """Build a constant double array from one JSON string, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(list(values))), "array<double>")
