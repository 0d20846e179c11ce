"""Scalable running totals, and exact ranks and quantiles derived from them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, struct

from airlag.scratch import materialize, store
from airlag.session import rows_per_slice

_GROUP, _SLICE = "_group", "_slice"


def running_totals(
    df: DataFrame,
    order_by: Column | str,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals of non-null ``value_cols``, ordered by ``order_by`` within each ``by`` group.

    Adds three columns per value column ``x``: ``x_before`` sums the rows that sort strictly earlier,
    ``x_through`` also includes the current row and its ties, and ``x_total`` sums the whole group.

    A plain window would sort each group in one task. Instead, the data is range-partitioned into slices
    of bounded size. Each slice computes local running totals and adds an offset from the preceding slices.
    Ties go to the same slice, so pre-aggregate heavily repeated sort keys to avoid skew.
    """
    keyed = materialize(df.withColumn(_GROUP, struct(lit(0), *by)))
    num_slices = math.ceil(keyed.count() / rows_per_slice(df.sparkSession))
    partitioned = (
        _add_totals_multi_slice(keyed, order_by, value_cols, num_slices)
        if num_slices > 1
        else _add_totals_single_slice(keyed, value_cols)
    )

    running_window = Window.partitionBy(_SLICE, _GROUP).orderBy(order_by)
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    total_cols = []
    for name in value_cols:
        inclusive_sum = col(f"{name}_carried") + F.sum(name).over(running_window)
        exclusive_sum = inclusive_sum - F.sum(name).over(ties_window)
        total_cols += [
            exclusive_sum.alias(f"{name}_before"),
            inclusive_sum.alias(f"{name}_through"),
            f"{name}_total",
        ]
    return partitioned.select(*df.columns, *total_cols)


def range_partition_rows(
    df: DataFrame, order_by: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition on ``by`` and ``order_by`` into slices of bounded size, and add an ascending ``slice`` id.

    Ties go to the same slice, and a window partitioned by ``slice`` runs one task per slice. This is cheaper than
    :func:`running_totals` when each slice is reduced to a few rows before results are combined across slices.
    Range bounds are sampled and can change on recomputation, so evaluate the result only once.
    """
    stored = store(df, "slices")
    num_slices = math.ceil(stored.count() / rows_per_slice(df.sparkSession))
    if num_slices <= 1:
        return stored.coalesce(1).withColumn("slice", spark_partition_id())
    # Pre-sorting on a single key is fast and leaves little work for the window's multi-key sort.
    partitioned = stored.repartitionByRange(
        num_slices, *by, order_by
    ).sortWithinPartitions(order_by)
    return partitioned.withColumn("slice", spark_partition_id()).repartitionById(
        num_slices, "slice"
    )


def doubled_rank(count_col: str) -> Column:
    """Return twice the ascending rank (ties averaged) from running totals. Doubling keeps it an integer."""
    return col(f"{count_col}_before") + col(f"{count_col}_through") + 1


def percentile_rank(count_col: str) -> Column:
    """Return the rank (ties averaged) divided by the group size: 10, 20, 20, 30 give 0.25, 0.625, 0.625, 1."""
    return doubled_rank(count_col) / (2 * col(f"{count_col}_total"))


def quantile(value_col: str, count_col: str, probability: float) -> Column:
    """Aggregate running totals into the exact quantile, interpolated at position ``probability * (n - 1)``."""
    position = f"{probability!r}D * ({count_col}_total - 1)"
    lower = f"max({value_col}) FILTER (WHERE {count_col}_before <= floor({position}))"
    upper = f"max({value_col}) FILTER (WHERE {count_col}_before <= ceil({position}))"
    return expr(f"{lower} + max({position}) % 1 * ({upper} - {lower})")


def _add_totals_single_slice(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(_SLICE, _GROUP)
    coalesced = df.coalesce(1).withColumn(_SLICE, lit(0))
    return coalesced.select(
        "*",
        *[lit(0).alias(f"{name}_carried") for name in value_cols],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols],
    )


def _add_totals_multi_slice(
    df: DataFrame, order_by: Column | str, value_cols: Sequence[str], num_slices: int
) -> DataFrame:
    # Range bounds are sampled, so materialize the slice ids to keep them consistent across both uses below.
    partitioned = df.repartitionByRange(num_slices, _GROUP, order_by)
    sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))

    # These windows process only one row per slice and group.
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = sliced.groupBy(_SLICE, _GROUP).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = subtotals.select(
        _SLICE,
        _GROUP,
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"{name}_carried"
            )
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols],
    )
    return sliced.join(offsets, [_SLICE, _GROUP])
