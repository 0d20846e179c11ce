"""Select an exact number of rows from a table without a global sort."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from airlag.conventions import ROW_ID
from airlag.functions.general import any_of
from airlag.operators.running import running_totals

# Each pass splits the remaining key range into about 2 ** 12 buckets.
_BUCKET_BITS = 12

Counts = Mapping[Hashable, int]


class _Bucket(NamedTuple):
    low: int
    high: int
    rows: int


class _SearchRange(NamedTuple):
    """An inclusive key range, where ``place`` is the 1-based rank of the target key within it."""

    low: int
    high: int
    place: int


def find_cutoff_keys(
    df: DataFrame,
    group_col: Column,
    key_col: Column,
    quota_fn: Callable[[Counts], Counts],
) -> Counts:
    """Find the bigint key at which each group reaches its row quota. Intended for a small number of groups.

    ``quota_fn`` maps the group sizes to the number of rows to select from each. A group with a quota of
    0 gets no cutoff. If keys are unique, ``key_col <= cutoff`` selects exactly the quota.

    Each pass builds a histogram of a few thousand key buckets and narrows to the one containing the
    cutoff. Only the histograms are collected to the driver, and a trillion rows take about four passes.
    """
    keyed = df.select(group_col.alias("group"), key_col.cast("bigint").alias("key"))
    buckets = _count_buckets(keyed, 64 - _BUCKET_BITS)
    quotas = quota_fn(
        {group: sum(bucket.rows for bucket in buckets[group]) for group in buckets}
    )
    searches = {
        group: _narrow_search_range(buckets[group], quota)
        for group, quota in quotas.items()
        if quota > 0
    }

    while pending := {
        group: search for group, search in searches.items() if search.low < search.high
    }:
        in_range = any_of(
            (col("group") == group) & col("key").between(search.low, search.high)
            for group, search in pending.items()
        )
        max_width = max(search.high - search.low for search in pending.values())
        buckets = _count_buckets(
            keyed.filter(in_range), max(max_width.bit_length() - _BUCKET_BITS, 0)
        )
        searches |= {
            group: _narrow_search_range(buckets[group], search.place)
            for group, search in pending.items()
        }
    return {group: search.low for group, search in searches.items()}


def first_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in source file order, regardless of partitioning; 0 means all rows."""
    if limit < 0:
        raise ValueError(f"The row limit must not be negative, but is {limit}.")
    if limit == 0:
        return df

    def get_quotas(group_sizes: Counts) -> Counts:
        return {group: limit for group, size in group_sizes.items() if size > limit}

    cutoffs = find_cutoff_keys(df, lit("all"), col(ROW_ID), get_quotas)
    return df.filter(col(ROW_ID) <= cutoffs["all"]) if cutoffs else df


def with_row_number(df: DataFrame) -> DataFrame:
    """Add ``place``, a consecutive 1-based row number in source file order, after the row id column."""
    numbered = running_totals(df.withColumn("place", lit(1)), ROW_ID, ["place"])
    other_cols = [name for name in df.columns if name != ROW_ID]
    return numbered.select(ROW_ID, col("place_through").alias("place"), *other_cols)


def top_n_by_score(df: DataFrame, n: int, score_col: str, name_col: str) -> DataFrame:
    """Return the top ``n`` rows by score, breaking ties by name, with a leading 1-based rank column ``place``."""
    order_by = [desc(score_col), asc(name_col)]
    top_rows = df.orderBy(*order_by).limit(n)
    # The limit produces a single partition, so this window ranks all of the top rows and no others.
    rank_window = Window.partitionBy(spark_partition_id()).orderBy(*order_by)
    return top_rows.select(row_number().over(rank_window).alias("place"), "*")


def _count_buckets(keyed: DataFrame, shift: int) -> dict[Hashable, list[_Bucket]]:
    histogram = keyed.groupBy("group", shiftright("key", shift)).agg(
        F.min("key"), F.max("key"), count("*")
    )
    buckets = defaultdict(list)
    for group, _, *stats in histogram.collect():
        buckets[group].append(_Bucket(*stats))
    return buckets


def _narrow_search_range(buckets: list[_Bucket], rank: int) -> _SearchRange:
    for low, high, row_count in sorted(buckets):
        if rank == 1:
            return _SearchRange(low, low, 1)
        if rank == row_count:
            return _SearchRange(high, high, 1)
        if rank < row_count:
            return _SearchRange(low, high, rank)
        rank -= row_count
    raise ValueError("A quota is larger than its group.")
