"""Test lookup joins and enrichment."""

import pytest
from pyspark.sql.functions import spark_partition_id
from airlag.operators.lookup import Lookup, fits_broadcast, left_join
from airlag.session import BROADCAST_BYTES, create_small_df
from tests.sample_data import AIRLINES, AIRPORTS
from tests.support import collect_column, physical_plan, collect_tuples


@pytest.mark.parametrize("broadcastable", [True, False])
def test_left_join_returns_match_or_nulls_for_every_row(spark, broadcastable):
    keys = ["hot"] * 300 + [None] * 40 + ["cold", "absent"]
    df = create_small_df(
        spark, list(enumerate(keys)), "id int, key string"
    ).repartition(5, "id")
    values = {"hot": 1, "cold": 2, None: 3, "unused": 4}
    lookup = Lookup(
        create_small_df(spark, list(values.items()), "key string, value int"),
        ["key"],
        broadcastable,
    )
    joined_df = left_join(df, lookup)
    assert sorted(collect_tuples(joined_df)) == [
        (row_id, key, values.get(key)) for row_id, key in enumerate(keys)
    ]
    assert ("SortMergeJoin" in physical_plan(joined_df)) is not broadcastable


def test_shuffle_join_spreads_identical_hot_key_rows_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(0, 12_000, numPartitions=60).selectExpr(
        "if(id % 2 = 0, -1, id) AS key"
    )
    lookup = Lookup(
        spark.range(-1, 12_000).selectExpr("id AS key", "id AS value"), ["key"], False
    )
    partition_sizes = collect_column(
        left_join(skewed_df, lookup).groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 12_000
    assert max(partition_sizes) < 3000


def test_long_strings_count_towards_broadcast_limit(spark, settings):
    settings({BROADCAST_BYTES: "1000"})
    assert fits_broadcast(create_small_df(spark, [("short",), (None,)], "text string"))
    assert not fits_broadcast(create_small_df(spark, [("long" * 300,)], "text string"))


def test_nested_values_count_towards_broadcast_limit(spark, settings):
    settings({BROADCAST_BYTES: "1000"})
    nested_schema = "parts struct<numbers: array<int>, blobs: array<binary>>"
    assert fits_broadcast(
        create_small_df(spark, [(([1, None], None),), (None,)], nested_schema)
    )
    assert not fits_broadcast(
        create_small_df(spark, [((list(range(300)), []),)], nested_schema)
    )
    assert not fits_broadcast(
        create_small_df(spark, [(([], [bytes(1200)]),)], nested_schema)
    )
