"""Test running totals, ranks, quantiles and exact selection against sort-based Python implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, desc, lit

from airlag.operators.running import percentile_rank, quantile, running_totals
from airlag.operators.selection import (
    find_cutoff_keys,
    first_rows,
    top_n_by_score,
    with_row_number,
)
from airlag.session import create_small_df
from tests.support import collect_column, collect_tuples


@pytest.fixture(params=["one slice", "many slices"])
def any_slicing(request):
    if request.param == "many slices":
        request.getfixturevalue("tight_limits")


def test_running_totals_with_ties_and_skewed_null_group(spark, any_slicing):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, None, "a", "b"]), rng.randrange(200), rng.randrange(5))
        for _ in range(900)
    ]
    df = create_small_df(spark, rows, "g string, x int, n int")
    result = running_totals(df, desc("x"), ["n"], by=["g"]).collect()
    assert len(result) == len(rows)
    for row in result:
        group = [(x, n) for g, x, n in rows if g == row.g]
        assert row.n_before == sum(n for x, n in group if x > row.x)
        assert row.n_through == sum(n for x, n in group if x >= row.x)
        assert row.n_total == sum(n for _, n in group)


def test_quantile_interpolation_matches_numpy(spark, any_slicing):
    rng = random.Random(1)
    counts = {rng.uniform(-50, 500): rng.randint(1, 9) for _ in range(400)}
    probabilities = [0.0, 0.01, 0.5, 0.777, 1.0]
    totals_df = running_totals(
        create_small_df(spark, list(counts.items()), "x double, n int"), "x", ["n"]
    )
    expected = np.quantile(
        np.repeat(list(counts), list(counts.values())), probabilities
    )
    actual = totals_df.agg(
        *[quantile("x", "n", probability) for probability in probabilities]
    ).first()
    assert list(actual) == pytest.approx(expected)


def test_percentile_rank_averages_ties(spark):
    df = create_small_df(spark, [(10, 1), (20, 1), (20, 1), (30, 1)], "x int, n int")
    totals_df = running_totals(df, "x", ["n"])
    assert sorted(
        collect_column(totals_df.select(percentile_rank("n").alias("r")), "r")
    ) == [0.25, 0.625, 0.625, 1]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    keys=strategies.sets(
        strategies.integers(-(2**63), 2**63 - 1) | strategies.integers(-9, 9000),
        min_size=1,
    ),
    data=strategies.data(),
)
def test_cutoff_is_nth_smallest_key(spark, keys, data):
    n = data.draw(strategies.integers(1, len(keys)))
    df = create_small_df(spark, [(key,) for key in keys], "key bigint")
    cutoffs = find_cutoff_keys(df, lit("g"), col("key"), lambda sizes: {"g": n})
    assert cutoffs == {"g": sorted(keys)[n - 1]}


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, 9000), (1, 1), (4321, 4321), (9000, 9000), (9001, 9000)]
)
def test_first_rows_selects_by_row_id_regardless_of_partitioning(
    spark, limit, expected
):
    ids = range(10**15, 10**15 + 27_000, 3)
    df = (
        spark.range(ids.start, ids.stop, ids.step)
        .toDF("row_id")
        .repartition(4, "row_id")
    )
    numbered_df = with_row_number(first_rows(df, limit))
    assert sorted(collect_tuples(numbered_df)) == list(zip(ids, range(1, expected + 1)))


def test_first_rows_rejects_negative_limit(spark):
    with pytest.raises(ValueError, match="negative"):
        first_rows(spark.range(3).toDF("row_id"), -1)


def test_top_n_breaks_ties_by_name(spark):
    scores = [("b", 2), ("a", 2), ("z", 3), ("Z", 2), ("n", None)]
    df = create_small_df(spark, scores, "name string, score int")
    assert collect_tuples(top_n_by_score(df, 3, "score", "name")) == [
        (1, "z", 3),
        (2, "Z", 2),
        (3, "a", 2),
    ]
