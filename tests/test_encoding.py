"""Test imputation, scaling and one-hot encoding."""

import numpy as np
import pytest

from airlag.errors import LeakageError
from airlag.learning.encoding import FeatureEncoder
from airlag.learning.imputation import Imputer
from airlag.learning.scaling import Scaler
from airlag.session import create_small_df
from tests.support import collect_column, collect_tuples

SCHEMA = "row_id bigint, distance bigint, airline string, origin_airport string"


@pytest.fixture(scope="module")
def training_rows(spark):
    airlines = ["a"] * 20 + ["b"] * 19 + ["c"]
    rows = [
        (row_id, (1, 3)[row_id % 2], airline, "Yy"[row_id % 2])
        for row_id, airline in enumerate(airlines)
    ]
    return create_small_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def encoder(training_rows):
    return FeatureEncoder.fit(training_rows)


@pytest.fixture
def new_rows(spark):
    rows = [(1, 3, "a", "y"), (2, 0, "b", "Y"), (3, 2, "c", "?"), (4, None, "z", None)]
    return create_small_df(spark, rows, SCHEMA)


def test_imputer_fills_nulls_with_interpolated_median_and_smallest_tied_mode(spark):
    df = create_small_df(
        spark,
        [(1, "b"), (2, "b"), (3, "a"), (10, "a"), (None, None)],
        "x bigint, c string",
    )
    imputed_df = Imputer.fit(df, ["x"], ["c"]).transform(df)
    assert collect_tuples(imputed_df)[-2:] == [(10, "a", 0), (2.5, "a", 2)]


def test_all_null_feature_is_not_imputed(spark):
    df = create_small_df(spark, [(None, None)], "x bigint, c string")
    assert collect_tuples(Imputer.fit(df, ["x"], ["c"]).transform(df)) == [
        (None, None, 0)
    ]


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_small_df(
        spark, [(1, 0.1), (3, 0.1)] * 3, "varying int, constant double"
    )
    scaler = Scaler.fit(df, df.columns)
    assert (
        collect_tuples(scaler.transform(df).select(*scaler.scaled_columns))
        == [(-1, 0), (1, 0)] * 3
    )


def test_rare_categories_share_an_index_and_unseen_categories_encode_as_zeros(
    encoder, new_rows
):
    vectors = collect_column(
        encoder.with_vectors(encoder.transform(new_rows)).orderBy("row_id"), "features"
    )
    expected = [[1, 1, 0, 0, 1], [-2, 0, 1, 1, 0], [0, 0, 1, 0, 0], [0, 0, 0, 1, 0]]
    np.testing.assert_allclose(
        [vector.toArray() for vector in vectors], expected, rtol=1e-12
    )


def test_slots_lists_feature_indices_names_and_counts(encoder):
    assert sorted(collect_tuples(encoder.slots())) == [
        (0, "num__distance", None),
        (1, "cat__airline_a", 20),
        (2, "cat__airline_infrequent", 20),
        (3, "cat__origin_airport_Y", 20),
        (4, "cat__origin_airport_y", 20),
    ]


def test_reloaded_encoder_long_format_matches_vectors(encoder, new_rows, output):
    encoder.save(output)
    reloaded = FeatureEncoder.load(output)
    long_df = (
        reloaded.slot_values(reloaded.transform(new_rows))
        .filter("value <> 0")
        .drop("slot_name")
    )
    rows = encoder.with_vectors(encoder.transform(new_rows)).collect()
    expected = {
        (row.row_id, index, value)
        for row in rows
        for index, value in enumerate(row.features)
        if value
    }
    assert set(collect_tuples(long_df)) == expected


def test_encoder_rejects_target_leakage(training_rows):
    with pytest.raises(LeakageError, match="departure_delay"):
        FeatureEncoder.fit(training_rows, numeric=["distance", "departure_delay"])


@pytest.mark.parametrize(
    ("absent", "slots"), [(["distance"], 4), (["airline", "origin_airport"], 1)]
)
def test_encoder_supports_categorical_only_or_numeric_only_features(
    training_rows, absent, slots
):
    df = training_rows.drop(*absent)
    subset_encoder = FeatureEncoder.fit(df)
    assert (
        len(subset_encoder.with_vectors(subset_encoder.transform(df)).first().features)
        == slots
    )
    assert subset_encoder.slots().count() == slots


def test_encoder_supports_over_a_million_categories(spark):
    df = spark.range(1_000_001).selectExpr(
        "id AS row_id", "format_string('%07d', id) AS airline"
    )
    wide_encoder = FeatureEncoder.fit(df, min_flights=1)
    assert wide_encoder.slot_count == 1_000_001
    assert collect_column(
        wide_encoder.transform(df.filter("row_id = 1000000")), "slot_airline"
    ) == [1_000_000]
