"""Test the stratified train/test split."""

import pytest

from airlag.conventions import FEATURES
from airlag.learning.split import class_sizes, held_out_sizes, stratified_split
from airlag.queries import features
from tests.support import collect_column


def create_labelled_df(spark, n_on_time: int, n_late: int):
    return spark.range(n_on_time + n_late).selectExpr(
        "id * 7 - 100 AS row_id", f"INT(id < {n_late}) AS is_delayed"
    )


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [
        ((80, 20), (20, 5)),
        ((4, 1), (2, 0)),
        ((6, 2), (1, 1)),
        ((0, 9), (0, 3)),
        ((0, 0), (0, 0)),
        ((30_001, 9_000), (7501, 2250)),
    ],
)
def test_split_holds_out_exact_count_per_class(spark, sizes, held_out):
    split = stratified_split(create_labelled_df(spark, *sizes))
    assert class_sizes(split.test) == dict(enumerate(held_out))
    assert split.train.count() == sum(sizes) - sum(held_out)


def test_held_out_sizes_are_exact_for_large_classes_and_decimal_fractions():
    assert held_out_sizes({0: 3 * 10**17 + 1, 1: 10**17}) == {
        0: 75 * 10**15 + 1,
        1: 25 * 10**15,
    }
    assert sum(held_out_sizes({0: 90, 1: 10}, test_share=0.07).values()) == 7


def test_split_depends_on_seed_not_row_order_or_partitioning(spark):
    def get_test_ids(df, seed):
        return set(collect_column(stratified_split(df, seed=seed).test, "row_id"))

    df = create_labelled_df(spark, 900, 300)
    assert get_test_ids(df, 42) == get_test_ids(
        df.orderBy("row_id", ascending=False).repartition(5), 42
    )
    assert len(get_test_ids(df, 42) & get_test_ids(df, 43)) == pytest.approx(75, abs=25)


@pytest.mark.parametrize("share", [0, 1, -0.1])
def test_split_rejects_out_of_range_test_fraction(spark, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_split(create_labelled_df(spark, 5, 5), share)


def test_split_writes_both_sets_without_month_or_airline_bias(
    spark, medium_dir, output
):
    result_df = features.stratified_split(spark, medium_dir, output.root)
    written_pdf = output.read_table("tables/model_inputs").toArrow().to_pandas()
    assert list(written_pdf.columns) == ["row_id", *FEATURES, "is_delayed", "split"]
    assert written_pdf.row_id.nunique() == len(written_pdf) == result_df.count()
    for column in ("month", "airline"):
        group_stats = (
            (written_pdf.split == "test")
            .groupby(written_pdf[column])
            .agg(["size", "mean"])
        )
        assert group_stats[group_stats["size"] >= 1000]["mean"].between(0.2, 0.3).all()
