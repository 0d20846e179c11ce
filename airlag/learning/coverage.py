"""Measure how well the training data covers the categories in new flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from airlag.conventions import CATEGORICAL_FEATURES
from airlag.functions.general import sum_or_zero
from airlag.learning.counts import value_counts
from airlag.learning.encoding import MIN_CATEGORY_FLIGHTS


def category_coverage(
    train_df: DataFrame,
    new_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    min_flights: int = MIN_CATEGORY_FLIGHTS,
) -> DataFrame:
    """Count new flights per feature whose category is missing, or is unseen, rare or frequent in training.

    A model scores all four cases without error, but learns category-specific effects only for frequent ones.
    """
    train_counts_df = value_counts(train_df, features, "string").withColumnRenamed(
        "flights", "past_flights"
    )
    new_counts_df = value_counts(new_df, features, "string", with_nulls=True)
    conditions = {
        "missing": col("value").isNull(),
        "unseen": col("value").isNotNull() & col("past_flights").isNull(),
        "rare": col("past_flights") < min_flights,
        "frequent": col("past_flights") >= min_flights,
    }
    agg_exprs = [
        sum_or_zero(when(condition, col("flights"))).alias(name)
        for name, condition in conditions.items()
    ]
    joined_df = new_counts_df.join(train_counts_df, ["feature", "value"], "left")
    return joined_df.groupBy("feature").agg(
        F.sum("flights").alias("flights"), *agg_exprs
    )
