"""Impute missing feature values with medians and modes fitted on a reference dataset."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airlag.conventions import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from airlag.functions.general import mode_from_counts
from airlag.learning.counts import value_counts
from airlag.operators.running import quantile, running_totals
from airlag.session import run_concurrently


def compute_medians(
    counts_df: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    """Return each feature's exact median from its value counts, or None if it has no values."""
    cumulative_df = running_totals(counts_df, "value", ["flights"], by=["feature"])
    medians_df = cumulative_df.groupBy("feature").agg(quantile("value", "flights", 0.5))
    return dict.fromkeys(features) | dict(medians_df.collect())


def compute_modes(
    counts_df: DataFrame, features: Sequence[str]
) -> dict[str, str | None]:
    """Return each feature's mode, or None if it has no values. Ties resolve to the smallest value."""
    modes_df = counts_df.groupBy("feature").agg(mode_from_counts("value", "flights"))
    return dict.fromkeys(features) | dict(modes_df.collect())


@dataclass(frozen=True)
class Imputer:
    """Fitted fill values for each feature. MLlib's imputer supports neither exact medians nor strings."""

    numbers: dict[str, float | None]
    texts: dict[str, str | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> Self:
        """Compute the median of each numeric feature and the mode of each categorical feature."""
        medians, modes = run_concurrently(
            df.sparkSession,
            lambda: compute_medians(value_counts(df, numeric, "double"), numeric),
            lambda: compute_modes(value_counts(df, categorical, "string"), categorical),
        )
        return cls(medians, modes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute nulls and count them per row in ``filled_count``. Numeric features are cast to double."""
        fill_values = {
            name: value
            for name, value in (self.numbers | self.texts).items()
            if value is not None
        }
        null_count_expr = " + ".join(
            ["0", *[f"INT({name} IS NULL)" for name in fill_values]]
        )
        double_cols = {name: col(name).cast("double") for name in self.numbers}
        return df.withColumns(
            {**double_cols, "filled_count": expr(null_count_expr)}
        ).fillna(fill_values)
