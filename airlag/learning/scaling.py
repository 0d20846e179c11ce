"""Standardize numeric columns to zero mean and unit variance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Scaler:
    """Fitted means and population standard deviations. MLlib's scaler uses the sample standard deviation."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute column statistics in one pass. A constant column is centred on its value and divided by 1."""
        means, stddevs = {}, {}
        stats_expr = ", ".join(
            f"array(min({c}), max({c}), avg({c}), stddev_pop({c}))" for c in columns
        )
        (column_stats,) = df.agg(expr(f"array({stats_expr})")).first()
        for name, (min_value, max_value, mean, stddev) in zip(columns, column_stats):
            # Compare with a tolerance so that scaling does not amplify floating-point error.
            is_constant = min_value is None or math.isclose(
                min_value, max_value, rel_tol=1e-12
            )
            means[name] = (min_value or 0.0) if is_constant else mean
            stddevs[name] = 1.0 if is_constant else stddev
        return cls(means, stddevs)

    @property
    def scaled_columns(self) -> list[str]:
        """The names of the columns that :meth:`transform` adds."""
        return [f"z_{name}" for name in self.means]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each column's z-score as ``z_<column>``."""
        z_scores = [
            f"({name} - {mean!r}D) / {self.deviations[name]!r}D"
            for name, mean in self.means.items()
        ]
        return df.withColumns(dict(zip(self.scaled_columns, map(expr, z_scores))))
