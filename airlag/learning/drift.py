"""Exact monthly feature drift against a baseline distribution.

Numeric features use the Kolmogorov-Smirnov statistic (maximum difference between CDFs). Categorical features
use total variation distance (half the sum of absolute differences in proportions). Both only need to be evaluated
at the values observed in a month, so the baseline is joined once instead of being replicated per month.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from airlag.conventions import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from airlag.functions.general import get_existing_columns, sum_or_zero
from airlag.learning.counts import value_counts
from airlag.operators.running import running_totals
from airlag.scratch import materialize
from airlag.sources.outputs import OutputFolder

MONITORED_NUMERIC_COLUMNS = (
    *(name for name in NUMERIC_FEATURES if name != "month"),
    "arrival_delay",
    LABEL,
)


@dataclass(frozen=True)
class Baseline:
    """Reference counts of ``flights`` per ``feature`` and non-null ``value`` (a ``number``/``text`` struct)."""

    counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a baseline from the value counts of the monitored features present in ``df``."""
        return cls(_count_feature_values(df).filter("known > 0").drop("known"))

    def save(self, folder: OutputFolder) -> None:
        """Save the distributions so that new months can be checked without the baseline's source data."""
        folder.write_table("counts", self.counts)

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """Load a baseline written by :meth:`save`."""
        return cls(folder.read_table("counts"))

    def drift_by_month(self, df: DataFrame) -> DataFrame:
        """Return ``month, feature, flights, missing, drift`` for the monitored features present in ``df``.

        Null months form a separate group. Drift is null if the month or the baseline has no non-null values.
        """
        counts_df = materialize(_count_feature_values(df, ["month"]))
        monthly_df = running_totals(
            counts_df, "value", ["known"], by=["month", "feature"]
        )
        all_values_df = self.counts.unionByName(
            counts_df.selectExpr("feature", "value", "0L AS flights")
        )
        baseline_df = all_values_df.groupBy("feature", "value").agg(
            F.sum("flights").alias("base")
        )
        baseline_df = running_totals(baseline_df, "value", ["base"], by=["feature"])

        def build_diff_sql(suffix: str) -> str:
            return f"try_divide(known{suffix}, known_total) - try_divide(base{suffix}, base_total)"

        ks_sql = f"max(greatest(abs({build_diff_sql('_before')}), abs({build_diff_sql('_through')})))"
        tvd_sql = f"sum(if({build_diff_sql('')} < 0, 0, {build_diff_sql('')}))"
        is_categorical = col("feature").isin(*CATEGORICAL_FEATURES)
        drift = when(
            is_categorical, expr(f"if({tvd_sql} > 1, 1, {tvd_sql})")
        ).otherwise(expr(ks_sql))
        return (
            monthly_df.join(baseline_df, ["feature", "value"])
            .groupBy("month", "feature")
            .agg(
                F.sum("flights").alias("flights"),
                sum_or_zero(col("flights") - col("known")).alias("missing"),
                drift.alias("drift"),
            )
        )


def _count_feature_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``flights`` per feature value, including nulls. ``known`` is the same count, but 0 for nulls."""

    def count_values(
        features: Sequence[str], data_type: str, value_sql: str
    ) -> DataFrame:
        counts_df = value_counts(
            df, get_existing_columns(df, *features), data_type, by, with_nulls=True
        )
        return counts_df.selectExpr(
            *by,
            "feature",
            f"{value_sql} AS value",
            "flights",
            "nvl2(value, flights, 0) AS known",
        )

    numeric_df = count_values(
        MONITORED_NUMERIC_COLUMNS,
        "double",
        "struct(value AS number, STRING(NULL) AS text)",
    )
    return numeric_df.union(
        count_values(
            CATEGORICAL_FEATURES,
            "string",
            "struct(DOUBLE(NULL) AS number, value AS text)",
        )
    )
