"""Single-pass value counts for multiple features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, posexplode


def value_counts(
    df: DataFrame,
    features: Sequence[str],
    data_type: str,
    by: Sequence[str] = (),
    with_nulls: bool = False,
) -> DataFrame:
    """Count ``flights`` per group, ``feature`` and ``value``, casting values to ``data_type``."""
    values = array(*[col(name).cast(data_type) for name in features]).cast(
        f"array<{data_type}>"
    )
    # Grouping by position is cheaper than by name, so look up feature names after aggregating.
    exploded_df = df.select(*by, posexplode(values).alias("position", "value"))
    counts_df = exploded_df.groupBy(*exploded_df.columns).agg(
        count("*").alias("flights")
    )
    name = lit(list(features)).cast("array<string>")[col("position")]
    result_df = counts_df.select(*by, name.alias("feature"), "value", "flights")
    return result_df if with_nulls else result_df.filter("value IS NOT NULL")
