"""Exact binary classification metrics for delayed versus on-time flights.

All metrics are computed from label counts per distinct score, so tied scores are aggregated before any
shuffle and the scored flights are scanned only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    try_multiply,
    when,
)

from airlag.conventions import LABEL, NUMERIC_FEATURES
from airlag.functions.general import sum_or_zero
from airlag.learning.counts import value_counts
from airlag.operators.distribution import equal_width_bins
from airlag.operators.running import running_totals, range_partition_rows
from airlag.scratch import store
from airlag.session import create_small_df

# A model predicts a delay above this probability.
DECISION_THRESHOLD = 0.5

CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

_CURVE_SUM_COLUMNS = ("step", "positives", "negatives")


def count_labels_by_score(
    scored_df: DataFrame, score_col: str = "probability", by: Sequence[str] = ()
) -> DataFrame:
    """Count delayed (``positives``) and on-time (``negatives``) flights per group and non-null ``score``."""
    # Avoid filtering on the score: predicate pushdown would evaluate the model expression twice.
    return (
        scored_df.select(*by, col(score_col).cast("double").alias("score"), LABEL)
        .groupBy(*by, "score")
        .agg(
            expr(f"count_if({LABEL} = 1 AND score IS NOT NULL) AS positives"),
            expr(f"count_if({LABEL} = 0 AND score IS NOT NULL) AS negatives"),
        )
        .filter("positives + negatives > 0")
    )


def with_overall_counts(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Add label counts across all groups under a null group key, which is present even for empty input."""
    exploded_df = counts_df.withColumn(group_col, explode(array(group_col, lit(None))))
    sum_exprs = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return (
        _ensure_groups(exploded_df, group_col, [None])
        .groupBy(group_col, "score")
        .agg(*sum_exprs)
    )


def classification_metrics(
    counts_df: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ``test_rows``, ``test_delayed``, confusion matrix counts and metrics per group.

    A score above the threshold predicts a delay. Precision, recall and F1 refer to the delayed
    class and are 0 where undefined. ``roc_auc`` is null if either class is absent.
    """
    predicted_positive = col("score") > threshold
    confusion_exprs = {
        "tp": when(predicted_positive, col("positives")),
        "fp": when(predicted_positive, col("negatives")),
        "fn": when(~predicted_positive, col("positives")),
        "tn": when(~predicted_positive, col("negatives")),
    }
    totals_df = _compute_totals_and_auc(counts_df, by, confusion_exprs)
    return totals_df.selectExpr(
        *by,
        "tp + fp + fn + tn AS test_rows",
        "tp + fn AS test_delayed",
        "tp AS true_positives",
        "fp AS false_positives",
        "fn AS false_negatives",
        "tn AS true_negatives",
        "nvl(try_divide(tp + tn, tp + fp + fn + tn), 0) AS accuracy",
        "nvl(try_divide(tp, tp + fp), 0) AS precision",
        "nvl(try_divide(tp, tp + fn), 0) AS recall",
        "nvl(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
        "roc_auc",
    )


def confusion_matrix(metrics_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each :func:`classification_metrics` row into four rows, one per actual/predicted class pair."""
    stack_sql = """stack(4, 0, 0, true_negatives, test_rows - test_delayed,
                        0, 1, false_positives, test_rows - test_delayed,
                        1, 0, false_negatives, test_delayed,
                        1, 1, true_positives, test_delayed) AS (actual, predicted, flights, actual_total)"""
    return metrics_df.selectExpr(*id_cols, stack_sql).select(
        "actual", "predicted", *id_cols, "flights", "actual_total"
    )


def roc_curve(counts_df: DataFrame, *, corners_only: bool = False) -> DataFrame:
    """Return the ROC curve: the origin as point 0, then one point per distinct score in descending order.

    ``corners_only`` drops collinear intermediate points without changing the shape of the curve.
    """
    schema = "score double, positives bigint, negatives bigint, step int"
    origin_df = create_small_df(counts_df.sparkSession, [(None, 0, 0, 0)], schema)
    steps_df = counts_df.selectExpr(
        "score", "positives", "negatives", "1 AS step"
    ).union(origin_df)
    order = col("score").desc_nulls_first()
    cumulative_df = (
        _get_curve_vertices(steps_df, order)
        if corners_only
        else running_totals(steps_df, order, _CURVE_SUM_COLUMNS)
    )
    return cumulative_df.selectExpr(
        "step_through AS point",
        "score AS threshold",
        "positives_through AS true_positives",
        "negatives_through AS false_positives",
        "try_divide(positives_through, positives_total) AS true_positive_rate",
        "try_divide(negatives_through, negatives_total) AS false_positive_rate",
    ).orderBy("point")


def calibration(counts_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed delay rate per equal-width score bin."""
    flight_count = col("positives") + col("negatives")
    weighted_df = counts_df.withColumns(
        {"flights": flight_count, "mass": col("score") * flight_count}
    )
    return equal_width_bins(
        weighted_df, "score", 0.0, 1.0, num_bins, ["flights", "positives", "mass"]
    ).selectExpr(
        "bin AS band",
        "bin_start AS band_start",
        "bin_end AS band_end",
        "flights",
        "positives AS delayed_flights",
        "try_divide(mass, flights) AS mean_probability",
        "try_divide(positives, flights) AS delayed_rate",
    )


def feature_separation(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the per-class means and univariate ROC AUC of each numeric feature."""
    value_counts_df = value_counts(df, features, "double", by=[LABEL])
    counts_df = value_counts_df.groupBy("feature", col("value").alias("score")).agg(
        expr(f"sum(flights * {LABEL}) AS positives"),
        expr(f"sum(flights * (1 - {LABEL})) AS negatives"),
    )
    weighted_scores = {
        "late_mass": expr("score * positives"),
        "on_time_mass": expr("score * negatives"),
    }
    return _compute_totals_and_auc(
        _ensure_groups(counts_df, "feature", features), ["feature"], weighted_scores
    ).selectExpr(
        "feature",
        "try_divide(late_mass, positives) AS mean_delayed",
        "try_divide(on_time_mass, negatives) AS mean_on_time",
        "roc_auc",
    )


def _get_curve_vertices(steps_df: DataFrame, order: Column) -> DataFrame:
    """Return the curve's endpoints and vertices with running totals, counting each as one ``step``.

    Scores can be nearly unique per flight, so collinear points are dropped early, within each range partition.
    Only a partition's last point is checked later, since it depends on the next partition's initial slope.
    """
    partition_window = Window.partitionBy("slice").orderBy(order)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    points_df = range_partition_rows(steps_df.drop("step"), order).select(
        "*",
        F.sum("positives").over(cumulative_window).alias("rise"),
        F.sum("negatives").over(cumulative_window).alias("run"),
        _is_curve_vertex(partition_window, "positives", "negatives").alias("turns"),
    )
    candidates_df = store(
        points_df.filter("turns")
        .drop("turns")
        .withColumn("place", row_number().over(partition_window)),
        "corners",
    )

    boundaries_df = candidates_df.groupBy("slice").agg(
        *[
            max_by(name, "place").alias(name)
            for name in ("score", "positives", "negatives")
        ],
        *[F.max(name).alias(name) for name in ("place", "rise", "run")],
        *[F.min(name).alias(f"first_{name}") for name in ("rise", "run")],
    )
    # This window processes only one row per range partition.
    boundary_window = Window.partitionBy(spark_partition_id()).orderBy("slice")
    partition_totals_df = (
        boundaries_df.coalesce(1)
        .withColumn(
            "turns", _is_curve_vertex(boundary_window, "first_rise", "first_run")
        )
        .selectExpr(
            "slice",
            "if(turns, place, place - 1) AS step",
            "rise AS positives",
            "run AS negatives",
        )
    )
    offsets_df = broadcast(
        running_totals(partition_totals_df, "slice", _CURVE_SUM_COLUMNS)
    )
    vertices_df = (
        candidates_df.drop("positives", "negatives")
        .join(offsets_df, "slice")
        .filter("place <= step")
    )
    return vertices_df.selectExpr(
        "score",
        "step_before + place - 1 AS step_through",
        "positives_before + rise AS positives_through",
        "negatives_before + run AS negatives_through",
        "positives_total",
        "negatives_total",
    )


def _is_curve_vertex(window: WindowSpec, dy_col: str, dx_col: str) -> Column:
    """Check whether a point is the origin, the last row in its window, or a change in slope."""
    next_dy = lead(dy_col).over(window)
    next_dx = lead(dx_col).over(window)
    is_collinear = try_multiply("positives", next_dx) == try_multiply(
        "negatives", next_dy
    )
    return isnull("score") | ~is_collinear.eqNullSafe(True)


def _ensure_groups(
    counts_df: DataFrame, group_col: str, group_keys: Sequence[str | None]
) -> DataFrame:
    """Append a zero-count row per group key so that every group appears in the result."""
    schema = f"{group_col} string, score double, positives bigint, negatives bigint"
    zero_counts_df = create_small_df(
        counts_df.sparkSession, [(key, 0.0, 0, 0) for key in group_keys], schema
    )
    return counts_df.unionByName(zero_counts_df)


def _compute_totals_and_auc(
    counts_df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum ``positives``, ``negatives`` and the given measures, and compute ``roc_auc`` per group.

    AUC is the fraction of concordant positive/negative pairs, with ties counting as half. Pairs within a range
    partition are counted locally; cross-partition pairs are derived from the partition totals alone.
    """
    score_window = Window.partitionBy("slice", *by).orderBy("score")
    ties_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    lower_negatives = F.sum("negatives").over(score_window) - F.sum("negatives").over(
        ties_window
    )
    measures = {
        "positives": col("positives"),
        "negatives": col("negatives"),
        "pairs": expr("positives * (lower_negatives + negatives / 2)"),
        **measures,
    }
    partition_totals_df = (
        range_partition_rows(counts_df, "score", by)
        .withColumn("lower_negatives", lower_negatives)
        .groupBy("slice", *by)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    )
    concordant_pairs_sql = "sum(pairs + DOUBLE(positives) * negatives_before)"
    auc = expr(
        f"try_divide({concordant_pairs_sql}, DOUBLE(sum(positives)) * sum(negatives)) AS roc_auc"
    )
    sum_exprs = [sum_or_zero(name).alias(name) for name in measures]
    return (
        running_totals(partition_totals_df, "slice", ["negatives"], by)
        .groupBy(*by)
        .agg(*sum_exprs, auc)
    )
