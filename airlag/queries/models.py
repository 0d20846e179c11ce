"""Training, evaluation and scoring of models that predict delayed arrivals before departure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airlag.conventions import DELAY_THRESHOLD, LABEL, ROW_ID
from airlag.learning import evaluation
from airlag.learning.classifiers import Forest, Logistic
from airlag.learning.evaluation import CONFUSION_COUNTS, METRICS
from airlag.learning.experiment import Experiment, baseline_metrics
from airlag.learning.model import DelayModel
from airlag.plans import training
from airlag.queries import sql_parts as sql
from airlag.queries.inputs import read_modeling_rows, read_modeling_table
from airlag.scratch import materialize
from airlag.session import repartition_if_small
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_table


def _random_holdout(spark: SparkSession, data_dir: str) -> Experiment:
    return Experiment.stratified(read_modeling_table(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the majority-class baseline that trained models should beat."""
    return baseline_metrics(read_modeling_rows(spark, data_dir))


MAJORITY_BASELINE_SQL = f"""
WITH {sql.MODELING_ROWS},
sizes AS (
    SELECT count(*) AS total, count(*) FILTER (is_delayed = 1) AS late, (total + 3) // 4 AS test_rows,
        (2 * test_rows * late + total) // greatest(2 * total, 1) AS test_delayed
    FROM modeling_rows)
SELECT total - test_rows AS train_rows, test_rows, test_delayed,
    (2 * (late - test_delayed) > train_rows)::INT AS predicted_class,
    if(predicted_class = 1, test_delayed, test_rows - test_delayed) / greatest(test_rows, 1) AS accuracy,
    predicted_class * accuracy AS precision, (predicted_class * sign(test_delayed))::DOUBLE AS recall,
    predicted_class * 2 * test_delayed / greatest(test_rows + test_delayed, 1) AS f1,
    if(test_delayed BETWEEN 1 AND test_rows - 1, 0.5, NULL)::DOUBLE AS roc_auc
FROM sizes"""


def departure_rule_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate departure delay as a predictor of delayed arrival, per airline and overall (null airline).

    This is the benchmark for models that cannot use departure delay. The metrics are also written as JSON.
    """
    label_counts = evaluation.count_labels_by_score(
        read_modeling_rows(spark, data_dir), "departure_delay", by=["airline"]
    )
    counts_with_overall = evaluation.with_overall_counts(label_counts, "airline")
    all_metrics = evaluation.classification_metrics(
        counts_with_overall, ["airline"], threshold=DELAY_THRESHOLD
    )
    metrics = materialize(all_metrics.select("airline", *CONFUSION_COUNTS, *METRICS))
    output = OutputFolder.given_or_new(spark, output_dir, "departure-rule")
    output.write_json("departure_rule_metrics", metrics)
    return metrics


DEPARTURE_RULE_METRICS_SQL = f"""
WITH {sql.MODELING_ROWS},
ranked AS (
    SELECT *, {sql.percentile_rank("score", "airline")} AS score_rank
    FROM (SELECT unnest([airline, NULL]) AS airline, is_delayed, departure_delay AS score
          FROM modeling_rows WHERE departure_delay IS NOT NULL)
    UNION ALL SELECT NULL, NULL, NULL, NULL)
SELECT airline,
    count(*) FILTER (score > 15 AND is_delayed = 1) AS true_positives,
    count(*) FILTER (score > 15 AND is_delayed = 0) AS false_positives,
    count(*) FILTER (score <= 15 AND is_delayed = 1) AS false_negatives,
    count(*) FILTER (score <= 15 AND is_delayed = 0) AS true_negatives,
    (true_positives + true_negatives) / greatest(count(score), 1) AS accuracy,
    true_positives / greatest(true_positives + false_positives, 1) AS precision,
    true_positives / greatest(true_positives + false_negatives, 1) AS recall,
    2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1,
    {sql.RANK_SUM_AUC} AS roc_auc
FROM ranked GROUP BY airline"""


def departure_rule_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC curve for departure delay as a predictor of delayed arrival."""
    label_counts = evaluation.count_labels_by_score(
        read_modeling_rows(spark, data_dir), "departure_delay"
    )
    return evaluation.roc_curve(label_counts)


DEPARTURE_RULE_ROC_CURVE_SQL = f"""
WITH {sql.MODELING_ROWS},
steps AS (
    SELECT departure_delay AS threshold, sum(is_delayed) AS late, sum(1 - is_delayed) AS on_time
    FROM modeling_rows WHERE departure_delay IS NOT NULL GROUP BY threshold
    UNION ALL SELECT NULL, 0, 0)
SELECT row_number() OVER falling - 1 AS point, threshold,
    (sum(late) OVER falling)::BIGINT AS true_positives,
    (sum(on_time) OVER falling)::BIGINT AS false_positives,
    true_positives / nullif(sum(late) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(sum(on_time) OVER (), 0) AS false_positive_rate
FROM steps WINDOW falling AS (ORDER BY threshold DESC NULLS FIRST)"""


def classifier_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    save_models: bool = True,
) -> DataFrame:
    """Train and save the three classifiers and write their reports; return their test metrics."""
    output = OutputFolder.given_or_new(spark, output_dir, "training")
    training_result = training.train_classifiers(
        read_modeling_table(spark, data_dir), output, save_models
    )
    return training_result.comparison.leaderboard()


def best_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best classifier's confusion matrix on the test set."""
    return training.Comparison.on(_random_holdout(spark, data_dir)).confusion_matrix()


def best_model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best classifier's ROC curve on the full test set."""
    return training.Comparison.on(_random_holdout(spark, data_dir)).roc_curve()


def forest_flight_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's probability and predicted class for every training and test flight."""
    experiment = _random_holdout(spark, data_dir)
    predictions = experiment.train(Forest).score(
        repartition_if_small(experiment.split.rows, ROW_ID)
    )
    return predictions.select(ROW_ID, LABEL, "split", "probability", "prediction")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 encoded features by random forest feature importance."""
    return training.top_features(_random_holdout(spark, data_dir).train(Forest))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression fitted on all modeling rows."""
    training_set = Experiment.on_everything(
        read_modeling_table(spark, data_dir)
    ).training
    return Logistic.fit(training_set).coefficient_table(training_set)


def model_metrics_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-airline test metrics for a single logistic regression model."""
    experiment = _random_holdout(spark, data_dir)
    metrics = experiment.metrics_by(experiment.train(Logistic), "airline")
    return metrics.select("airline", "modeling_rows", *CONFUSION_COUNTS, *METRICS)


def temporal_holdout_metrics(
    spark: SparkSession, data_dir: str, last_training_month: int = 9
) -> DataFrame:
    """Return logistic regression test metrics for each month after the training period."""
    experiment = Experiment.temporal(
        read_table(spark, data_dir, "flights"), last_training_month
    )
    predictions = experiment.train(Logistic).score(experiment.split.test)
    metrics = evaluation.classification_metrics(
        evaluation.count_labels_by_score(predictions, by=["month"]), ["month"]
    )
    train_rows = lit(experiment.training.count).cast("bigint").alias("train_rows")
    return metrics.select(
        "month", train_rows, "test_rows", "test_delayed", *METRICS
    ).orderBy("month")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression probabilities with observed delay rates on the test set."""
    experiment = _random_holdout(spark, data_dir)
    predictions = experiment.train(Logistic).score(experiment.split.test)
    return evaluation.calibration(evaluation.count_labels_by_score(predictions))


def score_upcoming_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression, then score all upcoming flights using only the saved artifacts."""
    output = OutputFolder.given_or_new(spark, output_dir, "scoring")
    saved_model = training.publish_model(read_table(spark, data_dir, "flights"), output)
    predictions = DelayModel.load(saved_model).score_planned(
        read_table(spark, data_dir, "upcoming_flights")
    )
    return predictions.select(
        ROW_ID, "airline", "origin_airport", "probability", "prediction"
    )
