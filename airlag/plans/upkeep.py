"""Maintenance jobs for the flight data and fitted models."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from airlag.clustering.placement import ProfileMap
from airlag.conventions import FEATURES, LABEL, ROW_ID, SEED
from airlag.learning import evaluation
from airlag.learning.classifiers import Logistic
from airlag.learning.drift import Baseline
from airlag.learning.experiment import Experiment
from airlag.learning.history import HISTORY_COLUMNS, DelayHistory
from airlag.learning.model import DelayModel
from airlag.learning.split import CALIBRATION, TEST, Split, stratified_split
from airlag.operators.airport_ids import repair_airport_ids, resolve_airport_ids
from airlag.operators.airport_profiles import airport_features
from airlag.operators.preparation import model_inputs, with_schedule_features
from airlag.operators.traffic import ModelingTable
from airlag.plans.segmentation import AirportSegments
from airlag.scratch import materialize, store
from airlag.session import run_concurrently, create_small_df
from airlag.sources.outputs import OutputFolder


def repair_flights(
    flights: DataFrame, airports: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write the report ``airport_ids``, and write and return ``tables/repaired_flights``."""
    id_mapping = materialize(resolve_airport_ids(flights, airports))
    output.write_reports(
        {"airport_ids": id_mapping.orderBy(desc("flights"), "airport_id")}
    )
    return output.write_table(
        "tables/repaired_flights", repair_airport_ids(flights, id_mapping)
    )


def assign_airport_clusters(
    modeling: DataFrame, output: OutputFolder, last_training_month: int
) -> DataFrame:
    """Fit and save ``models/airport_map`` on the training months, then reload it to assign clusters in both periods.

    Writes and returns ``tables/airport_placements``, with one row per ``period`` (``fit`` or ``later``) and origin.
    """
    is_training = col("month") <= last_training_month
    model_folder = output.subfolder("models/airport_map")
    segments = AirportSegments.find(modeling.filter(is_training))
    segments.map.save(model_folder)

    model = ProfileMap.load(model_folder)
    fit_df = model.place(
        segments.airports.select(*segments.sweep.points.profile_columns)
    )
    previous_df = fit_df.select(
        "origin_airport", col("cluster").alias("previous_cluster")
    )
    later_df = model.place(airport_features(modeling.filter(~is_training))).join(
        previous_df, "origin_airport", "left"
    )
    combined_df = fit_df.withColumn("period", lit("fit")).unionByName(
        later_df.withColumn("period", lit("later")), allowMissingColumns=True
    )
    assignments = combined_df.selectExpr(
        "period",
        "origin_airport",
        "total_flights",
        "period = 'later' AND previous_cluster IS NULL AS is_new",
        "pca_1",
        "pca_2",
        f"{segments.sweep.chosen_k} AS chosen_k",
        "cluster",
        "squared_distance",
        "previous_cluster",
    )
    return output.write_table("tables/airport_placements", assignments)


def build_history_features(
    modeling: ModelingTable, output: OutputFolder, last_training_month: int
) -> DataFrame:
    """Save ``models/delay_history`` for new flights, and write and return ``tables/history_features``."""
    split = Split.holding_out(modeling.rows, col("month") > last_training_month)
    history = DelayHistory.of(split.train)
    history.save(output.subfolder("models/delay_history"))
    features_df = history.add_to_split(split).select(
        ROW_ID, "split", *FEATURES, LABEL, *HISTORY_COLUMNS
    )
    return output.write_table("tables/history_features", features_df)


def monitor_drift(
    modeling: ModelingTable,
    planned_flights: DataFrame,
    output: OutputFolder,
    last_training_month: int,
) -> DataFrame:
    """Save ``models/drift_baseline``, compare later and planned flights with it, and write the ``drift`` report."""
    is_training = col("month") <= last_training_month
    baseline_folder = output.subfolder("models/drift_baseline")
    Baseline.of(modeling.rows.filter(is_training)).save(baseline_folder)
    baseline = Baseline.load(baseline_folder)

    def compute_drift(source: str, df: DataFrame) -> DataFrame:
        return baseline.drift_by_month(df).select(lit(source).alias("source"), "*")

    drift_dfs = run_concurrently(
        output.spark,
        partial(compute_drift, "flights", modeling.rows.filter(~is_training)),
        partial(
            compute_drift,
            "upcoming_flights",
            modeling.busy_routes.flag(with_schedule_features(planned_flights)),
        ),
    )
    report = materialize(reduce(DataFrame.union, drift_dfs)).orderBy(
        desc("drift"), "source", "month", "feature"
    )
    output.write_reports({"drift": report})
    return report


def calibrate_probabilities(
    modeling: ModelingTable, output: OutputFolder, seed: int = SEED
) -> DataFrame:
    """Fit the logistic model, calibrate it on held-out rows, and save the result as ``models/corrected``.

    Writes and returns ``tables/corrected_scores``. Test set metrics go to the ``probability_correction`` report.
    """
    inputs = store(model_inputs(modeling.rows), "model-inputs")
    split = stratified_split(inputs, seed=seed).with_calibration_rows(seed=seed + 1)
    model = Experiment.on(split, modeling.busy_routes).train(Logistic)
    model_folder = output.subfolder("models/corrected")
    model.corrected_on(split.part(CALIBRATION)).save(model_folder)

    scored = (
        DelayModel.load(model_folder)
        .score(split.rows)
        .withColumnRenamed("probability", "raw_probability")
    )
    score_cols = ("raw_probability", "calibrated_probability")
    scores_df = output.write_table(
        "tables/corrected_scores", scored.select(ROW_ID, LABEL, "split", *score_cols)
    )
    metrics = run_concurrently(
        output.spark,
        *[
            partial(_evaluate_score, Split(scores_df).part(TEST), score)
            for score in score_cols
        ],
    )
    report = create_small_df(
        output.spark, metrics, "score string, mean_band_gap double, roc_auc double"
    )
    output.write_reports({"probability_correction": report})
    return scores_df


def _evaluate_score(
    scored: DataFrame, score: str
) -> tuple[str, float | None, float | None]:
    """Return the score column's name, expected calibration error and ROC AUC."""
    label_counts = materialize(evaluation.count_labels_by_score(scored, score))
    error_sql = (
        "try_divide(sum(flights * abs(mean_probability - delayed_rate)), sum(flights))"
    )
    (calibration_error,) = (
        evaluation.calibration(label_counts).selectExpr(error_sql).first()
    )
    return (
        score,
        calibration_error,
        evaluation.classification_metrics(label_counts).first().roc_auc,
    )
