"""Train/test split strategies, model training and holdout evaluation."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from airlag.conventions import SEED, TEST_FRACTION
from airlag.learning.classifiers import Classifier, Majority, TrainingSet
from airlag.learning.evaluation import (
    METRICS,
    classification_metrics,
    count_labels_by_score,
)
from airlag.learning.model import DelayModel
from airlag.learning.split import Split, class_sizes, held_out_sizes, stratified_split
from airlag.operators.preparation import completed_flights, model_inputs, modeling_rows
from airlag.operators.traffic import BusyRoutes, ModelingTable
from airlag.scratch import materialize, store
from airlag.session import create_small_df


@dataclass(frozen=True)
class Experiment:
    """A train/test split and the feature encoding shared by all models trained on it.

    Model inputs are stored once as a narrow table with no post-departure features.
    """

    split: Split
    training: TrainingSet
    busy_routes: BusyRoutes

    @classmethod
    def on(cls, split: Split, busy_routes: BusyRoutes, **encoder_kwargs: Any) -> Self:
        """Create an experiment from a split, forwarding keyword arguments to ``FeatureEncoder.fit``."""
        return cls(split, TrainingSet.of(split.train, **encoder_kwargs), busy_routes)

    @classmethod
    def stratified(
        cls,
        modeling_table: ModelingTable,
        test_fraction: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> Self:
        """Hold out a random fraction of each class as the test set."""
        inputs_df = store(model_inputs(modeling_table.rows), "model-inputs")
        return cls.on(
            stratified_split(inputs_df, test_fraction, seed), modeling_table.busy_routes
        )

    @classmethod
    def temporal(cls, flights_df: DataFrame, last_training_month: int) -> Self:
        """Hold out the later months. Busy routes are computed from training months only to avoid leakage."""
        is_training = col("month") <= last_training_month
        busy_routes = BusyRoutes.among(
            completed_flights(flights_df).filter(is_training)
        )
        inputs_df = store(
            model_inputs(busy_routes.flag(modeling_rows(flights_df))), "model-inputs"
        )
        return cls.on(Split.holding_out(inputs_df, ~is_training), busy_routes)

    @classmethod
    def on_everything(cls, modeling_table: ModelingTable) -> Self:
        """Use the full dataset as the training set, for a model that will score planned flights."""
        inputs_df = store(model_inputs(modeling_table.rows), "model-inputs")
        return cls.on(
            Split.holding_out(inputs_df, lit(False)), modeling_table.busy_routes
        )

    def train(self, classifier: type[Classifier], **fit_kwargs: Any) -> DelayModel:
        """Fit a classifier on the training set, forwarding keyword arguments to its ``fit``."""
        return DelayModel(
            self.busy_routes,
            self.training.encoder,
            classifier.fit(self.training, **fit_kwargs),
        )

    def metrics_by(self, model: DelayModel, feature: str) -> DataFrame:
        """Compute a model's test metrics per feature value, including values with no test rows.

        ``modeling_rows`` is the combined training and test row count for each value.
        """
        row_counts_df = materialize(
            self.split.rows.groupBy(feature).agg(count("*").alias("modeling_rows"))
        )
        zero_counts_df = row_counts_df.selectExpr(
            feature, "0D AS score", "0L AS positives", "0L AS negatives"
        )
        label_counts_df = count_labels_by_score(
            model.score(self.split.test), by=[feature]
        ).union(zero_counts_df)
        return row_counts_df.join(
            classification_metrics(label_counts_df, [feature]), feature
        )


def baseline_metrics(df: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Compute test metrics for the majority-class baseline from class counts, without splitting the data."""
    class_counts = class_sizes(df)
    test_counts = held_out_sizes(class_counts, test_fraction)
    train_counts = {
        label: class_counts[label] - test_counts[label] for label in class_counts
    }
    prediction = Majority.of_sizes(train_counts).predicted_class
    label_counts_df = create_small_df(
        df.sparkSession,
        [(prediction, test_counts[1], test_counts[0])],
        "score double, positives bigint, negatives bigint",
    )
    return classification_metrics(label_counts_df).select(
        lit(sum(train_counts.values())).cast("bigint").alias("train_rows"),
        "test_rows",
        "test_delayed",
        lit(prediction).alias("predicted_class"),
        *METRICS,
    )
