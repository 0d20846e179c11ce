"""Queries for preparing and analyzing model features."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from airlag.conventions import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    ROW_ID,
)
from airlag.learning import encoding, evaluation, split
from airlag.learning.counts import value_counts
from airlag.learning.coverage import category_coverage
from airlag.learning.imputation import Imputer
from airlag.learning.scaling import Scaler
from airlag.operators.preparation import model_inputs, with_schedule_features
from airlag.operators.traffic import ModelingTable
from airlag.queries import sql_parts as sql
from airlag.queries.inputs import read_modeling_rows, read_modeling_table
from airlag.session import run_concurrently
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_table


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a stratified train/test split of the model inputs; return each row's split assignment."""
    modeling_table, is_test_row = run_concurrently(
        spark,
        lambda: read_modeling_table(spark, data_dir),
        lambda: split.build_holdout_condition(read_modeling_rows(spark, data_dir)),
    )
    split_df = split.Split.holding_out(
        model_inputs(modeling_table.rows), is_test_row
    ).rows
    output = OutputFolder.given_or_new(spark, output_dir, "split")
    return output.write_table("tables/model_inputs", split_df, "split").select(
        ROW_ID, LABEL, "split"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and balanced class weight of the delayed and on-time classes."""
    return split.class_balance(read_modeling_rows(spark, data_dir))


CLASS_BALANCE_SQL = f"""
WITH {sql.MODELING_ROWS}
SELECT is_delayed, count(*) AS flights, count(*) / sum(count(*)) OVER () AS share,
    1 / share / count(*) OVER () AS class_weight
FROM modeling_rows GROUP BY is_delayed"""


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return numeric features as z-scores and save the fitted means and standard deviations as ``scaler``."""
    modeling_df = read_modeling_rows(spark, data_dir)
    scaler = Scaler.fit(modeling_df, NUMERIC_FEATURES)
    OutputFolder.given_or_new(spark, output_dir, "scaling").write_document(
        "scaler", asdict(scaler)
    )
    return scaler.transform(modeling_df).select(ROW_ID, *scaler.scaled_columns)


_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS z_{name}"
    for name in NUMERIC_FEATURES
)
STANDARD_SCORES_SQL = (
    f"WITH {sql.MODELING_ROWS} SELECT row_id, {_Z_SCORES} FROM modeling_rows"
)


def category_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each categorical value; a feature's rare values share one index."""
    modeling_df = read_modeling_table(spark, data_dir).rows
    return encoding.assign_category_indices(
        value_counts(modeling_df, CATEGORICAL_FEATURES, "string")
    )


_CATEGORIES = f"""categories AS (
    SELECT feature, category, flights,
        (dense_rank() OVER (PARTITION BY feature ORDER BY is_rare, pooled) - 1)::INT AS slot,
        'cat__' || feature || '_' || pooled AS slot_name, is_rare
    FROM (SELECT name AS feature, value AS category, count(*) AS flights, count(*) < 20 AS is_rare,
              if(is_rare, 'infrequent', value) AS pooled
          FROM ({sql.unpivot("modeling_table", CATEGORICAL_FEATURES, "VARCHAR")}) GROUP BY name, value))"""
CATEGORY_SLOTS_SQL = (
    f"WITH {sql.MODELING_TABLE}, {_CATEGORIES} SELECT * FROM categories"
)

_IMPUTED_COLUMNS = (
    "row_id",
    "month",
    "day",
    "day_of_week",
    "airline",
    "origin_airport",
    "destination_airport",
    "scheduled_departure_minutes",
    "scheduled_arrival_minutes",
    "scheduled_time",
    "distance",
    "departure_period",
    "distance_category",
    "is_busy_route",
    "filled_count",
)


def _upcoming_features(
    spark: SparkSession, data_dir: str, past: ModelingTable
) -> DataFrame:
    return past.busy_routes.flag(
        with_schedule_features(read_table(spark, data_dir, "upcoming_flights"))
    )


def impute_upcoming_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features of upcoming flights with historical medians and modes."""
    history = read_modeling_table(spark, data_dir)
    imputed_df = Imputer.fit(history.rows).transform(
        _upcoming_features(spark, data_dir, history)
    )
    return imputed_df.select(*_IMPUTED_COLUMNS)


_IMPUTATION_QUERIES = {
    name: f"SELECT median({name})::DOUBLE FROM modeling_table"
    for name in NUMERIC_FEATURES
} | {
    name: f"SELECT {name} FROM modeling_table GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1"
    for name in CATEGORICAL_FEATURES
}
_IMPUTED = f"""{sql.UPCOMING},
imputed AS (
    SELECT row_id, {", ".join(f"coalesce(u.{name}, ({_IMPUTATION_QUERIES[name]})) AS {name}" for name in FEATURES)},
        {" + ".join(f"(u.{name} IS NULL AND ({_IMPUTATION_QUERIES[name]}) IS NOT NULL)::INT" for name in FEATURES)}
            AS filled_count
    FROM upcoming u)"""
IMPUTED_FLIGHTS_SQL = f"""
WITH {sql.MODELING_TABLE}, {_IMPUTED} SELECT {", ".join(_IMPUTED_COLUMNS)} FROM imputed"""


def encode_upcoming_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encoded features of upcoming flights in long format, fitting the encoder on historical data only."""
    history = read_modeling_table(spark, data_dir)
    encoder = encoding.FeatureEncoder.fit(history.rows)
    return encoder.slot_values(
        encoder.transform(_upcoming_features(spark, data_dir, history))
    )


ENCODED_FLIGHTS_SQL = f"""
WITH {sql.MODELING_TABLE}, {_IMPUTED}, {_CATEGORIES},
moments AS (
    SELECT name, avg(value) AS mean, nullif(stddev_pop(value), 0) AS deviation
    FROM ({sql.unpivot("modeling_table", NUMERIC_FEATURES, "DOUBLE")}) GROUP BY name),
slots AS (
    SELECT feature AS name, category AS value, slot_name,
        6 + dense_rank() OVER (ORDER BY list_position({list(CATEGORICAL_FEATURES)}, feature), slot)
            AS slot_index
    FROM categories)
SELECT row_id, (list_position({list(NUMERIC_FEATURES)}, name) - 1)::INT AS slot_index,
    'num__' || name AS slot_name, (value - coalesce(mean, 0)) / coalesce(deviation, 1) AS value
FROM ({sql.unpivot("imputed", NUMERIC_FEATURES, "DOUBLE", "row_id")}) LEFT JOIN moments USING (name)
UNION ALL
SELECT row_id, slot_index::INT, slot_name, 1
FROM ({sql.unpivot("imputed", CATEGORICAL_FEATURES, "VARCHAR", "row_id")}) JOIN slots USING (name, value)"""


def upcoming_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upcoming flights with missing, unseen, rare or frequent categories to help decide when to retrain."""
    history = read_modeling_table(spark, data_dir)
    return category_coverage(history.rows, _upcoming_features(spark, data_dir, history))


CATEGORY_COVERAGE_SQL = f"""
WITH {sql.MODELING_TABLE}, {sql.UPCOMING}, {_CATEGORIES}
SELECT name AS feature, count(*) AS flights, count(*) - count(value) AS missing,
    count(value) - count(slot) AS unseen,
    count(*) FILTER (is_rare) AS rare, count(*) FILTER (NOT is_rare) AS frequent
FROM ({sql.unpivot("upcoming", CATEGORICAL_FEATURES, "VARCHAR")})
LEFT JOIN categories ON feature = name AND category = value GROUP BY name"""


def numeric_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's univariate ROC AUC for predicting delayed arrivals."""
    return evaluation.feature_separation(read_modeling_rows(spark, data_dir))


NUMERIC_FEATURE_AUC_SQL = f"""
WITH {sql.MODELING_ROWS},
ranked AS (
    SELECT *, {sql.percentile_rank("value", "name")} AS score_rank
    FROM ({sql.unpivot("modeling_rows", NUMERIC_FEATURES, "DOUBLE", "is_delayed")}))
SELECT feature, avg(value) FILTER (is_delayed = 1) AS mean_delayed,
    avg(value) FILTER (is_delayed = 0) AS mean_on_time, {sql.RANK_SUM_AUC} AS roc_auc
FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN ranked ON name = feature
GROUP BY feature"""
