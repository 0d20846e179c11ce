"""Prepare flights for modeling: filter eligible flights and derive features and the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from airlag.conventions import (
    DELAY_THRESHOLD,
    FEATURES,
    LABEL,
    POST_DEPARTURE_COLUMNS,
    ROW_ID,
)
from airlag.errors import LeakageError
from airlag.functions.flights import (
    clock_minutes,
    day_period,
    distance_band,
    is_flag_unset,
    late_flag,
    route_key,
    text_clock_minutes,
)
from airlag.functions.general import all_of, get_existing_columns

_CLOCK_MINUTE_COLUMNS = {
    time_col: f"{time_col}_minutes"
    for time_col in ("scheduled_departure", "scheduled_arrival")
}


def is_completed(flights: DataFrame) -> Column:
    """Return the :func:`completed_flights` predicate, for use in conditional counts."""
    return all_of(_completion_conditions(flights).values())


def completed_flights(flights: DataFrame) -> DataFrame:
    """Keep the flights that reached their destination and have a non-null arrival delay.

    Checks on missing columns are skipped.
    """
    return flights.filter(is_completed(flights))


def with_route(flights: DataFrame) -> DataFrame:
    """Add the directed ``route``."""
    return flights.withColumn(
        "route", route_key("origin_airport", "destination_airport")
    )


def with_label(flights: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Add ``is_delayed``: 1 for an arrival more than ``threshold`` minutes late, otherwise 0."""
    return flights.withColumn(LABEL, late_flag("arrival_delay", threshold))


def with_schedule_features(flights: DataFrame) -> DataFrame:
    """Add route, scheduled times in minutes, departure period and distance band. Also works on planned flights."""
    dtypes = {name.lower(): dtype for name, dtype in flights.dtypes}
    minute_cols = {
        feature: (
            text_clock_minutes(time_col)
            if dtypes.get(time_col) == "string"
            else clock_minutes(time_col)
        )
        for time_col, feature in _CLOCK_MINUTE_COLUMNS.items()
    }
    df = with_route(flights).withColumns(minute_cols)
    return df.withColumns(
        {
            "departure_period": day_period("scheduled_departure_minutes"),
            "distance_category": distance_band("distance"),
        }
    )


def modeling_rows(flights: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Return completed flights with schedule features and the label, dropping rows with null features.

    This is the input to the delay reports and models. It only filters and projects, so it also
    works on a stream. Models additionally need the flag from ``operators.traffic.BusyRoutes``.
    """
    df = with_label(with_schedule_features(completed_flights(flights)), threshold)
    return df.filter(_all_not_null(df, FEATURES))


def require_no_leakage(features: Sequence[str]) -> None:
    """Raise ``LeakageError`` if any feature is known only after departure."""
    leaky_features = [
        name for name in features if name.lower() in POST_DEPARTURE_COLUMNS
    ]
    if leaky_features:
        raise LeakageError(
            f"Known only after departure, so unfit as features: {', '.join(leaky_features)}"
        )


def model_inputs(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Select the row id, the requested features that exist in ``df``, and the label."""
    require_no_leakage(features)
    return df.select(ROW_ID, *get_existing_columns(df, *features), LABEL)


def modeling_funnel(flights: DataFrame) -> DataFrame:
    """Count flights per month by outcome: ``modeled``, or the first check they fail."""
    df = with_schedule_features(flights)
    checks = {
        **_completion_conditions(df),
        "bad_clock": _all_not_null(df, list(_CLOCK_MINUTE_COLUMNS.values())),
        "missing_feature": _all_not_null(df, FEATURES),
    }
    outcome = coalesce(
        *[when(~passed, reason) for reason, passed in checks.items()], lit("modeled")
    )
    counts = df.groupBy("month", outcome.alias("outcome")).agg(
        count("*").alias("flights")
    )
    return counts.withColumn(
        "share", col("flights") / F.sum("flights").over(Window.partitionBy("month"))
    )


def _completion_conditions(flights: DataFrame) -> dict[str, Column]:
    """Return the checks a completed flight must pass, keyed by failure reason."""
    checks = {
        flag: is_flag_unset(flag)
        for flag in get_existing_columns(flights, "cancelled", "diverted")
    }
    if get_existing_columns(flights, "arrival_delay"):
        checks["no_arrival_delay"] = expr("arrival_delay IS NOT NULL")
    return checks


def _all_not_null(df: DataFrame, columns: Sequence[str]) -> Column:
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in get_existing_columns(df, *columns)
        )
    )
