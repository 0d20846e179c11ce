"""Test edge cases of column expressions."""

from datetime import date

import pytest

from airlag.functions.flights import (
    calendar_date,
    clock_minutes,
    day_period,
    distance_band,
    late_flag,
    route_key,
    text_clock_minutes,
)
from airlag.functions.general import mode_from_counts, double_array, quoted
from airlag.session import create_small_df
from tests.support import collect_column


def evaluate(spark, function, data_type: str, *arguments: list) -> list:
    columns = [f"argument_{index}" for index in range(len(arguments))]
    df = create_small_df(
        spark,
        list(zip(*arguments)),
        ", ".join(f"{column} {data_type}" for column in columns),
    )
    return collect_column(df.select(function(*columns).alias("result")), "result")


@pytest.mark.parametrize(
    ("function", "kind", "expected"),
    [
        (clock_minutes, "bigint", {0: 0, 5: 5, 930: 570, 2359: 1439, 2400: 0}),
        (
            clock_minutes,
            "bigint",
            dict.fromkeys([1260, 2401, 2500, -5, -100, 2**62, None]),
        ),
        (
            text_clock_minutes,
            "string",
            {"0005": 5, "930.7": 570, "x": None, "09:35": None, "": None},
        ),
        (
            clock_minutes,
            "double",
            {-0.5: 0, 2400.9: 0, float("inf"): None, float("nan"): None},
        ),
        (
            day_period,
            "double",
            {
                0: "madrugada",
                359: "madrugada",
                360: "manha",
                719: "manha",
                720: "tarde",
            },
        ),
        (
            day_period,
            "double",
            {1079: "tarde", 1080: "noite", 1440: "noite", -1: "noite"},
        ),
        (day_period, "double", {None: "desconhecido"}),
        (
            distance_band,
            "bigint",
            {500: "curta", 501: "media", 1500: "media", 1501: "longa"},
        ),
        (distance_band, "bigint", {-1: "curta", None: None}),
        (late_flag, "double", {-20: 0, 15: 0, 15.01: 1, None: 0}),
    ],
)
def test_single_column_expressions(spark, function, kind, expected):
    assert evaluate(spark, function, kind, list(expected)) == list(expected.values())


def test_route_key_is_directional_and_requires_both_airports(spark):
    assert evaluate(spark, route_key, "string", ["A", "B", None], ["B", "A", "A"]) == [
        "A-B",
        "B-A",
        None,
    ]


def test_calendar_date_returns_null_for_invalid_dates(spark):
    expected = {
        (2024, 2, 29): date(2024, 2, 29),
        (9999, 12, 31): date(9999, 12, 31),
        (1, 1, 1): date(1, 1, 1),
        **dict.fromkeys([(2025, 2, 29), (2025, 13, 1), (2025, 1, 2**32 + 1)]),
        **dict.fromkeys([(0, 1, 1), (10_000, 1, 1), (2025, None, 1)]),
    }
    assert evaluate(spark, calendar_date, "bigint", *zip(*expected)) == list(
        expected.values()
    )


def test_mode_ignores_nulls_and_breaks_ties_in_byte_order(spark):
    counts_df = create_small_df(
        spark, [(None, 9), ("a", 3), ("B", 3), ("A", 2)], "value string, n bigint"
    )
    assert counts_df.agg(mode_from_counts("value", "n")).first()[0] == "B"


def test_double_array_preserves_full_precision(spark):
    values = [0.1 + 0.2, -1e-300, 1 / 3, 5.0]
    assert spark.range(1).select(double_array(values)).first()[0] == values


def test_quoted_escapes_special_characters_in_column_names(spark):
    name = "odd `name`.x"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]
