"""Test ID repair, airport assignment, delay history, drift and probability calibration on synthetic flights."""

import numpy as np
import pandas as pd
import pytest
from airlag.learning.history import DelayHistory
from airlag.operators.preparation import with_route
from airlag.queries import upkeep
from airlag.sources.tables import read_table
from tests.sample_data import (
    AIRPORTS,
    flight,
    create_flights_df,
    numbered,
    write_tables,
)
from tests.support import read_report, collect_tuples


def test_airport_id_repair_requires_strict_majority_of_services(
    spark, tmp_path, output
):
    def make_flights(flight_number: int | None, *origins: str) -> list[dict]:
        return [
            flight(flight_number=flight_number, origin_airport=origin)
            for origin in origins
        ]

    rows = [
        *make_flights(1, "11111", "HUB", "22222"),
        *make_flights(2, "11111", "BBB", "BBB", "BBB", "22222"),
        *make_flights(None, "33333", "HUB"),
        *make_flights(4, "1111", "hub"),
        flight(flight_number=5, destination_airport="HUB", origin_airport=None),
        flight(flight_number=5, destination_airport="11111", origin_airport="11111"),
    ]
    data_dir = write_tables(tmp_path, flights=numbered(rows), airports=AIRPORTS)
    repaired = {
        row[0]: row[1:]
        for row in collect_tuples(
            upkeep.airport_id_repair_job(spark, data_dir, output.root)
        )
    }
    assert repaired[1] == repaired[4] == ("HUB", "AAA", 2 / 3, None)
    assert [repaired[row_id][::2] for row_id in (3, 9, 11)] == [
        ("22222", 0.5),
        ("33333", 0),
        ("1111", None),
    ]
    assert repaired[14] == ("HUB", "HUB", 2 / 3, 2 / 3)
    report = [
        (row["airport_id"], row["code"], row["flights"])
        for row in read_report(output.path("reports/airport_ids"))
    ]
    assert report == [("11111", "HUB", "3"), ("22222", "", "2"), ("33333", "", "1")]
    assert len(output.read_table("tables/repaired_flights").columns) == 32 + 2


def test_delay_history_uses_only_prior_training_days_and_is_saved_for_inference(
    spark, tmp_path, output
):
    arrivals = [(1, 31, 30), (2, 1, 0), (2, 1, 60), (10, 1, 999), (11, 1, 999)]
    data_dir = write_tables(
        tmp_path,
        flights=numbered(
            [flight(month=m, day=d, arrival_delay=delay) for m, d, delay in arrivals]
        ),
    )
    columns = ("route_flights", "route_delayed_rate", "route_avg_delay")
    result_df = (
        upkeep.delay_history_job(spark, data_dir, output.root)
        .orderBy("row_id")
        .select(*columns)
    )
    assert collect_tuples(result_df) == [
        (0, None, None),
        (1, 1, 30),
        (1, 1, 30),
        (3, 2 / 3, 30),
        (3, 2 / 3, 30),
    ]

    new_df = with_route(
        create_flights_df(spark, [flight(month=1), flight(origin_airport="NEW")])
    )
    history = DelayHistory.load(output.subfolder("models/delay_history"))
    assert collect_tuples(
        history.add_to_new(new_df).orderBy("row_id").select(*columns)
    ) == [(3, 2 / 3, 30), (0, None, None)]


def test_drift_for_numeric_categorical_and_all_null_features(spark, tmp_path, output):
    baseline = [
        flight(distance=miles, airline=code)
        for miles, code in [(100, "A1"), (200, "A1"), (300, "A1"), (400, "B2")]
    ]
    recent = [
        flight(month=10, distance=350, airline="B2"),
        flight(month=10, distance=900, airline="C3"),
    ]
    upcoming = [flight(month=None, distance=None)]
    data_dir = write_tables(
        tmp_path,
        flights=numbered(baseline + recent),
        upcoming_flights=numbered(upcoming),
    )
    drift = {
        row[:3]: row[3:]
        for row in collect_tuples(
            upkeep.drift_monitoring_job(spark, data_dir, output.root)
        )
    }
    assert len(drift) == 14 + 12
    assert (
        drift["flights", 10, "distance"]
        == drift["flights", 10, "airline"]
        == (2, 0, 0.75)
    )
    assert drift["flights", 10, "day"] == (2, 0, 0)
    for feature in ("distance", "distance_category"):
        assert drift["upcoming_flights", None, feature] == (1, 1, None)
    reported_scores = [
        float(row["drift"] or -1) for row in read_report(output.path("reports/drift"))
    ]
    assert reported_scores == sorted(reported_scores, reverse=True)
