"""Test queries against hand-calculated results for five synthetic flights and a few synthetic CSV lines."""

import math

import pytest

from airlag.queries import delays, disruptions, features, quality
from tests.sample_data import (
    AIRLINES,
    AIRPORTS,
    flight,
    flight_line,
    numbered,
    write_tables,
)

# The first four flights are the modeling rows; the first and third are delayed.
FLIGHTS = [
    flight(month=1, arrival_delay=30, airline_delay=30, weather_delay=0, distance=600),
    flight(month=1, arrival_delay=0),
    flight(
        month=1,
        arrival_delay=20,
        airline="B2",
        origin_airport="BBB",
        scheduled_departure=1900,
    ),
    flight(
        month=2,
        arrival_delay=-10,
        destination_airport="70021",
        weather_delay=10,
        distance=200,
    ),
    flight(
        month=1,
        arrival_delay=None,
        cancelled=1,
        cancellation_reason="B",
        destination_airport=None,
    ),
]
FLIGHT_LINES = [
    "header",
    flight_line(),
    "  ",
    "2025,1",
    flight_line() + ",",
    flight_line(day="x", taxi_in="1:30"),
]
CARRIER_LINES = [
    "header",
    "A1,Alpha",
    "A1,Alpha",
    "A1,Other",
    "B2,Beta",
    "ZZ,x",
    "ZZ,x",
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a query runner that keys rows by their leading columns and rounds doubles to nine decimal places."""

    def make_line_rows(file_name: str, lines: list[str]) -> list[dict]:
        return [
            {"file_name": file_name, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ]

    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        flights=numbered(FLIGHTS),
        upcoming_flights=numbered(
            [
                flight(),
                flight(airline="NEW"),
                flight(airline="NEW"),
                flight(airline=None),
            ]
        ),
        airlines=AIRLINES,
        airports=AIRPORTS,
        flight_lines=make_line_rows("a.csv", FLIGHT_LINES),
        reference_lines=make_line_rows("airlines.csv", CARRIER_LINES),
    )

    def run_query(query, num_keys: int = 1, **options) -> dict:
        rows = query(spark, data_dir, **options).collect()
        rows = [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]
        return {
            row[0] if num_keys == 1 else row[:num_keys]: row[num_keys:] for row in rows
        }

    return run_query


ONE_THIRD = 0.333333333


def test_density_at_minimum_delay(result):
    bandwidth = math.sqrt(1000 / 3) * 4**-0.2
    density = (
        sum(math.exp(-((diff / bandwidth) ** 2) / 2) for diff in (0, 10, 30, 40))
        / 4
        / bandwidth
        / math.tau**0.5
    )
    curve = result(delays.delay_density)
    assert curve[1] == pytest.approx((-10, density, density * 4 * 40 / 80))
    assert curve[200] == pytest.approx((30, *curve[1][1:]))


def test_time_patterns(result):
    assert result(delays.time_patterns, 2) == {
        ("month", "1"): (3, 0.666666667),
        ("month", "2"): (1, 0),
        ("day_of_week", "5"): (4, 0.5),
        ("departure_period", "manha"): (3, ONE_THIRD),
        ("departure_period", "noite"): (1, 1),
    }


def test_delay_rate_cube(result):
    cube = result(delays.delay_rate_cube, 4)
    assert cube[None, None, None, None] == (4, 0.5, 10)
    assert cube["A1", 1, None, "manha"] == (2, 0.5, 15)
    assert len(cube) == 2 * (1 + 2 + 2 + 2 + 3 + 2 + 3 + 3)


def test_state_delay_flows(result):
    assert result(delays.state_delay_flows, 2) == {
        ("N1", "N1"): (2, 1, 15, 0.5, 500),
        ("S2", "N1"): (1, 1, 20, 1, 400),
        ("N1", None): (1, 1, -10, 0, 200),
    }


def test_monthly_airport_criticality(result):
    assert result(delays.monthly_airport_criticality, 2, min_flights=1) == {
        (1, "HUB"): (2, 0.5, 0.5),
        (1, "BBB"): (1, 1, 0.5),
        (2, "HUB"): (1, 0, 1),
    }


def test_route_criticality(result):
    assert result(delays.route_criticality, min_flights=1) == {
        "HUB-AAA": (2, 0.5, 0.666666667, "A1", 1),
        "BBB-AAA": (1, 1, 0.5, "B2", 1),
        "HUB-70021": (1, 0, 0.166666667, "A1", 0),
    }


def test_airline_cause_breakdown(result):
    causes = result(disruptions.airline_cause_breakdown, 2)
    assert causes["A1", "airline_delay"] == (1, 30, 30, 0.75)
    assert causes["A1", "weather_delay"] == (2, 10, 5, 0.25)
    assert causes["A1", "security_delay"] == (0, 0, None, 0)
    assert causes["B2", "weather_delay"] == (0, 0, None, None)


def test_disruption_profiles(result):
    assert result(disruptions.airport_disruption_profile) == {
        "HUB": ("Hub\\Field ", 4, 2, 0.25, 0, 6.666666667, 0.25, "B"),
        "BBB": (None, 1, 1, 0, 0, 20, 1, None),
    }


def test_airline_monthly_scorecard(result):
    assert result(disruptions.airline_monthly_scorecard, 3)["A1", 2025, 1][1:] == (
        3,
        ONE_THIRD,
        0,
        2,
        0.5,
        15,
        15,
        28.5,
    )


def test_missing_value_strategy(result):
    strategies = result(quality.missing_value_strategy)
    assert strategies["arrival_delay"] == (0.2, "target")
    assert strategies["weather_delay"] == (0.6, "exploration_only")
    assert strategies["destination_state"] == (0.4, "impute_or_drop")


def test_unmatched_codes(result):
    assert result(quality.unmatched_codes, 2) == {
        ("destination", "70021"): (1, 0.2, 2, 2),
        ("destination", None): (1, 0.2, 1, 1),
    }


def test_duplicate_reference_keys(result):
    assert result(quality.reference_key_check, 2) == {
        ("airlines", "A1"): (3, 2, 4),
        ("airlines", "ZZ"): (2, 1, 0),
    }


def test_numeric_feature_auc(result):
    aucs = result(features.numeric_feature_auc)
    assert (aucs["distance"], aucs["month"], aucs["day"]) == (
        (500, 300, 0.875),
        (1, 1.5, 0.25),
        (14, 14, 0.5),
    )


def test_flight_csv_audit(result):
    assert result(quality.flight_csv_audit) == {"a.csv": (6, 2, 1, 1, 2, 1)}


def test_malformed_fields(result):
    assert sorted(result(quality.malformed_flight_fields, 4)) == [
        ("a.csv", 6, "day", "x"),
        ("a.csv", 6, "taxi_in", "1:30"),
    ]


def test_category_coverage(result):
    assert result(features.upcoming_category_coverage)["airline"] == (4, 1, 2, 1, 0)
