"""Synthetic flights, carriers, airports and CSV lines for tests, including intentionally malformed records."""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airlag.sources import schemas

_LINE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()}
)
TABLE_SCHEMAS = {
    "flights": to_arrow_schema(schemas.LOADED_FLIGHTS),
    "upcoming_flights": to_arrow_schema(schemas.PLANNED_FLIGHTS),
    "airlines": to_arrow_schema(schemas.AIRLINES),
    "airports": to_arrow_schema(schemas.AIRPORTS),
    "flight_lines": _LINE_SCHEMA,
    "reference_lines": _LINE_SCHEMA,
}
FLIGHT_HEADER = ",".join(schemas.FLIGHTS.names).upper()

AIRLINES = [
    {"iata_code": "A1", "airline": 'Alpha "Night" Air, Inc.'},
    {"iata_code": "B2", "airline": None},
    {"iata_code": "C3", "airline": ""},
    {"iata_code": "ZZ", "airline": "Never Flies"},
]
AIRPORTS = [
    dict(zip(schemas.AIRPORTS.names, values))
    for values in [
        ("HUB", "Hub\\Field ", "São Hub", "N1", "USA", 40.123456789012, -70.5),
        ("AAA", "Two\nLines", None, "N1", "USA", None, None),
        ("BBB", None, "NA", "S2", "USA", 1e-7, 2.0),
        ("CCC", "Plain", "Sea, Town", None, "USA", -0.0, 3.0),
        ("DDD", "Plain", "Dale", "S2", "USA", 30.0, 4.0),
        ("EEE", "Plain", "Dale", "W3", "USA", 31.0, 5.0),
        ("XXX", "No Flights", "Void", "W3", "USA", 32.0, 6.0),
    ]
]

# Values that are rare in real feeds but that every job must handle.
_EDGE_CASE_VALUES = {
    "year": [0, 1, 1582, 9999, 10_000, 2**40],
    "month": [0, 2, 13],
    "day": [0, 29, 30, 32],
    "airline": ["a1", " A1", "", "NA", "Ｚ", "😀", "it's"],
    "tail_number": ['say "hi", twice', "back\\", "line\r\nbreak", " padded ", "null"],
    "origin_airport": ["hub", "HUB ", "70021", "A-B", "A", "Å"],
    "destination_airport": ["70021", "B-C", "C", "HUB", ""],
    "scheduled_departure": [0, 359, 600, 1275, 2400, 2401, -5, 2**40],
    "scheduled_arrival": [0, 1260, 2400, 9999],
    "departure_delay": [-0.0, 0.0, 15.0, 15.25],
    "distance": [-1, 0, 500, 501, 1500, 1501],
    "arrival_delay": [-0.0, 0.0, 15.0, 15.5, -99.0, 2000.25],
    "diverted": [1, 2],
    "cancelled": [1, 1, -1],
    "cancellation_reason": ["A", "B", "b", ""],
}


def flight(**overrides) -> dict:
    """Build a default on-time flight record with optional column overrides."""
    defaults = {
        "year": 2025,
        "month": 3,
        "day": 14,
        "day_of_week": 5,
        "airline": "A1",
        "flight_number": 10,
        "tail_number": "T1",
        "origin_airport": "HUB",
        "destination_airport": "AAA",
        "scheduled_departure": 930,
        "departure_delay": 0.0,
        "scheduled_time": 90.0,
        "distance": 400,
        "scheduled_arrival": 1100,
        "arrival_delay": 0.0,
        "diverted": 0,
        "cancelled": 0,
    }
    return dict.fromkeys(schemas.FLIGHTS.names) | defaults | overrides


def numbered(flights: list[dict]) -> list[dict]:
    """Add sequential row IDs starting at 1, preserving any existing IDs."""
    return [{"row_id": row_id} | row for row_id, row in enumerate(flights, start=1)]


def create_flights_df(spark: SparkSession, flights: list[dict]) -> DataFrame:
    return create_df(spark, "flights", numbered(flights))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, TABLE_SCHEMAS[table_name]))


def random_flights(count: int, seed: int = 1) -> list[dict]:
    """Generate clean flights, over a third from one origin, with longer delays for evenings and carrier B2."""
    rng = random.Random(seed)
    flights = []
    for _ in range(count):
        origin = rng.choices(
            ["HUB", "AAA", "BBB", "CCC", "DDD", "EEE"], [40, 25, 25, 5, 3, 2]
        )[0]
        destination = rng.choices(
            ["DDD", "EEE", "FFF", f"T{rng.randrange(30)}"], [88, 5, 4, 3]
        )[0]
        airline = rng.choice(["A1", "B2", "C3"])
        hour = rng.randrange(24)
        delay = round(rng.gauss(-25 + 2 * hour + 15 * (airline == "B2"), 15) * 4) / 4
        flights.append(
            flight(
                month=rng.randint(1, 12),
                day=rng.randint(1, 31),
                day_of_week=rng.randint(1, 7),
                airline=airline,
                flight_number=rng.randrange(60),
                origin_airport=origin,
                destination_airport=destination,
                scheduled_departure=hour * 100 + rng.randrange(60),
                scheduled_arrival=(hour + 2) % 24 * 100,
                scheduled_time=float(rng.randrange(40, 300, 10)),
                distance=rng.randrange(100, 2500, 50),
                departure_delay=float(round(delay + rng.gauss(0, 10))),
                arrival_delay=delay,
                airline_delay=delay if delay >= 15 else None,
                weather_delay=rng.choice([0.0, 7.0]) if delay >= 15 else None,
            )
        )
    return flights


def with_dirty_data(flights: list[dict], seed: int = 2) -> list[dict]:
    """Copy the flights, randomly inject nulls, edge-case values and duplicates, and assign non-sequential row IDs."""
    rng = random.Random(seed)
    rows = [dict(row) for row in flights]
    for row in rows:
        for column in row:
            if rng.random() < 0.004:
                row[column] = None
            elif column in _EDGE_CASE_VALUES and rng.random() < 0.012:
                row[column] = rng.choice(_EDGE_CASE_VALUES[column])
        if row["cancelled"] == 1:
            row["cancellation_reason"] = rng.choice(
                [*_EDGE_CASE_VALUES["cancellation_reason"], None]
            )
    rows += rng.choices(rows[:30], k=len(rows) // 100)
    row_ids = rng.sample(range(-(2**40), 2**61), len(rows))
    return [row | {"row_id": row_id} for row, row_id in zip(rows, row_ids)]


def csv_line(values, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def flight_line(**overrides) -> str:
    return csv_line(flight(**overrides).values())


# Synthetic lines, in order: seven valid, two blank, two with too many fields, then invalid numeric values.
EDGE_CASE_FLIGHT_LINES = [
    flight_line(),
    flight_line(),
    csv_line(flight(tail_number='a "b", c\\').values(), csv.QUOTE_ALL),
    flight_line(
        scheduled_departure="0005", arrival_delay="-012.50", origin_airport="00721"
    ),
    flight_line(
        airline="NA",
        distance="N/A",
        taxi_in="NaN",
        taxi_out="NULL",
        tail_number=" null",
    ),
    flight_line(distance=2**63 - 1, flight_number="0" * 30 + "7", arrival_delay=16),
    "2024,1,2,3,A1",
    "",
    "   ",
    flight_line() + ",",
    "," * 30_000,
    FLIGHT_HEADER,
    *[
        flight_line(distance=value)
        for value in (2**63, "12.0", "+5", " 5", "1,204", "٣", "5 ")
    ],
    *[
        flight_line(arrival_delay=value)
        for value in ("12 min", "1e3", ".5", "5.", "nan", "9" * 400)
    ],
]
_FLIGHT_FILES = {
    "odd.csv": [FLIGHT_HEADER, *EDGE_CASE_FLIGHT_LINES],
    "only_a_header.csv": [FLIGHT_HEADER],
    "no_header": [flight_line()] * 3,
}
_LOOKUP_FILES = {
    "airlines.csv": [
        "CODE,NAME",
        "A1,Alpha",
        "A1,Alpha",
        'A1,"Old, Alpha"',
        "NA,x",
        ",y",
        "B2",
        "B2,a,b",
    ],
    "airports.csv": [
        "",
        "HUB,Hub",
        "HUB,Hub,,,,,",
        "Q,q,,,,0,1",
        "Q,q,,,,-0.0,1.0",
        "DDD",
        "DDD,d,,,,4°N,1",
    ],
    "notes.csv": ["NOTE", "A1", "A1"],
}


def edge_case_tables() -> dict[str, list[dict]]:
    """Build all six tables with skewed and dirty data."""
    upcoming_flights = random_flights(500, seed=3)
    for row in upcoming_flights[::20]:
        row["airline"] = "NEW"
    return {
        "flights": with_dirty_data(random_flights(6000)),
        "upcoming_flights": [*with_dirty_data(upcoming_flights, seed=4), {"row_id": 0}],
        "airlines": AIRLINES,
        "airports": AIRPORTS,
        "flight_lines": _line_rows(_FLIGHT_FILES),
        "reference_lines": _line_rows(_LOOKUP_FILES),
    }


def write_parquet(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, TABLE_SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all six tables as Parquet; omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_csv(path: Path, rows: list[dict]) -> str:
    """Write rows to a CSV file with an uppercase header."""
    return write_lines(
        path, [",".join(rows[0]).upper(), *[csv_line(row.values()) for row in rows]]
    )


def _line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
