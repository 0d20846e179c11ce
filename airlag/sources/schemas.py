"""Schemas of the input files, with columns in file order."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from airlag.conventions import ROW_ID

_WHOLE = LongType()
_REAL = DoubleType()
_TEXT = StringType()


def _schema(**dtypes: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in dtypes.items()])


AIRLINES = _schema(iata_code=_TEXT, airline=_TEXT)

AIRPORTS = _schema(
    iata_code=_TEXT,
    airport=_TEXT,
    city=_TEXT,
    state=_TEXT,
    country=_TEXT,
    latitude=_REAL,
    longitude=_REAL,
)

FLIGHTS = _schema(
    year=_WHOLE,
    month=_WHOLE,
    day=_WHOLE,
    day_of_week=_WHOLE,
    airline=_TEXT,
    flight_number=_WHOLE,
    tail_number=_TEXT,
    origin_airport=_TEXT,
    destination_airport=_TEXT,
    scheduled_departure=_WHOLE,
    departure_time=_REAL,
    departure_delay=_REAL,
    taxi_out=_REAL,
    wheels_off=_REAL,
    scheduled_time=_REAL,
    elapsed_time=_REAL,
    air_time=_REAL,
    distance=_WHOLE,
    wheels_on=_REAL,
    taxi_in=_REAL,
    scheduled_arrival=_WHOLE,
    arrival_time=_REAL,
    arrival_delay=_REAL,
    diverted=_WHOLE,
    cancelled=_WHOLE,
    cancellation_reason=_TEXT,
    air_system_delay=_REAL,
    security_delay=_REAL,
    airline_delay=_REAL,
    late_aircraft_delay=_REAL,
    weather_delay=_REAL,
)

# Schedule columns that are known before departure.
_PLANNED_COLUMNS = (
    "year",
    "month",
    "day",
    "day_of_week",
    "airline",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
    "scheduled_time",
    "distance",
    "scheduled_arrival",
)

# Loaded tables also have a row ID that records each row's position in the source.
LOADED_FLIGHTS = StructType([StructField(ROW_ID, _WHOLE), *FLIGHTS])
PLANNED_FLIGHTS = StructType(
    [LOADED_FLIGHTS[name] for name in (ROW_ID, *_PLANNED_COLUMNS)]
)
