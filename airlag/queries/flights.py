"""Queries that return one row per flight."""

from pyspark.sql import DataFrame, SparkSession

from airlag.operators import distribution, preparation, selection
from airlag.operators.enrichment import enrich, flight_lookups
from airlag.operators.traffic import BusyRoutes
from airlag.plans.loading import export_csv
from airlag.plans.modeling import build_modeling_table, enrich_and_count
from airlag.queries import sql_parts as sql
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_table, read_tables

_STAR_SCHEMA_TABLES = ("flights", "airlines", "airports")


def first_flights(spark: SparkSession, data_dir: str, limit: int = 50_000) -> DataFrame:
    """Return the first ``limit`` flights, numbered in file order, for a trial run; 0 means no limit."""
    return selection.with_row_number(
        selection.first_rows(read_table(spark, data_dir, "flights"), limit)
    )


FIRST_FLIGHTS_SQL = """
SELECT row_id, row_number() OVER (ORDER BY row_id) AS place, * EXCLUDE row_id
FROM flights QUALIFY place <= 50000"""


def completed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that reached their destination and have a non-null arrival delay."""
    return preparation.completed_flights(read_table(spark, data_dir, "flights"))


COMPLETED_FLIGHTS_SQL = f"WITH {sql.COMPLETED} SELECT * FROM completed"


def enrich_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich every flight with its airline name and both airports' details, and report row counts."""
    output = OutputFolder.given_or_new(spark, output_dir, "enrichment")
    return enrich_and_count(*read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES), output)


ENRICHED_FLIGHTS_SQL = sql.with_lookups("flights")

_EXPORT_CHECK_COLUMNS = (
    "row_id",
    "airline",
    "tail_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
    "arrival_delay",
    "airline_name",
    "origin_airport_name",
    "origin_city",
    "origin_latitude",
    "destination_airport_name",
)


def export_enriched_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compressed: bool = True,
) -> DataFrame:
    """Export all enriched columns as CSV; read back those most prone to round-trip corruption.

    Airline and airport details repeat on every row, so the files are gzipped by default.
    """
    output = OutputFolder.given_or_new(spark, output_dir, "export")
    enriched_df = enrich(*read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES))
    return export_csv(enriched_df, output, "enriched_flights", compressed).select(
        *_EXPORT_CHECK_COLUMNS
    )


EXPORTED_FLIGHTS_SQL = f"""
SELECT row_id, nullif(COLUMNS('^(airline|tail_number|.*_airport)$'), '') AS '\\0',
    scheduled_departure, arrival_delay,
    nullif(COLUMNS('^(airline_name|origin_airport_name|origin_city)$'), '') AS '\\0',
    origin_latitude, nullif(destination_airport_name, '') AS destination_airport_name
FROM ({ENRICHED_FLIGHTS_SQL})"""

_DERIVED_COLUMNS = (
    "route",
    "scheduled_departure_minutes",
    "scheduled_arrival_minutes",
    "departure_period",
    "distance_category",
    "is_delayed",
    "is_busy_route",
)


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return derived columns for all flights, unfiltered. Busy routes are also computed over all flights."""
    flights = read_table(spark, data_dir, "flights")
    labeled_df = preparation.with_label(preparation.with_schedule_features(flights))
    return (
        BusyRoutes.among(flights).flag(labeled_df).select("row_id", *_DERIVED_COLUMNS)
    )


FLIGHT_FEATURES_SQL = f"""
WITH derived AS ({sql.with_schedule_features("flights")}),
traffic AS (SELECT route, count(*) AS size FROM derived WHERE route IS NOT NULL GROUP BY route)
SELECT row_id, {", ".join(_DERIVED_COLUMNS)}
FROM (SELECT *, coalesce(arrival_delay > 15, false)::INT AS is_delayed,
          if(size >= (SELECT quantile_cont(size, 0.75) FROM traffic), 'sim', 'nao') AS is_busy_route
      FROM derived LEFT JOIN traffic USING (route))"""

_MODELING_COLUMNS = (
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
    "route",
    "arrival_delay",
    "is_delayed",
    "airline_name",
    "origin_city",
    "destination_city",
)


def modeling_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the modeling table with all enriched and derived columns; return the main columns."""
    output = OutputFolder.given_or_new(spark, output_dir, "modeling")
    flights, airlines, airports = read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES)
    lookups = flight_lookups(airlines, airports)
    return build_modeling_table(flights, lookups, output).rows.select(
        *_MODELING_COLUMNS
    )


MODELING_TABLE_SQL = f"""
WITH {sql.MODELING_TABLE} SELECT {", ".join(_MODELING_COLUMNS)} FROM ({sql.with_lookups("modeling_table")})"""


def flight_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed flight's arrival delay percentile rank, overall and within its origin airport."""
    return distribution.delay_ranks(completed_flights(spark, data_dir))


FLIGHT_DELAY_RANK_SQL = f"""
WITH {sql.COMPLETED}
SELECT row_id, origin_airport, arrival_delay, {sql.percentile_rank("arrival_delay")} AS overall_rank,
    if(origin_airport IS NULL, NULL, {sql.percentile_rank("arrival_delay", "origin_airport")}) AS origin_rank
FROM completed"""
