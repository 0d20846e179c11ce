"""Queries for cancellations, diversions and delay causes."""

from pyspark.sql import DataFrame, SparkSession

from airlag.conventions import DELAY_CAUSES
from airlag.operators import disruptions
from airlag.queries import sql_parts as sql
from airlag.sources.tables import read_table, read_tables


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled flights by reason."""
    return disruptions.cancellation_summary(read_table(spark, data_dir, "flights"))


CANCELLATION_SUMMARY_SQL = """
SELECT cancellation_reason AS reason, count(*) AS flights FROM flights WHERE cancelled = 1 GROUP BY ALL"""


def delay_cause_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay in minutes for each of the five delay causes."""
    return disruptions.delay_cause_summary(read_table(spark, data_dir, "flights"))


DELAY_CAUSE_SUMMARY_SQL = f"""
SELECT name AS cause, count(value) AS flights, avg(value) AS avg_minutes
FROM ({sql.unpivot("flights", DELAY_CAUSES, "DOUBLE")}) GROUP BY ALL
UNION ALL
SELECT unnest({list(DELAY_CAUSES)}), 0, NULL WHERE NOT EXISTS (FROM flights)"""


def airline_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay minutes by airline and delay cause."""
    return disruptions.airline_cause_breakdown(read_table(spark, data_dir, "flights"))


AIRLINE_CAUSE_BREAKDOWN_SQL = f"""
SELECT *, total_minutes / nullif(sum(total_minutes) OVER (PARTITION BY airline), 0) AS share
FROM (SELECT airline, name AS cause, count(value) AS flights, coalesce(sum(value), 0) AS total_minutes,
          avg(value) AS avg_minutes
      FROM ({sql.unpivot("flights", DELAY_CAUSES, "DOUBLE", "airline")})
      WHERE airline IS NOT NULL GROUP BY ALL)"""


def airport_disruption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile origin airports, using all scheduled flights to include cancellations and diversions."""
    return disruptions.airport_disruption_profile(
        *read_tables(spark, data_dir, "flights", "airports")
    )


AIRPORT_DISRUPTION_PROFILE_SQL = """
WITH reasons AS (
    SELECT origin_airport, cancellation_reason AS reason
    FROM flights WHERE cancelled = 1 AND cancellation_reason IS NOT NULL GROUP BY origin_airport, reason
    QUALIFY row_number() OVER (PARTITION BY origin_airport ORDER BY count(*) DESC, reason) = 1)
SELECT origin_airport, airport AS airport_name, count(*) AS total_flights,
    count(DISTINCT destination_airport) AS destinations_served,
    coalesce(avg(cancelled), 0) AS cancelled_rate, coalesce(avg(diverted), 0) AS diverted_rate,
    coalesce(avg(arrival_delay), 0) AS avg_arrival_delay,
    count(*) FILTER (arrival_delay > 15) / count(*) AS delayed_rate, reason AS top_cancellation_reason
FROM flights LEFT JOIN reasons USING (origin_airport) LEFT JOIN airports ON iata_code = origin_airport
WHERE origin_airport IS NOT NULL GROUP BY ALL"""


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cancellation, diversion and arrival delay metrics per airline, with exact percentiles."""
    return disruptions.airline_monthly_scorecard(
        *read_tables(spark, data_dir, "flights", "airlines")
    )


AIRLINE_MONTHLY_SCORECARD_SQL = """
SELECT f.airline, year, month, carrier.airline AS airline_name, count(*) AS flights,
    avg(cancelled) AS cancelled_rate, avg(diverted) AS diverted_rate, count(delay) AS completed_flights,
    avg((delay > 15)::INT) AS delayed_rate, avg(delay) AS avg_arrival_delay,
    quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.95) AS p95_delay
FROM (SELECT *, if(cancelled <> 0 OR diverted <> 0, NULL, arrival_delay) AS delay FROM flights) f
LEFT JOIN airlines carrier ON iata_code = f.airline
WHERE f.airline IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL"""
