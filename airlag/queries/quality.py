"""Data quality checks and profiling for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airlag.operators import distribution, enrichment, preparation, quality
from airlag.operators.selection import top_n_by_score
from airlag.plans.validation import validate
from airlag.queries import sql_parts as sql
from airlag.sources import csv_lines, schemas
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_table, read_tables

_INPUTS = {
    "airlines": schemas.AIRLINES,
    "airports": schemas.AIRPORTS,
    "flights": schemas.FLIGHTS,
}


def _input_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(zip(_INPUTS, read_tables(spark, data_dir, *_INPUTS)))


def validation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write data quality reports; return each input table's size, duplicates, nulls and disruption rates."""
    output = OutputFolder.given_or_new(spark, output_dir, "validation")
    return validate(_input_tables(spark, data_dir), output).summary


VALIDATION_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, {len(schema)} AS column_count,
            '{",".join(schema.names)}' AS column_names,
            count(*) - count(DISTINCT ({", ".join(schema.names)})) AS duplicate_rows,
            {" + ".join(f"count(*) - count({name})" for name in schema.names)} AS missing_cells,
            {"avg(cancelled)" if table == "flights" else "NULL"} AS cancelled_rate,
            {"avg(diverted)" if table == "flights" else "NULL"} AS diverted_rate
        FROM {table}"""
    for table, schema in _INPUTS.items()
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of every input column."""
    airlines_profile, airports_profile, flights_profile = (
        quality.column_profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in _input_tables(spark, data_dir).items()
    )
    return airlines_profile.union(airports_profile).union(flights_profile)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
            '{field.dataType.simpleString()}' AS dtype, count(*) - count({field.name}) AS missing,
            round_even(100000 * missing / nullif(count(*), 0), 0) / 1000 AS missing_pct,
            count(DISTINCT {field.name}) AS unique_values
        FROM {table}""" for table, schema in _INPUTS.items() for field in schema
)


def top_missing_columns(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the flight columns with the highest null rates."""
    profile = quality.column_profile(read_table(spark, data_dir, "flights"))
    return top_n_by_score(profile.drop("dtype"), count, "missing_pct", "column_name")


TOP_MISSING_COLUMNS_SQL = f"""
SELECT (row_number() OVER (ORDER BY missing_pct DESC, column_name))::INT AS place,
    column_name, missing, missing_pct, unique_values
FROM ({COLUMN_PROFILE_SQL}) WHERE table_name = 'flights' QUALIFY place <= 20"""


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly null and approximate distinct counts per flight column to detect data drift."""
    return quality.approx_column_profile(
        read_table(spark, data_dir, "flights"), by="month"
    )


def arrival_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact percentiles of non-null arrival delays."""
    return distribution.describe(
        read_table(spark, data_dir, "flights"), "arrival_delay"
    )


ARRIVAL_DELAY_DISTRIBUTION_SQL = """
SELECT
    unnest(['count', 'mean', 'std', 'min', 'max',
            '1%', '5%', '25%', '50%', '75%', '95%', '99%']) AS statistic,
    unnest([count(x), avg(x), stddev_samp(x), min(x), max(x)]
           || coalesce(quantile_cont(x, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]), [])) AS arrival_delay
FROM (SELECT arrival_delay AS x FROM flights)"""


def missing_value_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate and null-handling strategy for each column of the enriched flights."""
    return quality.missing_value_strategy(
        enrichment.enrich(**_input_tables(spark, data_dir))
    )


MISSING_VALUE_STRATEGY_SQL = f"""
SELECT column_name, missing_pct,
    CASE WHEN column_name = 'arrival_delay' THEN 'target'
         WHEN column_name IN ('cancellation_reason', 'air_system_delay', 'security_delay', 'airline_delay',
                              'late_aircraft_delay', 'weather_delay') THEN 'exploration_only'
         ELSE 'impute_or_drop' END AS strategy
FROM (SELECT avg((COLUMNS(* EXCLUDE row_id) IS NULL)::INT) FROM ({sql.with_lookups("flights")}))
UNPIVOT INCLUDE NULLS (missing_pct FOR column_name IN (COLUMNS(*)))"""


def repeated_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate flight records with their occurrence counts and first and last row IDs."""
    key_columns = ("year", "month", "day", "airline", "flight_number", "origin_airport")
    duplicates = quality.repeated_rows(read_table(spark, data_dir, "flights"))
    return duplicates.select("first_row_id", "last_row_id", "copies", *key_columns)


REPEATED_FLIGHT_ROWS_SQL = f"""
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies,
    year, month, day, airline, flight_number, origin_airport
FROM flights GROUP BY {", ".join(schemas.FLIGHTS.names)} HAVING copies > 1"""


def modeling_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all flights by month and outcome: retained for modeling, or the reason for exclusion."""
    return preparation.modeling_funnel(read_table(spark, data_dir, "flights"))


MODELING_FUNNEL_SQL = f"""
SELECT month,
    CASE WHEN cancelled <> 0 THEN 'cancelled' WHEN diverted <> 0 THEN 'diverted'
         WHEN arrival_delay IS NULL THEN 'no_arrival_delay'
         WHEN scheduled_departure_minutes IS NULL OR scheduled_arrival_minutes IS NULL THEN 'bad_clock'
         WHEN month IS NULL OR day IS NULL OR day_of_week IS NULL OR airline IS NULL OR route IS NULL
              OR scheduled_time IS NULL OR distance IS NULL THEN 'missing_feature'
         ELSE 'modeled' END AS outcome,
    count(*) AS flights, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM ({sql.with_schedule_features("flights")}) GROUP BY month, outcome"""


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline and airport codes missing from the lookup tables, with flight counts and month ranges."""
    return enrichment.unmatched_codes(**_input_tables(spark, data_dir))


UNMATCHED_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{role}' AS code_role, f.{column} AS code, count(*) AS flights,
            count(*) / (SELECT count(*) FROM flights) AS share,
            min(month) AS first_month, max(month) AS last_month
        FROM flights f ANTI JOIN {table} ON iata_code = f.{column} GROUP BY code"""
    for role, column, table in [
        ("airline", "airline", "airlines"),
        ("origin", "origin_airport", "airports"),
        ("destination", "destination_airport", "airports"),
    ]
)


def flight_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines in each raw flight file, with rejections broken down by reason."""
    return csv_lines.audit_lines(
        read_table(spark, data_dir, "flight_lines"), schemas.FLIGHTS
    )


FLIGHT_CSV_AUDIT_SQL = f"""
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (verdict = 'skipped') AS skipped_lines,
    count(*) FILTER (verdict = 'overlong') AS overlong_lines,
    count(*) FILTER (verdict = 'bad_number') AS bad_number_lines,
    count(*) FILTER (verdict = 'accepted') AS accepted_lines,
    count(*) FILTER (verdict = 'accepted' AND field_count < 31) AS short_lines
FROM ({sql.parsed_lines("flight_lines", schemas.FLIGHTS)}) GROUP BY file_name"""


def malformed_flight_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed numeric fields in the raw flight data by file, line and column for upstream correction."""
    return csv_lines.malformed_fields(
        read_table(spark, data_dir, "flight_lines"), schemas.FLIGHTS
    )


MALFORMED_FLIGHT_FIELDS_SQL = f"""
SELECT file_name, line_no, {schemas.FLIGHTS.names}[position] AS column_name, fields[position] AS text
FROM (SELECT *, unnest(malformed) AS is_malformed, generate_subscripts(malformed, 1) AS position
      FROM ({sql.parsed_lines("flight_lines", schemas.FLIGHTS)}) WHERE verdict = 'bad_number')
WHERE is_malformed"""


def reference_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in incoming lookup files and count the flights each would fan out in a join."""
    lines, flights = read_tables(spark, data_dir, "reference_lines", "flights")
    incoming_lookups = {
        name: csv_lines.accepted_rows(
            lines.filter(col("file_name") == f"{name}.csv"), _INPUTS[name]
        )
        for name in ("airlines", "airports")
    }
    return enrichment.repeated_codes(flights, **incoming_lookups)


_CODE_MATCH_CONDITIONS = {
    "airlines": "airline IS NOT DISTINCT FROM iata_code",
    "airports": """origin_airport IS NOT DISTINCT FROM iata_code
                   OR destination_airport IS NOT DISTINCT FROM iata_code""",
}
REPEATED_CODES_SQL = " UNION ALL ".join(
    f"""SELECT *, (SELECT count(*) FROM flights WHERE {match_condition}) AS flights_affected
        FROM (SELECT '{table}' AS table_name, iata_code, count(*) AS copies, count(DISTINCT entry) AS versions
              FROM ({sql.accepted_lookup_rows(f"{table}.csv", _INPUTS[table])}) entry
              GROUP BY iata_code HAVING copies > 1)"""
    for table, match_condition in _CODE_MATCH_CONDITIONS.items()
)
