"""Common table expressions and SQL fragments shared by the queries."""

from pyspark.sql.types import StructType

COMPLETED = """completed AS (
    SELECT * FROM flights
    WHERE coalesce(cancelled, 0) = 0 AND coalesce(diverted, 0) = 0 AND arrival_delay IS NOT NULL)"""


def with_schedule_features(table: str) -> str:
    """Build a SELECT that adds route, minutes since midnight, departure period and distance category."""
    minutes_exprs = ", ".join(
        f"""CASE WHEN {time_col} = 2400 THEN 0
                 WHEN {time_col} BETWEEN 0 AND 2359 AND {time_col} % 100 < 60
                 THEN {time_col} // 100 * 60 + {time_col} % 100
            END::DOUBLE AS {time_col}_minutes"""
        for time_col in ("scheduled_departure", "scheduled_arrival")
    )
    return f"""
        SELECT *, origin_airport || '-' || destination_airport AS route, {minutes_exprs},
            CASE WHEN scheduled_departure_minutes IS NULL THEN 'desconhecido'
                 WHEN scheduled_departure_minutes < 360 THEN 'madrugada'
                 WHEN scheduled_departure_minutes < 720 THEN 'manha'
                 WHEN scheduled_departure_minutes < 1080 THEN 'tarde' ELSE 'noite' END AS departure_period,
            CASE WHEN distance > 1500 THEN 'longa' WHEN distance > 500 THEN 'media'
                 WHEN distance IS NOT NULL THEN 'curta' END AS distance_category
        FROM {table}"""


def with_lookups(table: str) -> str:
    """Build a SELECT that left-joins the airline name and the origin and destination airport details."""
    airport_columns = ", ".join(
        f"""{role}.airport AS {role}_airport_name, {role}.city AS {role}_city, {role}.state AS {role}_state,
            {role}.country AS {role}_country, {role}.latitude AS {role}_latitude,
            {role}.longitude AS {role}_longitude"""
        for role in ("origin", "destination")
    )
    return f"""
        SELECT f.*, carrier.airline AS airline_name, {airport_columns}
        FROM {table} f
        LEFT JOIN airlines carrier ON carrier.iata_code = f.airline
        LEFT JOIN airports origin ON origin.iata_code = f.origin_airport
        LEFT JOIN airports destination ON destination.iata_code = f.destination_airport"""


MODELING_ROWS = f"""{COMPLETED},
modeling_rows AS (
    SELECT *, (arrival_delay > 15)::INT AS is_delayed FROM ({with_schedule_features("completed")})
    WHERE COLUMNS(['month', 'day', 'day_of_week', 'airline', 'route', 'scheduled_time', 'distance',
                   'scheduled_departure_minutes', 'scheduled_arrival_minutes']) IS NOT NULL)"""

ROUTE_TRAFFIC = """route_traffic AS (
    SELECT *, quantile_cont(flights, 0.75) OVER () AS cutoff,
        CASE WHEN flights >= cutoff THEN 'sim' ELSE 'nao' END AS is_busy_route
    FROM (SELECT origin_airport || '-' || destination_airport AS route, count(*) AS flights
          FROM completed GROUP BY route HAVING route IS NOT NULL))"""

MODELING_TABLE = f"""{MODELING_ROWS}, {ROUTE_TRAFFIC},
modeling_table AS (SELECT m.*, is_busy_route FROM modeling_rows m JOIN route_traffic USING (route))"""

UPCOMING = f"""upcoming AS (
    SELECT planned.*, coalesce(is_busy_route, 'nao') AS is_busy_route
    FROM ({with_schedule_features("upcoming_flights")}) planned LEFT JOIN route_traffic USING (route))"""


def percentile_rank(column: str, *partition_by: str) -> str:
    """Build a percentile rank expression: the rank, with ties averaged, divided by the partition size."""
    partition = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    ties = f"count(*) OVER (PARTITION BY {', '.join([*partition_by, column])})"
    return f"((rank() OVER ({partition} ORDER BY {column}) + ({ties} - 1) / 2) / count(*) OVER ({partition}))"


# ROC AUC from the percentile ranks of the scores, using the Mann-Whitney rank sum.
RANK_SUM_AUC = """
    (sum(score_rank * is_delayed) * count(is_delayed) - sum(is_delayed) * (sum(is_delayed) + 1) / 2)
    / nullif(sum(is_delayed) * sum(1 - is_delayed), 0)"""


def criticality(*partition_by: str) -> str:
    """Build an expression that multiplies the percentile ranks of ``flights`` and ``delayed_rate``."""
    return f"{percentile_rank('flights', *partition_by)} * {percentile_rank('delayed_rate', *partition_by)}"


def unpivot(
    table: str, columns: tuple[str, ...], sql_type: str, *id_columns: str
) -> str:
    """Build a SELECT that unpivots ``columns`` into ``name`` and ``value`` rows, keeping nulls."""
    id_exprs = "".join(f"{name}, " for name in id_columns)
    return " UNION ALL ".join(
        f"SELECT {id_exprs}'{name}' AS name, {name}::{sql_type} AS value FROM {table}"
        for name in columns
    )


def parsed_lines(lines_table: str, schema: StructType) -> str:
    """Build a SELECT that splits each CSV line, casts and validates its fields, and assigns a ``verdict``."""
    patterns = {"bigint": "-?[0-9]+", "double": r"-?[0-9]+(\.[0-9]+)?"}
    cast_exprs, malformed_checks = [], []
    for position, field in enumerate(schema, start=1):
        text = f"fields[{position}]"
        sql_type = field.dataType.simpleString()
        cast_exprs.append(f"try_cast({text} AS {sql_type}) AS {field.name}")
        in_range = f"coalesce(isfinite(try_cast({text} AS {sql_type})), false)"
        is_valid = (
            f"{text} SIMILAR TO '{patterns[sql_type]}' AND {in_range}"
            if sql_type in patterns
            else "true"
        )
        malformed_checks.append(f"{text} IS NOT NULL AND NOT ({is_valid})")
    return f"""
        SELECT file_name, line_no, fields, len(fields) AS field_count, {", ".join(cast_exprs)},
            [{", ".join(malformed_checks)}] AS malformed,
            CASE WHEN line_no = 1 OR trim(line, ' ') = '' THEN 'skipped'
                 WHEN len(fields) > {len(schema)} THEN 'overlong'
                 WHEN list_contains(malformed, true) THEN 'bad_number' ELSE 'accepted' END AS verdict
        FROM (
            SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw,
                [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS unquoted,
                [if(f IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, f) FOR f IN unquoted] AS fields
            FROM {lines_table})"""


def accepted_lookup_rows(file_name: str, schema: StructType) -> str:
    """Build a SELECT of the accepted, typed rows of one file in ``reference_lines``."""
    return f"""SELECT {", ".join(schema.names)} FROM ({parsed_lines("reference_lines", schema)})
               WHERE file_name = '{file_name}' AND verdict = 'accepted'"""
