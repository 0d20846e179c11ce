"""Delay queries by airline, airport, route and time period."""

from pyspark.sql import DataFrame, SparkSession

from airlag.conventions import MIN_FLIGHTS
from airlag.operators import criticality, delays, distribution, traffic
from airlag.operators.preparation import completed_flights, modeling_rows
from airlag.plans.exploration import explore_delays
from airlag.queries import sql_parts as sql
from airlag.queries.inputs import read_modeling_rows
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_table, read_tables

_DELAY_METRICS = "count(*) AS flights, avg(arrival_delay) AS avg_arrival_delay, avg(is_delayed) AS delayed_rate"


def airline_delays(
    spark: SparkSession, data_dir: str, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return the flight count, mean arrival delay and delay rate per airline."""
    return delays.airline_delays(read_modeling_rows(spark, data_dir), min_flights)


AIRLINE_DELAYS_SQL = f"""
WITH {sql.MODELING_ROWS}
SELECT airline, {_DELAY_METRICS} FROM modeling_rows GROUP BY airline HAVING count(*) >= 1000"""


def route_summary(
    spark: SparkSession, data_dir: str, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Aggregate traffic, delay and distance per directed route with at least ``min_flights`` flights."""
    return delays.route_summary(read_modeling_rows(spark, data_dir), min_flights)


ROUTE_SUMMARY_SQL = f"""
WITH {sql.MODELING_ROWS}
SELECT route, {_DELAY_METRICS}, avg(distance) AS avg_distance
FROM modeling_rows GROUP BY route HAVING count(*) >= 1000"""


def airport_criticality(
    spark: SparkSession, data_dir: str, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Compute each origin airport's criticality score from its traffic volume and delay rate."""
    return criticality.airport_criticality(
        read_modeling_rows(spark, data_dir), min_flights
    )


AIRPORT_CRITICALITY_SQL = f"""
WITH {sql.MODELING_ROWS}
SELECT *, {sql.criticality()} AS criticality_score
FROM (SELECT origin_airport, {_DELAY_METRICS}, count(DISTINCT destination_airport) AS destinations
      FROM modeling_rows GROUP BY origin_airport HAVING count(*) >= 1000)"""


def monthly_airport_criticality(
    spark: SparkSession, data_dir: str, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Compute monthly criticality scores for origin airports with at least ``min_flights`` total flights."""
    return criticality.monthly_airport_criticality(
        read_modeling_rows(spark, data_dir), min_flights
    )


MONTHLY_AIRPORT_CRITICALITY_SQL = f"""
WITH {sql.MODELING_ROWS},
large AS (SELECT origin_airport FROM modeling_rows GROUP BY ALL HAVING count(*) >= 1000)
SELECT *, {sql.criticality("month")} AS criticality_score
FROM (SELECT month, origin_airport, count(*) AS flights, avg(is_delayed) AS delayed_rate
      FROM modeling_rows SEMI JOIN large USING (origin_airport) GROUP BY ALL)"""


def route_criticality(
    spark: SparkSession, data_dir: str, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return each route's criticality score and the airline with the most delayed flights on it."""
    return criticality.route_criticality(
        read_modeling_rows(spark, data_dir), min_flights
    )


ROUTE_CRITICALITY_SQL = f"""
WITH {sql.MODELING_ROWS},
routes AS (SELECT route, {_DELAY_METRICS} FROM modeling_rows GROUP BY route HAVING count(*) >= 1000),
culprits AS (
    SELECT route, airline AS top_airline, sum(is_delayed)::BIGINT AS top_airline_delayed
    FROM modeling_rows GROUP BY route, airline
    QUALIFY row_number() OVER (PARTITION BY route ORDER BY top_airline_delayed DESC, airline) = 1)
SELECT route, flights, delayed_rate, {sql.criticality()} AS criticality_score,
    top_airline, top_airline_delayed
FROM routes JOIN culprits USING (route)"""


def delay_exploration_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_flights: int = MIN_FLIGHTS,
) -> DataFrame:
    """Write all delay, cancellation and time reports; return the worst airlines, airports and routes."""
    flights = read_table(spark, data_dir, "flights")
    output = OutputFolder.given_or_new(spark, output_dir, "exploration")
    return explore_delays(flights, modeling_rows(flights), output, min_flights).worst()


WORST_DELAYS_SQL = " UNION ALL ".join(
    f"""SELECT '{ranking}' AS ranking,
            (row_number() OVER (ORDER BY round({score_col}, 12) DESC, {key_col}))::INT AS place,
            {key_col} AS item, {score_col} AS score, flights, avg_arrival_delay, delayed_rate
        FROM ({summary_sql}) QUALIFY place <= {top_n}"""
    for ranking, summary_sql, key_col, score_col, top_n in [
        ("airline", AIRLINE_DELAYS_SQL, "airline", "avg_arrival_delay", 15),
        ("airport", AIRPORT_CRITICALITY_SQL, "origin_airport", "criticality_score", 20),
        ("route", ROUTE_SUMMARY_SQL, "route", "delayed_rate", 15),
    ]
)


def busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's completed flight count, the busy-route threshold and the busy-route flag."""
    return traffic.flag_busy_routes(
        traffic.route_traffic(completed_flights(read_table(spark, data_dir, "flights")))
    )


BUSY_ROUTES_SQL = (
    f"WITH {sql.COMPLETED}, {sql.ROUTE_TRAFFIC} SELECT * FROM route_traffic"
)


def state_delay_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and delay by origin and destination state."""
    flights, airports = read_tables(spark, data_dir, "flights", "airports")
    return delays.state_flows(modeling_rows(flights), airports)


STATE_DELAY_FLOWS_SQL = f"""
WITH {sql.MODELING_ROWS}
SELECT origin_state, destination_state, count(*) AS flights,
    count(DISTINCT (origin_airport, destination_airport)) AS routes,
    avg(arrival_delay) AS avg_arrival_delay, avg(is_delayed) AS delayed_rate, avg(distance) AS avg_distance
FROM ({sql.with_lookups("modeling_rows")}) GROUP BY ALL"""


def time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay rate by month, by day of week and by departure period."""
    return delays.time_patterns(read_modeling_rows(spark, data_dir))


TIME_PATTERNS_SQL = f"""
WITH {sql.MODELING_ROWS}
SELECT name AS dimension, value AS bucket, count(*) AS flights, avg(is_delayed) AS delayed_rate
FROM ({sql.unpivot("modeling_rows", delays.TIME_DIMENSIONS, "VARCHAR", "is_delayed")}) GROUP BY ALL"""


def delay_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of delay metrics over airline, month, day of week and departure period."""
    return delays.delay_cube(read_modeling_rows(spark, data_dir))


DELAY_RATE_CUBE_SQL = f"""
WITH {sql.MODELING_ROWS}
SELECT airline, month, day_of_week, departure_period,
    count(*) AS flights, avg(is_delayed) AS delayed_rate, avg(arrival_delay) AS avg_arrival_delay
FROM modeling_rows GROUP BY CUBE (airline, month, day_of_week, departure_period) HAVING count(*) > 0"""

_CLAMPED = f"""{sql.MODELING_ROWS},
clamped AS (SELECT least(greatest(arrival_delay, -60), 240) AS x FROM modeling_rows)"""


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of arrival delays in 80 equal-width bins, with outliers clamped."""
    return distribution.DelayChart.of(read_modeling_rows(spark, data_dir)).histogram()


DELAY_HISTOGRAM_SQL = f"""
WITH {_CLAMPED},
extent AS (
    SELECT if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, max(x) + margin AS high
    FROM clamped HAVING count(*) > 0),
bins AS (
    SELECT bin::INT AS bin, low + (high - low) * (bin - 1) / 80 AS bin_start,
        low + (high - low) * bin / 80 AS bin_end
    FROM (SELECT *, unnest(range(1, 81)) AS bin FROM extent))
SELECT *, (SELECT count(*) FROM clamped WHERE x >= bin_start AND (x < bin_end OR bin = 80)) AS flights
FROM bins"""


def delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Gaussian kernel density estimate of arrival delays to overlay on the histogram."""
    return distribution.DelayChart.of(read_modeling_rows(spark, data_dir)).density()


DELAY_DENSITY_SQL = f"""
WITH {_CLAMPED},
measured AS (
    SELECT x, min(x) OVER () AS low, max(x) OVER () - low AS span,
        stddev_samp(x) OVER () * pow(count(*) OVER (), -0.2) AS bandwidth
    FROM clamped),
grid AS (SELECT *, unnest(range(1, 201)) AS point FROM measured WHERE span > 0),
terms AS (SELECT *, low + span * (point - 1) / 199 AS delay_minutes FROM grid)
SELECT point::INT AS point, delay_minutes,
    avg(exp(-pow((delay_minutes - x) / bandwidth, 2) / 2) / bandwidth) / sqrt(2 * pi()) AS density,
    density * count(*) * span / 80 AS scaled_flights
FROM terms GROUP BY point, delay_minutes, span"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate arrival delay percentiles per origin airport, within a rank error of 0.1%."""
    return distribution.approx_delay_quantiles(
        read_table(spark, data_dir, "flights"), "origin_airport"
    )
