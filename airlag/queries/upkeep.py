"""Maintenance jobs and reference SQL for data repair, feature updates, drift monitoring and calibration."""

from pyspark.sql import DataFrame, SparkSession

from airlag.conventions import CATEGORICAL_FEATURES, LABEL, ROW_ID
from airlag.learning.drift import MONITORED_NUMERIC_COLUMNS
from airlag.learning.history import GROUPINGS, HISTORY_COLUMNS
from airlag.plans import upkeep
from airlag.queries import sql_parts as sql
from airlag.queries.inputs import read_modeling_rows, read_modeling_table
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_table, read_tables


def airport_id_repair_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map five-digit airport IDs to IATA codes and return each flight's origin and destination."""
    output = OutputFolder.given_or_new(spark, output_dir, "id-repair")
    repaired_df = upkeep.repair_flights(
        *read_tables(spark, data_dir, "flights", "airports"), output
    )
    airport_columns = (
        "origin_airport",
        "destination_airport",
        "origin_agreement",
        "destination_agreement",
    )
    return repaired_df.select(ROW_ID, *airport_columns)


REPAIRED_AIRPORTS_SQL = """
WITH ends AS (
    SELECT 0 AS role, airline, flight_number, scheduled_departure, origin_airport AS spelling FROM flights
    UNION SELECT 1, airline, flight_number, scheduled_departure, destination_airport FROM flights),
ids AS (SELECT * FROM ends ANTI JOIN airports ON iata_code = spelling WHERE spelling SIMILAR TO '[0-9]{5}'),
codes AS (SELECT * FROM ends SEMI JOIN airports ON iata_code = spelling),
ballots AS (
    SELECT ids.spelling AS id, codes.spelling AS code, count(codes.spelling) AS votes
    FROM ids LEFT JOIN codes USING (role, airline, flight_number, scheduled_departure) GROUP BY ALL),
polls AS (
    SELECT id, max(votes) / greatest(sum(votes), 1) AS agreement,
        if(agreement > 0.5, arg_max(code, votes), NULL) AS winner
    FROM ballots GROUP BY id)
SELECT row_id, coalesce(o.winner, origin_airport) AS origin_airport,
    coalesce(d.winner, destination_airport) AS destination_airport,
    o.agreement AS origin_agreement, d.agreement AS destination_agreement
FROM flights LEFT JOIN polls o ON o.id = origin_airport LEFT JOIN polls d ON d.id = destination_airport"""


def airport_placement_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_fit_month: int = 6,
) -> DataFrame:
    """Cluster and project origin airports through `last_fit_month`; assign later profiles without refitting."""
    output = OutputFolder.given_or_new(spark, output_dir, "placement")
    return upkeep.assign_airport_clusters(
        read_modeling_rows(spark, data_dir), output, last_fit_month
    )


def delay_history_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_training_month: int = 9,
) -> DataFrame:
    """Return each modeling row's carrier, airport and route delay statistics from earlier training days."""
    output = OutputFolder.given_or_new(spark, output_dir, "history")
    history_df = upkeep.build_history_features(
        read_modeling_table(spark, data_dir), output, last_training_month
    )
    return history_df.select(ROW_ID, "split", LABEL, *HISTORY_COLUMNS)


_HISTORY_METRICS = ", ".join(
    f"""count(*) OVER {name}_past AS {name}_flights, avg(is_delayed) OVER {name}_past AS {name}_delayed_rate,
        avg(arrival_delay) OVER {name}_past AS {name}_avg_delay"""
    for name in GROUPINGS
)
_HISTORY_WINDOWS = ", ".join(
    f"{name}_past AS (PARTITION BY {column} ORDER BY era RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)"
    for name, column in GROUPINGS.items()
)
DELAY_HISTORY_SQL = f"""
WITH {sql.MODELING_ROWS}
SELECT row_id, if(month <= 9, 'train', 'test') AS split, is_delayed, {_HISTORY_METRICS}
FROM (SELECT *, dense_rank() OVER (ORDER BY least(month, 10), if(month <= 9, day, 0)) AS era FROM modeling_rows)
WINDOW {_HISTORY_WINDOWS}"""


def drift_monitoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_training_month: int = 9,
) -> DataFrame:
    """Measure monthly feature drift of post-training and upcoming flights against the training baseline."""
    output = OutputFolder.given_or_new(spark, output_dir, "drift")
    upcoming_df = read_table(spark, data_dir, "upcoming_flights")
    return upkeep.monitor_drift(
        read_modeling_table(spark, data_dir), upcoming_df, output, last_training_month
    )


def _drift_statement(columns: tuple[str, ...], kind: str, metric_expr: str) -> str:
    upcoming_columns = tuple(
        name for name in columns if name not in ("arrival_delay", LABEL)
    )
    return f"""(
    WITH flown AS ({sql.unpivot("modeling_table", columns, kind, "month")}),
    watched AS (
        SELECT 'flights' AS source, * FROM flown WHERE month > 9
        UNION ALL SELECT 'upcoming_flights', * FROM ({sql.unpivot("upcoming", upcoming_columns, kind, "month")})),
    sides AS (
        SELECT source, month, name, value, count(*) AS seen, count(value) AS known, 0 AS base
        FROM watched GROUP BY ALL
        UNION ALL SELECT source, month, name, value, 0, 0, base
        FROM (SELECT DISTINCT source, month, name FROM watched)
        JOIN (SELECT name, value, count(value) AS base FROM flown WHERE month <= 9 GROUP BY ALL) USING (name)),
    shares AS (
        SELECT source, month, name, value, sum(seen) AS all_rows, sum(seen - known) AS null_rows,
            sum(known) / nullif(sum(sum(known)) OVER whole, 0)
            - sum(base) / nullif(sum(sum(base)) OVER whole, 0) AS gap
        FROM sides GROUP BY source, month, name, value WINDOW whole AS (PARTITION BY source, month, name))
    SELECT source, month, name AS feature, sum(all_rows)::BIGINT AS flights,
        sum(null_rows)::BIGINT AS missing, {metric_expr} AS drift
    FROM (SELECT *, sum(gap) OVER (PARTITION BY source, month, name ORDER BY value) AS gap_so_far FROM shares)
    GROUP BY ALL)"""


FEATURE_DRIFT_SQL = f"""
WITH {sql.MODELING_TABLE}, {sql.UPCOMING}
{_drift_statement(MONITORED_NUMERIC_COLUMNS, "DOUBLE", "max(abs(gap_so_far))")}
UNION ALL {_drift_statement(CATEGORICAL_FEATURES, "VARCHAR", "sum(abs(gap)) / 2")}"""


def probability_correction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each modeling row's class-balanced logistic regression score and calibrated probability."""
    output = OutputFolder.given_or_new(spark, output_dir, "correction")
    return upkeep.calibrate_probabilities(read_modeling_table(spark, data_dir), output)
