"""End-to-end tests for the batch jobs and CLI."""

import json
from pathlib import Path

import pytest
from airlag.queries import delays, flights, models, quality
from tests.sample_data import AIRLINES, AIRPORTS, write_csv
from tests.support import (
    assert_matches_sql,
    collect_column,
    read_report,
    collect_tuples,
)

STUDY_REPORTS = {
    "airlines_missing",
    "airports_missing",
    "flights_missing",
    "arrival_delay_distribution",
    "missing_value_strategy",
    "airport_criticality",
    "route_summary",
    "cancellation_summary",
    "delay_cause_summary",
    "supervised_metrics",
    "random_forest_feature_importance",
    "cluster_k_metrics",
    "airport_clusters",
    "cluster_profiles",
}


def list_dir_names(directory: str) -> set[str]:
    return {path.name for path in Path(directory).iterdir()}


def write_study_input(
    input_dir: Path, rows: list[dict], airlines: list[dict] = AIRLINES
) -> str:
    write_csv(input_dir / "airlines.csv", airlines)
    write_csv(
        input_dir / "airports.csv", [row | {"airport": "Field"} for row in AIRPORTS]
    )
    if rows:
        write_csv(input_dir / "flights.csv", rows)
    return str(input_dir)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_validation_reports_match_reference_sql(
    spark, request, output, tight_limits, tables
):
    data_dir = request.getfixturevalue(tables)
    summary_df = quality.validation_job(spark, data_dir, output.root)
    assert_matches_sql(summary_df, quality.VALIDATION_SUMMARY_SQL, data_dir)
    reported_tables = [
        row["table_name"] for row in read_report(output.path("summaries/validation"))
    ]
    assert (
        reported_tables
        == collect_column(summary_df, "table_name")
        == ["airlines", "airports", "flights"]
    )

    schema = "column_name string, dtype string, missing bigint, missing_pct double, unique_values bigint"
    for name, column_names in collect_tuples(
        summary_df.select("table_name", "column_names")
    ):
        path = output.path(f"reports/{name}_missing")
        sql = f"SELECT * EXCLUDE table_name FROM ({quality.COLUMN_PROFILE_SQL}) WHERE table_name = '{name}'"
        assert_matches_sql(spark.read.csv(path, schema, header=True), sql, data_dir)
        assert ",".join(row["column_name"] for row in read_report(path)) == column_names
    path = output.path("reports/arrival_delay_distribution")
    distribution_df = spark.read.csv(
        path, "statistic string, arrival_delay double", header=True
    )
    assert_matches_sql(
        distribution_df, quality.ARRIVAL_DELAY_DISTRIBUTION_SQL, data_dir
    )


def test_exploration_writes_reports_in_descending_metric_order(
    spark, small_dir, output
):
    worst_delays_df = delays.delay_exploration_job(
        spark, small_dir, output.root, min_flights=5
    )
    assert dict(worst_delays_df.groupBy("ranking").count().collect()) == {
        "airline": 15,
        "airport": 20,
        "route": 15,
    }
    for name, metric in {
        "reports/airport_criticality": "criticality_score",
        "reports/route_summary": "delayed_rate",
        "reports/cancellation_summary": "flights",
        "reports/delay_cause_summary": "avg_minutes",
        "charts/airline_delays": "avg_arrival_delay",
    }.items():
        values = [float(row[metric]) for row in read_report(output.path(name))]
        assert len(values) > 1
        assert values == sorted(values, reverse=True)
    for name, row_count in {
        "delay_histogram": 80,
        "delay_density": 200,
        "time_patterns": 23,
    }.items():
        assert len(read_report(output.path(f"charts/{name}"))) == row_count


def test_enrichment_and_modeling_table_report_row_counts(spark, small_dir, output):
    row_count = flights.enrich_flights(spark, small_dir, output.root).count()
    assert output.read_document("summaries/enrichment") == {
        "rows_before": row_count,
        "rows_after": row_count,
    }
    labels = flights.modeling_table(spark, small_dir, output.root).toPandas().is_delayed
    expected_summary = {"row_count": len(labels), "delayed_share": labels.mean()}
    assert output.read_document("summaries/modeling") == expected_summary
    assert len(output.read_table("tables/modeling").columns) == 1 + 31 + 13 + 7


def test_departure_rule_writes_metrics_as_json(spark, small_dir, output):
    metrics = models.departure_rule_metrics(spark, small_dir, output.root).collect()
    files = Path(output.path("departure_rule_metrics")).glob("*.json")
    written_rows = [
        json.loads(line)
        for path in files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]
    assert {row["airline"]: row for row in written_rows} == {
        row.airline: row.asDict() for row in metrics
    }
