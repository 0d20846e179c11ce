"""Test every query that has a SQL equivalent against DuckDB on typical, dirty and empty tables."""

import pytest

from airlag.queries import (
    clusters,
    delays,
    disruptions,
    features,
    flights,
    models,
    quality,
    upkeep,
)
from tests.support import assert_matches_sql, physical_plan

STATEMENTS = {
    quality.validation_job: quality.VALIDATION_SUMMARY_SQL,
    quality.column_profile: quality.COLUMN_PROFILE_SQL,
    quality.top_missing_columns: quality.TOP_MISSING_COLUMNS_SQL,
    quality.arrival_delay_distribution: quality.ARRIVAL_DELAY_DISTRIBUTION_SQL,
    quality.missing_value_strategy: quality.MISSING_VALUE_STRATEGY_SQL,
    quality.repeated_flight_rows: quality.REPEATED_FLIGHT_ROWS_SQL,
    quality.modeling_funnel: quality.MODELING_FUNNEL_SQL,
    quality.unmatched_codes: quality.UNMATCHED_CODES_SQL,
    quality.flight_csv_audit: quality.FLIGHT_CSV_AUDIT_SQL,
    quality.malformed_flight_fields: quality.MALFORMED_FLIGHT_FIELDS_SQL,
    quality.reference_key_check: quality.REPEATED_CODES_SQL,
    flights.first_flights: flights.FIRST_FLIGHTS_SQL,
    flights.completed_flights: flights.COMPLETED_FLIGHTS_SQL,
    flights.enrich_flights: flights.ENRICHED_FLIGHTS_SQL,
    flights.export_enriched_csv: flights.EXPORTED_FLIGHTS_SQL,
    flights.flight_features: flights.FLIGHT_FEATURES_SQL,
    flights.modeling_table: flights.MODELING_TABLE_SQL,
    flights.flight_delay_rank: flights.FLIGHT_DELAY_RANK_SQL,
    delays.airline_delays: delays.AIRLINE_DELAYS_SQL,
    delays.route_summary: delays.ROUTE_SUMMARY_SQL,
    delays.airport_criticality: delays.AIRPORT_CRITICALITY_SQL,
    delays.monthly_airport_criticality: delays.MONTHLY_AIRPORT_CRITICALITY_SQL,
    delays.route_criticality: delays.ROUTE_CRITICALITY_SQL,
    delays.delay_exploration_job: delays.WORST_DELAYS_SQL,
    delays.busy_routes: delays.BUSY_ROUTES_SQL,
    delays.state_delay_flows: delays.STATE_DELAY_FLOWS_SQL,
    delays.time_patterns: delays.TIME_PATTERNS_SQL,
    delays.delay_rate_cube: delays.DELAY_RATE_CUBE_SQL,
    delays.delay_histogram: delays.DELAY_HISTOGRAM_SQL,
    delays.delay_density: delays.DELAY_DENSITY_SQL,
    disruptions.cancellation_summary: disruptions.CANCELLATION_SUMMARY_SQL,
    disruptions.delay_cause_summary: disruptions.DELAY_CAUSE_SUMMARY_SQL,
    disruptions.airline_cause_breakdown: disruptions.AIRLINE_CAUSE_BREAKDOWN_SQL,
    disruptions.airport_disruption_profile: disruptions.AIRPORT_DISRUPTION_PROFILE_SQL,
    disruptions.airline_monthly_scorecard: disruptions.AIRLINE_MONTHLY_SCORECARD_SQL,
    features.class_balance: features.CLASS_BALANCE_SQL,
    features.standardize_features: features.STANDARD_SCORES_SQL,
    features.category_slots: features.CATEGORY_SLOTS_SQL,
    features.impute_upcoming_flights: features.IMPUTED_FLIGHTS_SQL,
    features.encode_upcoming_flights: features.ENCODED_FLIGHTS_SQL,
    features.upcoming_category_coverage: features.CATEGORY_COVERAGE_SQL,
    features.numeric_feature_auc: features.NUMERIC_FEATURE_AUC_SQL,
    models.majority_baseline: models.MAJORITY_BASELINE_SQL,
    models.departure_rule_metrics: models.DEPARTURE_RULE_METRICS_SQL,
    models.departure_rule_roc_curve: models.DEPARTURE_RULE_ROC_CURVE_SQL,
    clusters.origin_period_delay_rates: clusters.ORIGIN_PERIOD_DELAY_RATES_SQL,
    clusters.airport_features: clusters.AIRPORT_FEATURES_SQL,
    upkeep.airport_id_repair_job: upkeep.REPAIRED_AIRPORTS_SQL,
    upkeep.delay_history_job: upkeep.DELAY_HISTORY_SQL,
    upkeep.drift_monitoring_job: upkeep.FEATURE_DRIFT_SQL,
}

# These queries join lookup tables or rank many values, so they use different code paths on large inputs.
SIZE_DEPENDENT = [
    quality.arrival_delay_distribution,
    flights.first_flights,
    flights.modeling_table,
    flights.flight_delay_rank,
    disruptions.airline_monthly_scorecard,
    features.encode_upcoming_flights,
    features.numeric_feature_auc,
    models.departure_rule_metrics,
    models.departure_rule_roc_curve,
    upkeep.airport_id_repair_job,
    upkeep.delay_history_job,
    upkeep.drift_monitoring_job,
]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, STATEMENTS[query], data_dir)
    plan = physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_large_input_code_paths_match_reference_sql(
    spark, odd_dir, tight_limits, query
):
    assert_matches_sql(query(spark, odd_dir), STATEMENTS[query], odd_dir)
