"""Test physical plan properties that determine performance at scale."""

import re

import pytest
from airlag.plans.loading import with_status
from airlag.queries import delays, disruptions
from airlag.sources import schemas
from airlag.sources.csv_lines import parse_lines, read_lines
from tests.sample_data import flight, write_csv
from tests.support import physical_plan

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
JIT_LIMIT = 8000


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(delays.airline_delays(spark, small_dir))
    assert "Or(IsNull(cancelled),EqualTo(cancelled,0))" in plan
    assert "IsNotNull(arrival_delay)" in plan
    assert "tail_number" not in plan
    assert "Join" not in plan
    plan = physical_plan(disruptions.cancellation_summary(spark, small_dir))
    assert "ReadSchema: struct<cancelled:bigint,cancellation_reason:string>" in plan


def test_loading_matches_and_parses_each_line_once(spark, tmp_path):
    lines_df = read_lines(spark, write_csv(tmp_path / "flights.csv", [flight()]))
    plan = physical_plan(with_status(parse_lines(lines_df, schemas.FLIGHTS)))
    assert (plan.count("RLIKE"), plan.count("from_csv"), plan.count("Exchange")) == (
        1,
        1,
        0,
    )
