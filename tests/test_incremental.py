"""Test that streaming and incremental refreshes match a full batch run, even after failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from airlag.errors import InputError
from airlag.operators.preparation import with_label
from airlag.plans.loading import LoadedTable, load_flights
from airlag.plans.route_refresh import RouteTable
from airlag.streaming.daily import DailyTable, start_daily_delays
from airlag.streaming.ingest import start_ingest
from airlag.streaming.job import Pace
from tests import sample_data
from tests.sample_data import (
    AIRLINES,
    AIRPORTS,
    flight,
    create_flights_df,
    create_df,
    write_parquet,
)
from tests.support import collect_tuples

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
FLIGHTS = sample_data.with_dirty_data(sample_data.random_flights(900))
DELIVERIES = [FLIGHTS[:300], FLIGHTS[300:320], FLIGHTS[320:]]


@contextmanager
def stopped_after_writing(path_ending: str) -> Iterator[None]:
    """Inject and expect a failure after a matching Parquet write, before the job can record the commit."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, **options):
        original_write(writer, path, **options)
        if path.endswith(path_ending):
            raise OSError("simulated stop")

    with patch.object(DataFrameWriter, "parquet", write_then_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield


def test_route_table_is_idempotent_and_recovers_from_failures(spark, output):
    table = RouteTable(output.subfolder("in_steps"))
    first_df, second_df, third_df = (
        create_flights_df(spark, rows) for rows in DELIVERIES
    )
    assert table.current().count() == 0
    assert table.apply("first", first_df)
    first_snapshot = set(collect_tuples(table.current()))
    with stopped_after_writing("routes/2"):
        table.apply("second", second_df)
    assert set(collect_tuples(table.current())) == first_snapshot
    assert table.apply("third", third_df)
    assert table.apply("second", second_df)
    assert not table.apply("first", first_df)

    full_load_table = RouteTable(output.subfolder("at_once"))
    full_load_table.apply("all", create_flights_df(spark, FLIGHTS))
    assert sorted(collect_tuples(table.current())) == sorted(
        collect_tuples(full_load_table.current())
    )


def test_refresh_updates_flag_for_routes_not_in_batch(spark, output):
    table = RouteTable(output)
    table.apply(
        "first",
        create_flights_df(
            spark, [flight(arrival_delay=30), flight(), flight(cancelled=1)]
        ),
    )
    assert collect_tuples(table.current()) == [("HUB-AAA", 2, 15, 0.5, "sim")]
    table.apply(
        "second", create_flights_df(spark, [flight(destination_airport="BBB")] * 5)
    )
    assert sorted(collect_tuples(table.current())) == [
        ("HUB-AAA", 2, 15, 0.5, "nao"),
        ("HUB-BBB", 5, 0, 0, "sim"),
    ]


def test_daily_metrics_count_completed_flights_separately_and_skip_invalid_dates(
    spark, output
):
    valid_rows = [
        flight(arrival_delay=16),
        flight(),
        flight(cancelled=1, arrival_delay=99),
        flight(diverted=1),
    ]
    table = DailyTable(output)
    table.upsert(
        create_flights_df(
            spark, [*valid_rows, flight(month=2, day=30), flight(origin_airport=None)]
        ),
        0,
    )
    table.upsert(create_flights_df(spark, []), 1)
    ((day, *metrics),) = collect_tuples(table.current())
    assert (day.isoformat(), metrics) == ("2025-03-14", ["HUB", 4, 1, 1, 2, 1, 8])


def test_late_arriving_record_rewrites_only_its_month_partition(
    spark, tmp_path, output
):
    table = DailyTable(output)
    table.upsert(create_flights_df(spark, [flight(month=1), flight(month=6)]), 0)
    table_dir = tmp_path / "output" / "daily_airport_delays"
    files_before = set(table_dir.glob("*/*.parquet"))
    table.upsert(create_flights_df(spark, [flight(month=1)]), 1)
    assert {
        path.parent.name for path in files_before & set(table_dir.glob("*/*.parquet"))
    } == {"year_month=202506"}
    assert [row.flights for row in sorted(table.current().collect())] == [2, 1]
    with pytest.raises(InputError, match="would count twice"):
        table.upsert(create_flights_df(spark, [flight()]), 0)


@pytest.mark.parametrize("last_write", ["/rows", "/daily_airport_delays"])
def test_daily_stream_resumes_after_failure(spark, tmp_path, output, last_write):
    def write_and_process_batch(index: int):
        write_parquet(
            tmp_path / "in" / f"{index}.parquet", "flights", DELIVERIES[index]
        )
        return start_daily_delays(
            str(tmp_path / "in"), output, ONE_FILE_PER_BATCH
        ).result()

    write_and_process_batch(0)
    with stopped_after_writing(last_write):
        write_and_process_batch(1)
    streamed_df = write_and_process_batch(2)

    full_load_table = DailyTable(output.subfolder("at_once"))
    full_load_table.upsert(create_flights_df(spark, FLIGHTS), 0)
    assert sorted(collect_tuples(streamed_df)) == sorted(
        collect_tuples(full_load_table.current())
    )


def test_stream_salts_joins_and_limits_bytes_per_batch(
    spark, tmp_path, output, tight_limits, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    airlines_df = create_df(spark, "airlines", AIRLINES)
    airports_df = create_df(spark, "airports", AIRPORTS)
    for name in "ab":
        sample_data.write_csv(
            tmp_path / "in" / name,
            [flight(flight_number=number) for number in range(200)],
        )
    job = start_ingest(
        str(tmp_path / "in"),
        airlines_df,
        airports_df,
        output,
        Pace(bytes_per_batch=20_000),
    )
    result_df = job.result()
    assert (
        collect_tuples(result_df.select("origin_city", "destination_state"))
        == [("São Hub", "N1")] * 400
    )
    assert len(job.query.recentProgress) == 2
    assert len(result_df.inputFiles()) > 8
