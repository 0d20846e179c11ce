"""Load flight CSV files as they arrive."""

from pyspark.sql import DataFrame

from airlag.operators.enrichment import enrich
from airlag.operators.preparation import with_label, with_route
from airlag.plans.loading import STATUS, with_status
from airlag.scratch import materialize
from airlag.sources import schemas
from airlag.sources.csv_lines import parse_lines, stream_lines
from airlag.sources.outputs import OutputFolder
from airlag.streaming.job import DEFAULT_TRIGGER, Pace, StreamingJob, start_appending


def start_ingest(
    csv_dir: str,
    airlines: DataFrame,
    airports: DataFrame,
    output: OutputFolder,
    trigger: Pace = DEFAULT_TRIGGER,
) -> StreamingJob:
    """Parse, enrich and label each new file's lines and append them to ``ingested_flights``.

    The table has the layout of a ``plans.loading.LoadedTable``, so rejected lines are quarantined in
    the same commit. The lookup tables are snapshotted at startup, and a duplicate code in either
    one fails the job.
    """
    parsed = parse_lines(
        stream_lines(output.spark, csv_dir, trigger.limit), schemas.FLIGHTS
    )
    flights = with_label(
        with_route(enrich(parsed, materialize(airlines), materialize(airports)))
    )
    return start_appending(
        with_status(flights), output, "ingested_flights", trigger, partition_by=STATUS
    )
