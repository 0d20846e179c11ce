"""Streaming job that keeps the airport criticality ranking up to date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.conventions import MIN_FLIGHTS
from airlag.operators.criticality import airport_criticality
from airlag.operators.preparation import modeling_rows
from airlag.operators.totals import delay_totals
from airlag.session import create_small_df
from airlag.sources import schemas
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_or_empty, stream_table
from airlag.streaming.job import DEFAULT_TRIGGER, Pace, StreamingJob, start

_TABLE = "airport_criticality"
_LEDGER = f"{_TABLE}/ledger"
_LEDGER_SCHEMA = "version bigint"
_RETAINED_VERSIONS = 16
_SCHEMA = """
    origin_airport string, flights bigint, avg_arrival_delay double, delayed_rate double,
    destinations bigint, criticality_score double"""


@dataclass(frozen=True)
class PublishedRanking:
    """Versioned snapshots of the ranking. The latest version in the commit log (``ledger``) is current.

    A snapshot is fully written before it is committed, so readers never see a partial write, even after an
    interruption. Snapshots rotate through a fixed number of directories.
    """

    output: OutputFolder

    def publish(self, ranking_df: DataFrame) -> None:
        """Write a ranking and commit it as the current version."""
        version = self._version() + 1
        self.output.write_table(self._name(version), ranking_df)
        commit_df = create_small_df(self.output.spark, [(version,)], _LEDGER_SCHEMA)
        commit_df.write.parquet(self.output.path(_LEDGER), mode="append")

    def current(self) -> DataFrame:
        """Return the latest committed ranking, or an empty DataFrame if there is none."""
        if version := self._version():
            return self.output.read_table(self._name(version))
        return create_small_df(self.output.spark, [], _SCHEMA)

    def _version(self) -> int:
        commit_log_df = read_or_empty(
            self.output.spark, self.output.path(_LEDGER), _LEDGER_SCHEMA
        )
        return commit_log_df.agg(F.max("version")).first()[0] or 0

    def _name(self, version: int) -> str:
        return f"{_TABLE}/versions/{version % _RETAINED_VERSIONS}"


def start_airport_ranking(
    flights_dir: str,
    output: OutputFolder,
    trigger: Pace = DEFAULT_TRIGGER,
    min_flights: int = MIN_FLIGHTS,
) -> StreamingJob:
    """Stream a directory of Parquet flight files and update the :class:`PublishedRanking` after each micro-batch.

    The state is one row of totals per origin-destination pair, which keeps the distinct destination count exact.
    It never expires, so late-arriving flights are always counted. Every rank depends on all airports, so the
    whole ranking is replaced, which also makes it safe to replay a batch after a restart.
    """
    flights_df = stream_table(output.spark, flights_dir, schemas.FLIGHTS, trigger.limit)
    totals_df = delay_totals(
        modeling_rows(flights_df), "origin_airport", "destination_airport"
    )
    ranking = PublishedRanking(output)

    def publish_batch(cumulative_totals_df: DataFrame, _batch_id: int) -> None:
        ranking.publish(airport_criticality(cumulative_totals_df, min_flights))

    query = start(
        totals_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        output,
        _TABLE,
        trigger,
    )
    return StreamingJob(query, ranking.current)
