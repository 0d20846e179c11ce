"""Incrementally maintain daily flight counts per origin airport, including late-arriving records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from airlag.errors import InputError, MissingInputError
from airlag.functions.flights import calendar_date, late_flag
from airlag.operators.preparation import is_completed
from airlag.scratch import materialize
from airlag.sources import schemas
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_or_empty, stream_table
from airlag.streaming.job import DEFAULT_TRIGGER, Pace, StreamingJob, start

_TABLE = "daily_airport_delays"
_PENDING_ROWS = f"pending/{_TABLE}/rows"
_PENDING_BATCH = f"pending/{_TABLE}/batch"
_KEYS = ("flight_date", "origin_airport")
_COUNTS = (
    "flights",
    "cancelled_flights",
    "diverted_flights",
    "completed_flights",
    "delayed_flights",
)
_SCHEMA = f"""
    flight_date date, origin_airport string, {", ".join(f"{name} bigint" for name in _COUNTS)},
    delay_sum double, year_month int"""


def daily_totals(flights: DataFrame) -> DataFrame:
    """Aggregate counts and total arrival delay by date and origin, dropping invalid dates and null origins."""
    with_delay = flights.withColumn(
        "delay", when(is_completed(flights), col("arrival_delay"))
    )
    totals = with_delay.groupBy("year", "month", "day", "origin_airport").agg(
        count("*").alias("flights"),
        count_if(col("cancelled") == 1).alias("cancelled_flights"),
        count_if(col("diverted") == 1).alias("diverted_flights"),
        count("delay").alias("completed_flights"),
        F.sum(late_flag("delay")).alias("delayed_flights"),
        F.sum("delay").alias("delay_sum"),
    )
    with_date = totals.withColumn("flight_date", calendar_date("year", "month", "day"))
    year_month = "year(flight_date) * 100 + month(flight_date) AS year_month"
    return with_date.dropna(subset=_KEYS).selectExpr(
        *_KEYS, *_COUNTS, "delay_sum", year_month
    )


@dataclass(frozen=True)
class DailyTable:
    """Daily totals, partitioned by month. The table holds the aggregation state, so late data is never dropped.

    Each batch overwrites only the affected partitions. The merged rows are fully staged before any
    existing file is deleted, so replaying a batch after a restart is idempotent.
    """

    output: OutputFolder

    def upsert(self, flights: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of flights into the daily totals. Replaying the latest batch is idempotent."""
        latest_batch_id = self._latest_batch()
        if batch_id < latest_batch_id:
            raise InputError(
                f"Batch {batch_id} would count twice: the table is already at batch {latest_batch_id}."
            )
        if batch_id > latest_batch_id:
            self.output.write_table(
                _PENDING_ROWS, self._merged_months(materialize(daily_totals(flights)))
            )
            self.output.write_document(_PENDING_BATCH, {"batch_id": batch_id})
        writer = self._read(_PENDING_ROWS).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.output.path(_TABLE), mode="overwrite", partitionBy="year_month"
        )

    def current(self) -> DataFrame:
        """Return one row per date and origin, with counts and the mean arrival delay of completed flights."""
        mean_delay = "try_divide(delay_sum, completed_flights) AS avg_arrival_delay"
        return self._read(_TABLE).selectExpr(*_KEYS, *_COUNTS, mean_delay)

    def _merged_months(self, batch_totals: DataFrame) -> DataFrame:
        # Distinct months are few enough to collect, and filtering on literals enables partition pruning.
        months = [
            row.year_month
            for row in batch_totals.select("year_month").distinct().collect()
        ]
        combined = (
            self._read(_TABLE)
            .filter(col("year_month").isin(months))
            .unionByName(batch_totals)
        )
        sums = [F.sum(name).alias(name) for name in (*_COUNTS, "delay_sum")]
        return combined.groupBy(*_KEYS, "year_month").agg(*sums)

    def _latest_batch(self) -> int:
        try:
            return self.output.read_document(_PENDING_BATCH)["batch_id"]
        except MissingInputError:
            return -1

    def _read(self, name: str) -> DataFrame:
        return read_or_empty(self.output.spark, self.output.path(name), _SCHEMA)


def start_daily_delays(
    flights_dir: str, output: OutputFolder, trigger: Pace = DEFAULT_TRIGGER
) -> StreamingJob:
    """Follow a folder of Parquet flight files and upsert each batch into ``daily_airport_delays``."""
    flights = stream_table(output.spark, flights_dir, schemas.FLIGHTS, trigger.limit)
    table = DailyTable(output)
    query = start(
        flights.writeStream.foreachBatch(table.upsert), output, _TABLE, trigger
    )
    return StreamingJob(query, table.current)
