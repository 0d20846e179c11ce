"""Helpers for starting streaming jobs and reading their output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_or_empty


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limit and trigger interval, such as ``"5 minutes"``.

    Batches are limited by bytes unless ``files_per_batch`` is set. Without an interval, the job
    processes all available files and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    bytes_per_batch: int = 8 * 2**30

    @property
    def limit(self) -> dict[str, int]:
        """The file source option that limits micro-batch size."""
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return {"maxBytesPerTrigger": self.bytes_per_batch}


DEFAULT_TRIGGER = Pace()


@dataclass(frozen=True)
class StreamingJob:
    """A running ``query`` and a ``table()`` callable that reads its committed output."""

    query: StreamingQuery
    table: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.table()


def start(
    writer: DataStreamWriter, output: OutputFolder, name: str, trigger: Pace
) -> StreamingQuery:
    """Start a query that checkpoints to the output folder and resumes from that checkpoint on restart."""
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", output.path(f"progress/{name}"))
        .trigger(**trigger_kwargs)
        .start()
    )


def start_appending(
    df: DataFrame,
    output: OutputFolder,
    name: str,
    trigger: Pace,
    partition_by: str | None = None,
) -> StreamingJob:
    """Append a stream to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", output.path(name))
    query = start(
        writer.partitionBy(partition_by) if partition_by else writer,
        output,
        name,
        trigger,
    )
    return StreamingJob(
        query, lambda: read_or_empty(output.spark, output.path(name), df.schema)
    )
