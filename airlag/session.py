"""SparkSession setup, configurable size limits and session utilities."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = "spark.airlag.broadcastBytes"
ROWS_PER_SLICE = "spark.airlag.rowsPerSlice"

_RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than many reports take to run.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and checkpoint directory are left to the deployment."""
    builder = SparkSession.builder.appName("airlag")
    return builder.config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows that each task sorts when ranking a table."""
    return int(spark.conf.get(ROWS_PER_SLICE, "1000000"))


def get_parallelism(spark: SparkSession) -> int:
    """Return Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table for expensive per-row work if it has too few partitions to use every core."""
    min_partitions = get_parallelism(df.sparkSession)
    return (
        df.repartition(min_partitions, key)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from zero or more local rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    The final stages of a report have few tasks, so running reports sequentially would leave most
    executors idle. The steps inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
