"""Batch and streaming readers for Parquet tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airlag.errors import MissingInputError
from airlag.session import run_concurrently, create_small_df


@contextmanager
def required_input(path: str) -> Iterator[None]:
    """Re-raise Spark errors for a missing or empty path as :class:`MissingInputError`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"Nothing to read at {path}") from error
        raise


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, which must exist."""
    with required_input(path):
        return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table maintained by a job, or return an empty DataFrame if it has not been written yet."""
    try:
        with required_input(path):
            return spark.read.schema(schema).parquet(path)
    except MissingInputError:
        return create_small_df(spark, [], schema)


def stream_table(
    spark: SparkSession, source_dir: str, schema: StructType, rate_limit: dict[str, int]
) -> DataFrame:
    """Read a Parquet directory as a stream. The ``rate_limit`` option caps the micro-batch size."""
    with required_input(source_dir):
        return spark.readStream.schema(schema).options(**rate_limit).parquet(source_dir)
