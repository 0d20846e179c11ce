"""Intermediate tables kept in the cluster's shared scratch directory for the duration of an operator run."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from airlag.scratch import materialize, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A temporary directory for tables that survive executor loss, deleted when the ``with`` block exits.

    Any DataFrame an operator returns must therefore go through :func:`checkpoint_eagerly` inside the block.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        with _enable_shuffle_cleanup(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialize ``df`` immediately and return a checkpoint that is retained while it is in use."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df.select("*"))


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, as the files only waste disk once a result is in shared storage."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
