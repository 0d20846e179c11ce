"""Persist intermediate results to shared storage so that they survive executor loss."""

import os
import posixpath
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
LOCAL_SCRATCH_VARIABLE = "AIRLAG_LOCAL_SCRATCH"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may go without the setting. It uses the folder that the environment variable
    ``AIRLAG_LOCAL_SCRATCH`` names, or else one in its warehouse.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = context.getCheckpointDir()
    if configured_dir and not (
        current_dir and _is_direct_child(current_dir, configured_dir)
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        context.setCheckpointDir(os.environ.get(LOCAL_SCRATCH_VARIABLE, default_dir))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory, prefixed with ``purpose``."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame so that reusing it does not rescan the flights."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`materialize` for flight-level data, but write Parquet so that later scans can prune columns.

    The table is written to its own directory, which is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(path)


def _is_direct_child(path: str, parent: str) -> bool:
    """Check whether the fully qualified ``path`` is directly under ``parent``, which may omit its URI scheme."""
    return posixpath.dirname(path).endswith(
        urlparse(parent).path.lstrip(".").rstrip("/")
    )
