"""Read and write job results in an output directory."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airlag.errors import MissingInputError
from airlag.scratch import new_scratch_path
from airlag.session import run_concurrently
from airlag.sources.csv_files import CSV_OPTIONS
from airlag.sources.tables import read_parquet, required_input

RESULTS_DIR = "spark.airlag.resultsDir"
# Multiline CSV is not splittable (one task reads each file), so cap the number of rows per file.
ROWS_PER_CSV_FILE = 500_000


@dataclass(frozen=True)
class OutputFolder:
    """A folder in which each result has a name, such as ``reports/route_summary``.

    Writing a result replaces the earlier one of that name, complete or not, so a job can always be
    run again. The folder itself and anything else in it are left alone.
    """

    spark: SparkSession
    root: str

    @classmethod
    def given_or_new(cls, spark: SparkSession, root: str | None, purpose: str) -> Self:
        """Return the output directory at ``root``, or a new one under ``spark.airlag.resultsDir``.

        If neither is set, results are treated as intermediate and written under ``spark.checkpoint.dir``.
        """
        if not root and (results_dir := spark.conf.get(RESULTS_DIR, None)):
            root = f"{results_dir}/{purpose}-{uuid.uuid4().hex}"
        return cls(spark, root or new_scratch_path(spark, purpose))

    def path(self, name: str) -> str:
        """Return the path of the named result."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(
                f"{name!r} does not name a result inside the output folder."
            )
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> Self:
        """Return an output subdirectory for a multi-part result."""
        return replace(self, root=self.path(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a DataFrame as Parquet and return the written table."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame, compressed: bool = False) -> None:
        """Write UTF-8 CSV files with a header. Sort order is preserved across the part files in name order.

        ``compressed`` files are gzipped at the fastest level and end in ``.csv.gz``.
        """
        writer = df.write.options(
            header=True, emptyValue="", lineSep="\n", **CSV_OPTIONS
        )
        if compressed:
            writer = writer.option("compression", "gzip").option(
                "zlib.compress.level", "BEST_SPEED"
            )
        writer.option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(
            self.path(name), mode="overwrite"
        )

    def write_reports(
        self,
        reports: Mapping[str, DataFrame],
        charts: Mapping[str, DataFrame] | None = None,
    ) -> list[str]:
        """Write CSV files under ``reports/`` and ``charts/`` concurrently and return the report names."""
        outputs = {f"reports/{name}": df for name, df in reports.items()}
        outputs |= {f"charts/{name}": df for name, df in (charts or {}).items()}
        run_concurrently(
            self.spark,
            *[partial(self.write_csv, name, df) for name, df in outputs.items()],
        )
        return list(reports)

    def write_json(self, name: str, df: DataFrame) -> None:
        """Write UTF-8 JSON Lines, including null fields."""
        df.write.json(self.path(name), mode="overwrite", ignoreNullFields=False)

    def write_document(self, name: str, document: dict[str, Any]) -> None:
        """Write settings or fitted parameters as one JSON document."""
        document_df = self.spark.range(1, numPartitions=1).select(
            lit(json.dumps(document))
        )
        document_df.write.mode("overwrite").text(self.path(name))

    def read_document(self, name: str) -> dict[str, Any]:
        """Read a JSON document written by :meth:`write_document`."""
        with required_input(self.path(name)):
            row = self.spark.read.text(self.path(name)).first()
        if row is None:
            raise MissingInputError(f"Nothing to read at {self.path(name)}")
        return json.loads(row.value)

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table written by :meth:`write_table`."""
        return read_parquet(self.spark, self.path(name))
