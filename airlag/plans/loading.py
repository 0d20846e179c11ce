"""Load raw CSV files into typed tables, and export tables as CSV."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from airlag.session import run_concurrently
from airlag.sources import schemas
from airlag.sources.csv_files import ACCEPTED, EXPORT_DIALECT, read_csv
from airlag.sources.csv_lines import parse_lines, read_lines
from airlag.sources.outputs import OutputFolder

STATUS = "status"
QUARANTINED = "quarantined"


def with_status(parsed: DataFrame) -> DataFrame:
    """Mark parsed lines as ``accepted`` or ``quarantined``. Only quarantined lines keep their raw text."""
    is_accepted = col("verdict") == ACCEPTED
    return parsed.withColumns(
        {
            "line": when(~is_accepted, col("line")),
            STATUS: when(is_accepted, ACCEPTED).otherwise(QUARANTINED),
        }
    )


@dataclass(frozen=True)
class LoadedTable:
    """A table partitioned into ``status=accepted`` and ``status=quarantined``.

    A single write produces both partitions, so the input is parsed once and they are always consistent.
    """

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The typed rows of the accepted lines."""
        return self.lines.filter(col(STATUS) == ACCEPTED).drop(
            STATUS, "file_name", "verdict", "line"
        )

    @property
    def quarantine(self) -> DataFrame:
        """The rejected lines, with their source file and rejection reason."""
        return self.lines.filter(col(STATUS) == QUARANTINED).select(
            "file_name", "verdict", "line"
        )


def load_flights(csv_path: str, output: OutputFolder) -> LoadedTable:
    """Load a flight file, or a folder of them, into the ``flights`` table."""
    return _load(read_lines(output.spark, csv_path), schemas.FLIGHTS, output, "flights")


def load_lookup_tables(
    csv_dir: str, output: OutputFolder
) -> tuple[LoadedTable, LoadedTable]:
    """Load ``airlines.csv`` and ``airports.csv``. Neither table is replaced unless both files exist."""
    airline_lines = read_lines(output.spark, f"{csv_dir}/airlines.csv")
    airport_lines = read_lines(output.spark, f"{csv_dir}/airports.csv")
    airlines, airports = run_concurrently(
        output.spark,
        lambda: _load(airline_lines, schemas.AIRLINES, output, "airlines"),
        lambda: _load(airport_lines, schemas.AIRPORTS, output, "airports"),
    )
    return airlines, airports


def build_code_lookup(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Union airlines and airports into one lookup table. Location columns are null for airlines."""
    airline_codes = airlines.selectExpr(
        "'airlines' AS table_name", "*"
    ).withColumnRenamed("airline", "name")
    airport_codes = airports.selectExpr(
        "'airports' AS table_name", "*"
    ).withColumnRenamed("airport", "name")
    return airline_codes.unionByName(airport_codes, allowMissingColumns=True)


def export_csv(
    df: DataFrame, output: OutputFolder, name: str, compressed: bool = False
) -> DataFrame:
    """Write ``df`` as a folder of CSV files, optionally gzipped, and read it back. Empty strings become null."""
    output.write_csv(name, df, compressed)
    return read_csv(output.spark, output.path(name), df.schema, EXPORT_DIALECT).rows


def _load(
    lines: DataFrame, schema: StructType, output: OutputFolder, name: str
) -> LoadedTable:
    return LoadedTable(
        output.write_table(
            name, with_status(parse_lines(lines, schema)), partition_by=STATUS
        )
    )
