"""Read CSV files by header name, and define the options for writing them losslessly.

For input files with a fixed column order where every line must be accounted for, see
:mod:`airlag.sources.csv_lines`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substring_index,
    to_csv,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from airlag.conventions import ROW_ID
from airlag.errors import MissingInputError
from airlag.functions.general import any_of, quoted
from airlag.operators.lookup import Lookup, left_join
from airlag.operators.running import running_totals
from airlag.scratch import materialize, store
from airlag.sources.tables import required_input

# Strings that represent null in source files.
MISSING_VALUES = ("", "NA", "N/A", "NaN", "NULL", "null")

# A line's verdict is the first of these that applies. Unbalanced quotes are classified as BAD_NUMBER.
SKIPPED, OVERLONG, BAD_NUMBER, ACCEPTED = VERDICTS = (
    "skipped",
    "overlong",
    "bad_number",
    "accepted",
)
REPEATED_HEADER = "repeated_header"

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
QUOTED_FIELD = '(?:"[^"]*+")++'

_MISSHAPEN = "_misshapen_record"
_REJECTION = "_rejection"
# Spark's string representations of non-finite doubles.
_NOT_FINITE = ("NaN", "Infinity", "-Infinity")


@dataclass(frozen=True)
class Dialect:
    """CSV parsing settings: the null markers, and whether quoted fields may contain line breaks.

    A multiline file cannot be split across tasks, so it should be of moderate size.

    Set ``from_table`` only for files that Spark wrote from a table with exactly the declared schema. Their header
    is known and their numbers are well formed, so a numeric column is cast only if it is used.
    """

    missing_values: tuple[str, ...] = MISSING_VALUES
    line_breaks: bool = False
    from_table: bool = False


SOURCE_DIALECT = Dialect()
EXPORT_DIALECT = Dialect(missing_values=("",), line_breaks=True, from_table=True)


@dataclass(frozen=True)
class CsvInput:
    """Parsed CSV records. Malformed records are quarantined, never coerced.

    ``rows`` never selects ``file_column``, because doing so makes the scan copy all file metadata into
    every record.
    """

    parsed: DataFrame
    file_column: str = "_metadata.file_name"

    @property
    def records(self) -> DataFrame:
        """All records, with the file name, verdict and line attached to rejected ones."""
        rejection = struct(col(self.file_column).alias("file_name"), f"{_REJECTION}.*")
        annotated_df = self.parsed.withColumn(
            _REJECTION, when(col(_REJECTION).isNotNull(), rejection)
        )
        return annotated_df.drop(self.file_column)

    @property
    def rows(self) -> DataFrame:
        """The valid records as typed rows. Missing trailing fields are null."""
        return self.parsed.filter(col(_REJECTION).isNull()).drop(
            _REJECTION, self.file_column
        )

    @property
    def quarantine(self) -> DataFrame:
        """``file_name, verdict, line`` for repeated headers and records with extra fields or invalid numbers."""
        return self.records.filter(col(_REJECTION).isNotNull()).select(
            f"{_REJECTION}.*"
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = SOURCE_DIALECT,
) -> CsvInput:
    """Read a CSV file or directory, lowercasing column names and casting to the types in ``schema``.

    Columns may appear in any order or be absent, and undeclared columns remain strings. Numbers must be finite,
    and integer columns accept ``12.0`` but not ``12.5``.
    """
    return CsvInput(_parse(_read_text(spark, path, schema, dialect), schema, dialect))


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = SOURCE_DIALECT,
    max_records: int = 0,
) -> CsvInput:
    """Like :func:`read_csv`, but add a sequential, 1-based ``row_id`` across the files in name order.

    The CSV is parsed once and staged as Parquet. Each file split numbers its own rows and adds the
    row count of the preceding splits, so no rows are shuffled and the IDs do not depend on the cluster.
    A positive ``max_records`` keeps only that many leading records, and later files are not parsed.
    """
    if max_records < 0:
        raise ValueError(f"The row limit must not be negative, but is {max_records}.")
    raw_df = _read_text(spark, path, schema, dialect)
    if max_records:
        raw_df = _first_files(raw_df, dialect, max_records)
    position_columns = [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_start"),
        monotonically_increasing_id().alias("_serial"),
    ]
    parsed_df = store(
        _parse(raw_df, schema, dialect, *position_columns).drop(ROW_ID), "parsed-csv"
    )
    splits_df = parsed_df.groupBy("_file", "_start").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    offsets_df = running_totals(
        splits_df, struct("_file", "_start"), ["size"]
    ).selectExpr("_file", "_start", "size_before + 1 - first AS _offset")
    joined_df = left_join(
        parsed_df, Lookup.measured(materialize(offsets_df), "_file", "_start")
    )
    row_id = (col("_serial") + col("_offset")).alias(ROW_ID)
    file_name = substring_index("_file", "/", -1).alias("_file_name")
    records_df = joined_df.select(row_id, "*", file_name).drop(
        "_file", "_start", "_serial", "_offset"
    )
    return CsvInput(
        records_df.filter(col(ROW_ID) <= max_records) if max_records else records_df,
        "_file_name",
    )


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, QUOTED_FIELD, "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def _options(dialect: Dialect) -> dict:
    # With enforceSchema disabled, Spark checks that every file in a directory has the same header.
    layout_options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": dialect.line_breaks,
    }
    return CSV_OPTIONS | layout_options | {"columnNameOfCorruptRecord": _MISSHAPEN}


def _read_text(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect
) -> DataFrame:
    """Read all fields as strings, plus a corrupt record column for records with the wrong field count."""
    with required_input(path):
        headers = (
            schema.names
            if dialect.from_table
            else spark.read.options(**_options(dialect)).csv(path).columns
        )
        if not headers:
            raise MissingInputError(f"No header found at {path}")
        string_schema = StructType(
            [StructField(name, StringType()) for name in (*headers, _MISSHAPEN)]
        )
        return spark.read.options(**_options(dialect)).csv(path, string_schema)


def _first_files(raw_df: DataFrame, dialect: Dialect, records_needed: int) -> DataFrame:
    """Read only as many files, in name order, as it takes to reach ``records_needed`` records."""
    reader = raw_df.sparkSession.read.options(**_options(dialect)).schema(raw_df.schema)
    paths = []
    for file in sorted(raw_df.inputFiles()):
        paths.append(unquote(file))
        records_needed -= (
            reader.csv(paths[-1]).limit(min(records_needed, 2**31 - 1)).count()
        )
        if not records_needed:
            return reader.csv(paths)
    return raw_df


def _parse(
    raw_df: DataFrame, schema: StructType, dialect: Dialect, *extra_columns: Column
) -> DataFrame:
    """Select the typed columns, ``extra_columns`` and a rejection struct that is null for valid records."""
    headers = [header for header in raw_df.columns if header != _MISSHAPEN]
    dtypes = {
        field.name: field.dataType for field in schema if field.dataType != StringType()
    }
    fields = {header.lower(): col(quoted(header)).cast("string") for header in headers}
    values = {
        name: when(~field.isin(*dialect.missing_values), field)
        for name, field in fields.items()
    }
    casts = {
        name: _try_cast(values[name], dtypes[name]) for name in values if name in dtypes
    }
    trusted_columns = [
        name
        for name in casts
        if dialect.from_table and dtypes[name] in (LongType(), DoubleType())
    ]
    untrusted_columns = [name for name in casts if name not in trusted_columns]

    # The lambda keeps these checks out of whole-stage codegen, where the code would grow too large to compile.
    # Its inputs are evaluated in interpreted mode, so none of the data fields are passed to it.
    is_overlong = exists(
        array(_MISSHAPEN), lambda record: field_count(record) > len(headers)
    )
    is_header = (
        lit(False) if trusted_columns else array(*fields.values()) == lit(headers)
    )
    invalid_flags = [
        casts[name].isNull() & values[name].isNotNull() for name in untrusted_columns
    ]
    invalid_flags += [
        values[name].isin(*_NOT_FINITE)
        for name in trusted_columns
        if dtypes[name] == DoubleType()
    ]
    has_letters = _has_letters(
        [(values[name], dtypes[name]) for name in untrusted_columns]
    )
    # A single branch-free condition lets Spark reuse each cast for its typed column.
    is_rejected = array_contains(
        array(is_overlong, is_header, has_letters, *invalid_flags), True
    )
    verdict = (
        when(is_overlong, OVERLONG)
        .when(is_header, REPEATED_HEADER)
        .otherwise(BAD_NUMBER)
    )
    line = coalesce(_MISSHAPEN, to_csv(struct(*fields.values()), CSV_OPTIONS))
    rejection = struct(verdict.alias("verdict"), line.alias("line"))
    typed_columns = [value.alias(name) for name, value in (values | casts).items()]
    return raw_df.select(
        *typed_columns, *extra_columns, when(is_rejected, rejection).alias(_REJECTION)
    )


def _has_letters(values: Sequence[tuple[Column, DataType]]) -> Column:
    """Check whether any string that Spark can cast to its type contains a letter other than an exponent marker."""
    doubles = concat_ws("", *[text for text, dtype in values if dtype == DoubleType()])
    others = concat_ws(
        "", *[text for text, dtype in values if dtype not in (DoubleType(), LongType())]
    )
    # Java parses 12d, 12f and 0x1p3 as doubles. Other invalid letters, and any in a long, already fail _try_cast.
    return any_of([*map(doubles.contains, "dDfFxX"), others.rlike("[a-df-zA-DF-Z]")])


def _try_cast(text: Column, dtype: DataType) -> Column:
    """Cast a string column to ``dtype``, returning null for invalid values and non-finite doubles."""
    if dtype == LongType():
        # Some tools write integers as 12.0 when the column contains nulls.
        return (
            when(text.contains("."), regexp_replace(text, r"\.0*\z", ""))
            .otherwise(text)
            .try_cast(dtype)
        )
    number = text.try_cast(dtype)
    return when(F.abs(number) < math.inf, number) if dtype == DoubleType() else number
