"""Validate raw CSV files line by line so that malformed lines are rejected rather than coerced."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    from_csv,
    inline,
    lit,
    regexp_replace,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from airlag.errors import MissingInputError
from airlag.sources.csv_files import (
    ACCEPTED,
    BAD_NUMBER,
    CSV_OPTIONS,
    MISSING_VALUES,
    OVERLONG,
    QUOTED_FIELD,
    SKIPPED,
    VERDICTS,
    field_count,
)
from airlag.sources.tables import required_input

_MISSING = "|".join(re.escape(marker) for marker in MISSING_VALUES if marker)
# Matches a field that is a null marker, or else captures a quoted field so that it is preserved.
_MISSING_OR_QUOTED = (
    f'(?<![^,])(?:(?:{_MISSING}|"(?:{_MISSING})")(?![^,])|({QUOTED_FIELD}))'
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as ``file_name`` and ``line`` rows, skipping headers and blank lines."""
    with required_input(path):
        lines_df = spark.read.text(path)
    if not lines_df.inputFiles():
        raise MissingInputError(f"No files at {path}")
    return _drop_headers_and_blank_lines(lines_df)


def stream_lines(
    spark: SparkSession, source_dir: str, rate_limit: dict[str, int]
) -> DataFrame:
    """Streaming version of :func:`read_lines`. The ``rate_limit`` option caps the micro-batch size."""
    with required_input(source_dir):
        return _drop_headers_and_blank_lines(
            spark.readStream.options(**rate_limit).text(source_dir)
        )


def _drop_headers_and_blank_lines(raw_df: DataFrame) -> DataFrame:
    """Drop exactly the first physical line of each file, and any lines that are empty or only spaces.

    No built-in expression gives a line's position in its file without a shuffle. Each task reads its file
    splits sequentially, so a UDF flags the first line of each. It receives only a split hash, not the text.
    """

    def flag_split_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            split_ids = batch.to_numpy()
            yield pa.array(
                np.append(split_ids[:1] != previous_id, split_ids[1:] != split_ids[:-1])
            )
            previous_id = split_ids[-1]

    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    is_split_start = arrow_udf(flag_split_starts, "boolean").asNondeterministic()(
        split_id
    )
    is_header = is_split_start & (col("_metadata.file_block_start") == 0)
    lines_df = raw_df.select(
        "_metadata.file_name", col("value").alias("line"), is_header.alias("is_header")
    )
    return lines_df.filter("NOT is_header AND trim(line) != ''").drop("is_header")


def validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add ``field_count`` and ``verdict`` columns. If ``line_no`` is present, line 1 is treated as a header.

    Spark's CSV parser accepts ``1e3`` and ``+5`` as numbers and does not report why a line is corrupt,
    so each line is first validated against a regex built from the schema.
    """
    line = col("line")
    is_header = col("line_no") == 1 if "line_no" in lines_df.columns else lit(False)
    verdict = (
        when(is_header | (trim(line) == ""), SKIPPED)
        .when(line.rlike(_line_pattern(schema)), ACCEPTED)
        .when(field_count(line) > len(schema), OVERLONG)
        .otherwise(BAD_NUMBER)
    )
    return lines_df.withColumns({"field_count": field_count(line), "verdict": verdict})


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``verdict`` column and parse accepted lines into typed columns. Missing trailing fields are null."""
    normalized_line = regexp_replace("line", _MISSING_OR_QUOTED, "$1")
    fields = from_csv(
        when(col("verdict") == ACCEPTED, normalized_line), schema.toDDL(), CSV_OPTIONS
    )
    parsed_df = validate_lines(lines_df, schema).withColumn("_fields", fields)
    return parsed_df.select(*lines_df.columns, "verdict", "_fields.*")


def accepted_rows(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the accepted lines as typed rows."""
    return (
        parse_lines(lines_df, schema)
        .filter(col("verdict") == ACCEPTED)
        .select(*schema.names)
    )


def audit_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Count each file's lines by verdict, along with its accepted lines that have too few fields."""
    return (
        validate_lines(lines_df, schema)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            *[
                expr(f"count_if(verdict = '{verdict}') AS {verdict}_lines")
                for verdict in VERDICTS
            ],
            expr(
                f"count_if(verdict = '{ACCEPTED}' AND field_count < {len(schema)}) AS short_lines"
            ),
        )
    )


def malformed_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per malformed numeric field in ``bad_number`` lines, with its ``column_name`` and ``text``."""
    rejected_df = validate_lines(lines_df, schema).filter(col("verdict") == BAD_NUMBER)
    fields = from_csv(
        "line", ", ".join(f"{name} string" for name in schema.names), CSV_OPTIONS
    )
    id_cols = [name for name in lines_df.columns if name != "line"]
    fields_df = rejected_df.select(*id_cols, inline(array(fields))).unpivot(
        id_cols, None, "column_name", "text"
    )

    def is_malformed(dtype: DataType) -> Column:
        has_dtype = col("column_name").isin(
            [field.name for field in schema if field.dataType == dtype]
        )
        return has_dtype & ~col("text").rlike(rf"\A{_field_pattern(dtype)}\z")

    return fields_df.filter(is_malformed(LongType()) | is_malformed(DoubleType()))


def _line_pattern(schema: StructType) -> str:
    """Build a regex for a line with no more fields than the schema, each either null or well formed."""
    *leading, last = (_field_pattern(field.dataType) for field in schema)
    # Atomic groups prevent backtracking into earlier fields, so matching takes linear time.
    return r"\A" + "".join(rf"(?>{field}(?:,|\z))" for field in leading) + rf"{last}\z"


def _field_pattern(dtype: DataType) -> str:
    """Build a regex for one field of type ``dtype``.

    Numbers are ASCII digits within the type's range, with an optional minus sign. Doubles may have a fractional part.
    """
    if dtype == StringType():
        return f'(?:[^,"][^,]*+|{QUOTED_FIELD}|)'
    numeric_patterns = {
        LongType(): f"-?0*(?:{_bounded_digits_pattern(2**63 - 1)})|-0*{2**63}",
        DoubleType(): r"-?0*[0-9]{1,308}(?:\.[0-9]+)?",
    }
    value_pattern = f"{numeric_patterns[dtype]}||{_MISSING}"
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


def _bounded_digits_pattern(max_value: int) -> str:
    """Build a regex for non-negative integers up to and including ``max_value``."""
    digits = str(max_value)
    below_max_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([f"[0-9]{{1,{len(digits) - 1}}}", *below_max_patterns, digits])
