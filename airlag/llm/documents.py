"""Build document keys and join operator results back to the input rows.

A document is keyed by its ``doc_id`` and a content hash. Rows with the same id but different content are
distinct documents, null ids sort last, and rows with the same id and content get the same result. Operators
select only the columns they need; all other columns pass through unchanged, unless overwritten by a result
column of the same name.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, struct, xxhash64

from airlag.operators.lookup import fits_broadcast

DOC_KEY_COLUMNS = ["id", "variant"]

_MAX_ID = 2**63 - 1


def select_with_doc_key(docs_df: DataFrame, *content_cols: str) -> DataFrame:
    """Select the document key, ``doc_id`` and the content columns cast to string."""
    row_id, content_hash = _build_doc_key(content_cols)
    string_cols = [col(name).cast("string").alias(name) for name in content_cols]
    return docs_df.select(
        row_id.alias("id"),
        content_hash.alias("variant"),
        col("doc_id").cast("long"),
        *string_cols,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's measured size allows it; otherwise its joins shuffle."""
    return broadcast(df) if fits_broadcast(df) else df


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(
    docs_df: DataFrame, results_df: DataFrame, *content_cols: str
) -> tuple[DataFrame, str]:
    """Left-join materialized results, at most one per key, to the rows passed to :func:`select_with_doc_key`.

    Returns the joined DataFrame and the name of its new struct column, which is null for unmatched rows.
    """
    result_col = temp_column_name()
    join_keys = [temp_column_name() for _ in DOC_KEY_COLUMNS]
    lookup_df = (
        broadcast_if_small(results_df)
        .select(*DOC_KEY_COLUMNS, struct("*"))
        .toDF(*join_keys, result_col)
    )
    # Compute the join keys first so that content columns are only shuffled if they are used downstream.
    return (
        docs_df.withColumns(dict(zip(join_keys, _build_doc_key(content_cols))))
        .join(lookup_df, join_keys, "left")
        .drop(*join_keys),
        result_col,
    )


def with_result_columns(
    docs_df: DataFrame, results_df: DataFrame, *content_cols: str
) -> DataFrame:
    """Apply :func:`join_results` and flatten the non-key result fields into top-level columns."""
    joined_df, result_col = join_results(docs_df, results_df, *content_cols)
    fields = {
        name: col(result_col)[name]
        for name in results_df.columns
        if name not in DOC_KEY_COLUMNS
    }
    return joined_df.withColumns(fields).drop(result_col)


def _build_doc_key(content_cols: Sequence[str]) -> tuple[Column, Column]:
    # Spark's hash skips nulls, so the null flags are hashed too.
    hash_inputs = [
        expr
        for name in content_cols
        for expr in (col(name).isNull(), col(name).cast("string"))
    ]
    surrogate_id = _MAX_ID - pmod(xxhash64(*hash_inputs), lit(2**40))
    return coalesce(col("doc_id").cast("long"), surrogate_id), F.hash(*hash_inputs)
