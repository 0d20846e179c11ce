"""Test data builders and single-machine reference implementations for the corpus operators."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession

from airlag.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "id",
    "variant",
    "place",
    "token",
    "salt",
    "model",
    "digest",
    "set_id",
    "numbers",
    "rate",
    "a.b",
]


def table(
    spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA, partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, list(rows), schema).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS])


def conflicting_columns_preserved(rows: list) -> bool:
    return all(row[name] == "kept" for row in rows for name in CONFLICTING_COLUMNS)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def random_words(rng: random.Random, count: int, vocab_size: int = 400) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return edited


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return sorted(connection.sql(query).fetchall())
