"""Build a tokenized training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes the
full output of the previous stage. All stages but the last preserve their input columns, including arbitrary extra
ones. Long texts are never truncated, empty input produces empty output, and a null ``doc_id`` sorts last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from airlag.functions.general import quoted
from airlag.llm.bpe import BytePairCodec
from airlag.llm.jaccard_join import drop_near_duplicates
from airlag.llm.line_dedup import dedup_lines
from airlag.llm.mixing import mix_sources
from airlag.llm.quality import filter_quality, get_trusted_doc_ids
from airlag.llm.queries import BPE_FILE, SOURCE_WEIGHTS
from airlag.llm.tokenizer_files import tokenizer_file
from airlag.session import build_session
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a language model trained on the trusted documents.

    Null and blank texts are also dropped. A null language is treated as a separate language, languages without
    trusted text are not filtered, and duplicate rows are kept or dropped together.
    """
    return filter_quality(
        docs, get_trusted_doc_ids(read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged, and duplicate rows
    are cleaned identically.
    """
    other_columns = struct(*map(quoted, docs.drop("text").columns)).alias("others")
    cleaned = dedup_lines(
        docs.select("doc_id", "text", other_columns), drop_emptied=True
    )
    n_chars = when(size("removed_lines") > 0, length("text")).otherwise(
        col("others.n_chars")
    )
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return cleaned.select(
        [
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null and blank texts are kept without being clustered. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep the original ``doc_id``.

    A null source is treated as a separate source. Null and blank texts are dropped, and duplicate rows are
    sampled the same number of times.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token IDs, token count and decoded text.

    Null text is encoded as an empty string. Each input row produces one output row, and extra columns are dropped.
    """
    codec = BytePairCodec.from_file(tokenizer_file(BPE_FILE))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return codec.round_trip(docs).select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "decoded"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a Parquet table named after the stage, which the next one reads."""
    output = OutputFolder.given_or_new(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
