"""Readers for the two views of the flights table used by most queries."""

from pyspark.sql import DataFrame, SparkSession

from airlag.operators.preparation import modeling_rows
from airlag.operators.traffic import ModelingTable
from airlag.sources.tables import read_table


def read_modeling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the modeling rows, omitting the busy-route flag to avoid an extra scan."""
    return modeling_rows(read_table(spark, data_dir, "flights"))


def read_modeling_table(spark: SparkSession, data_dir: str) -> ModelingTable:
    """Read the modeling rows with all 13 features."""
    return ModelingTable.of(read_table(spark, data_dir, "flights"))
