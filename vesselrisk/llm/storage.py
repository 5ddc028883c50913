"""Corpus tables and the shared folder for intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vesselrisk.session import checkpoint_dir, table_path


def corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A Parquet table of the folder `tables`, such as documents or labels."""
    return spark.read.parquet(table_path(tables, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """`df`, computed once into the cluster's shared checkpoint folder; lost executors don't matter to it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, label: str) -> str:
    """Path for a new table beside the checkpoints."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """`df`, written once as Parquet to a new folder beside the checkpoints and read back."""
    path = new_folder(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
