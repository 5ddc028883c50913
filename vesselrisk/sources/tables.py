"""Read the stored Parquet inputs with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vesselrisk.schemas import RAW_TABLES
from vesselrisk.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, read with its declared schema (never inferred)."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: `Tables(spark, d).raw_vessel_events`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
