"""Input tables stored as one Parquet dataset per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curate.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
