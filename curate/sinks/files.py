"""Partitioned file writes.

Every partitioned write goes through a ``rebalance`` on the partition columns.
Adaptive execution then sizes the write tasks from the actual data: small
partitions are packed together and a large partition (a busy day) is split
over several tasks and files instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curate.session import scratch_path


def _rebalanced(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *columns)


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    partition_column: str | Sequence[str],
    *,
    max_records_per_file: int | None = None,
) -> None:
    """Write Parquet partitioned by ``partition_column``, replacing everything at ``path``.

    One folder per partition value; no earlier file or partition survives.
    """
    columns = [partition_column] if isinstance(partition_column, str) else list(partition_column)
    writer = (
        _rebalanced(df, columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*columns)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_column: str | Sequence[str],
    *,
    max_records_per_file: int | None = None,
) -> None:
    """Replace only the partitions that ``df`` has rows for; leave the others alone.

    A partition that should become empty receives no rows and therefore keeps
    its old files; callers clear such partitions explicitly.
    """
    columns = [partition_column] if isinstance(partition_column, str) else list(partition_column)
    writer = (
        _rebalanced(df, columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned folder back with an explicit schema.

    The schema keeps text partition values (such as ``yyyy-MM-dd`` days) as
    text instead of letting discovery turn them into dates.
    """
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def write_compressed(df: DataFrame, path: str, fmt: str, compression: str) -> None:
    """Write ``df`` as ``fmt`` (``parquet`` or ``orc``) with the chosen codec, replacing ``path``."""
    df.write.mode("overwrite").format(fmt).option("compression", compression).save(path)


def compact_partitions(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    rows_per_file: int,
) -> None:
    """Rewrite ``df`` into files of at most ``rows_per_file`` rows, partitioned as given.

    Each row gets its ordinal inside its partition value without sending a
    whole partition value to one task: rows are numbered within (value, read
    task), the per-(value, task) counts are prefix-summed, and the ordinal
    divided by ``rows_per_file`` names the row's output file. A partition value
    of ``n`` rows therefore ends up in ``ceil(n / rows_per_file)`` files.
    """
    keys = list(partition_columns)
    tagged = df.withColumn("_task", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    numbered = tagged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys, "_task").orderBy("_seq"))
    )
    # Written once: a shuffled input may be dealt to other tasks when it is computed again.
    staged = scratch_path(df.sparkSession, "numbered-rows")
    numbered.write.parquet(staged)
    numbered = df.sparkSession.read.schema(numbered.schema).parquet(staged)
    counts = numbered.groupBy(*keys, "_task").agg(F.max("_rn").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    placed = numbered.join(offsets, [*keys, "_task"]).withColumn(
        "_file", F.floor((F.col("_offset") + F.col("_rn") - 1) / F.lit(rows_per_file))
    )
    (
        placed.repartition(*keys, "_file")
        .drop("_task", "_seq", "_rn", "_offset", "_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*keys)
        .parquet(path)
    )
