"""Small shared steps: written intermediate tables and gapless numbering of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curate.session import scratch_path

ROWS_PER_SLICE = 100_000


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then depend on files every executor can read, not on shuffle
    output that is lost with an executor.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, groups: list[str], key: str, name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order fixed by ``key``.

    ``df`` is read twice, so pass a written table. Every group is cut into slices
    by a hash of the key; only counts per slice are summed in order, so no task
    orders a whole group. ``key`` may repeat; equal keys get successive numbers.
    """
    pieces = max(1, -(-df.count() // ROWS_PER_SLICE))
    piece = F.pmod(F.xxhash64(key), F.lit(pieces)).cast("int")
    sliced = df.withColumn("_slice", piece)
    counts = sliced.groupBy(*groups, "_slice").agg(F.count("*").alias("_rows"))
    ahead = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(
        *[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_slice").alias("_of_slice"),
        F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_first"),
    )
    order = Window.partitionBy(*groups, "_slice").orderBy(key)
    same = F.col("_slice") == F.col("_of_slice")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    numbered = sliced.withColumn("_place", F.row_number().over(order)).join(first, same)
    return numbered.withColumn(name, (F.col("_first") + F.col("_place") - 1).cast("long")).select(*df.columns, name)
