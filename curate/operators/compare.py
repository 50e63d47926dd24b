"""Finding the rows that differ between two stored copies of a table, reading only the parts that differ."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.sinks.files import write_partitioned_parquet


def part_summaries(copy: DataFrame, part: str, columns: Sequence[str]) -> DataFrame:
    """Per part: the number of rows and two checksums over ``columns``, whatever the order of rows.

    A row's hash covers which values are NULL, since a hash of values alone skips
    NULLs and could not tell in which column one stands.
    """
    values = [c for name in columns for c in (F.col(name).isNull(), F.col(name))]
    hashed = copy.select(part, F.xxhash64(*values).alias("_hash"))
    return hashed.groupBy(part).agg(
        F.count("*").alias("rows"), F.bit_xor("_hash").alias("xor"), F.sum(F.col("_hash").cast("decimal(20,0)")).alias("total")
    )


def store_copy(df: DataFrame, path: str, part: str, columns: Sequence[str]) -> None:
    """Write a copy of a table in folders by ``part``, with a summary of each part beside it."""
    write_partitioned_parquet(df, f"{path}/rows", part)
    stored = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")
    part_summaries(stored, part, columns).coalesce(1).write.mode("overwrite").parquet(f"{path}/summary")


def differing_parts(spark: SparkSession, first: str, second: str, part: str) -> list:
    """Parts whose summaries differ between two stored copies, or that only one copy has."""
    one, two = (spark.read.parquet(f"{path}/summary") for path in (first, second))
    same = reduce(lambda a, b: a & b, [one[c].eqNullSafe(two[c]) for c in one.columns])
    changed = one.join(two, same, "left_anti").select(part).union(two.join(one, same, "left_anti").select(part))
    return [row[0] for row in changed.distinct().collect()]


def diff_copies(
    spark: SparkSession, first: str, second: str, schema, key: str, part: str, columns: Sequence[str]
) -> DataFrame:
    """Rows that differ between two copies written by :func:`store_copy`.

    Result: the key, ``difference`` ('missing' if only the first copy holds the key,
    'extra' if only the second does, else 'changed'), ``changed_columns`` (those of
    ``columns`` that differ, NULL equal to NULL, for changed rows) and the row's part
    in each copy. Keys are unique in a copy. Only parts whose summaries differ are
    read; a row that moved to another part changes both of them, so it is found.
    """
    parts = differing_parts(spark, first, second, part)

    def rows(path: str, side: str) -> DataFrame:
        stored = spark.read.schema(schema).parquet(f"{path}/rows")
        wanted = stored.where(F.col(part).isin([p for p in parts if p is not None]) | (F.col(part).isNull() & F.lit(None in parts)))
        return wanted.select(F.col(key).alias(f"{side}_key"), F.col(part).alias(f"{side}_part"), F.struct(*columns).alias(side))

    joined = rows(first, "one").join(rows(second, "two"), F.col("one_key").eqNullSafe(F.col("two_key")), "full_outer")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"one.{c}").eqNullSafe(F.col(f"two.{c}")), F.lit(c)) for c in columns]))
    in_one, in_two = F.col("one").isNotNull(), F.col("two").isNotNull()
    difference = F.when(~in_two, "missing").when(~in_one, "extra").when(F.size(changed) > 0, "changed")
    found = joined.select(
        F.coalesce("one_key", "two_key").alias(key), difference.alias("difference"),
        F.when(in_one & in_two, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("one_part").alias("first_part"), F.col("two_part").alias("second_part"),
    )
    return found.where(F.col("difference").isNotNull())
