"""Joining facts to dimensions and deriving columns from ordered rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.functions.text import status_key


class DuplicateDimensionKey(ValueError):
    """Raised when a dimension has a key value on more than one row."""


def enrich_with_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    columns: Sequence[str],
    *,
    found_column: str = "customer_found",
) -> DataFrame:
    """Left-join ``columns`` of ``dim`` to ``facts`` on ``on``, flagging unmatched facts.

    The dimension must have unique keys; a repeated key raises
    :class:`DuplicateDimensionKey`, because it would multiply fact rows. Spark
    broadcasts a dimension whose size in bytes allows it, so the facts are not
    shuffled; a larger one is joined by a shuffle, where adaptive execution
    splits a skewed fact partition.
    """
    projected = dim.select(F.col(on), *[F.col(c) for c in columns], F.lit(True).alias(found_column))
    most = projected.groupBy(on).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    if (most or 0) > 1:
        raise DuplicateDimensionKey(f"dimension key {on!r} repeats")
    joined = facts.join(projected, on, "left")
    return joined.withColumn(found_column, F.coalesce(F.col(found_column), F.lit(False)))


def status_rule_lookup(statuses: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each distinct status to ``status_group``, ``counts_as_revenue`` and ``rule_found``.

    The status is folded (NFKC, stripped, upper case) and matched against the
    rule codes in ``rule_rank`` order; the first match wins. A status without a
    match maps to group ``unknown`` and no revenue. The Python fold runs only on
    the distinct statuses, never per order.
    """
    folded = statuses.select("status").distinct().withColumn("_key", status_key(F.col("status")))
    matched = folded.join(
        rules.select(F.col("status_code").alias("_key"), "status_group", "counts_as_revenue", "rule_rank"),
        "_key",
        "left",
    )
    first = matched.groupBy("status").agg(
        F.min_by(F.struct("status_group", "counts_as_revenue"), F.col("rule_rank")).alias("_rule")
    )
    return first.select(
        "status",
        F.coalesce(F.col("_rule.status_group"), F.lit("unknown")).alias("status_group"),
        F.coalesce(F.col("_rule.counts_as_revenue"), F.lit(False)).alias("counts_as_revenue"),
        F.col("_rule").isNotNull().alias("rule_found"),
    )


def apply_status_rules(orders: DataFrame, rules: DataFrame, statuses: DataFrame | None = None) -> DataFrame:
    """Add ``status_group``, ``counts_as_revenue`` and ``rule_found`` to every order from ordered status rules.

    The lookup holds one row per distinct status value; adaptive execution
    broadcasts it once its actual size is known, so the orders are not
    shuffled for this join. ``statuses`` may name a cheaper source of the
    status values (any superset, such as the raw column), so that a derived
    ``orders`` is not computed twice.
    """
    lookup = status_rule_lookup((statuses if statuses is not None else orders).select("status"), rules)
    lookup = lookup.withColumnRenamed("status", "_rule_status")
    joined = orders.join(lookup, F.col("status").eqNullSafe(F.col("_rule_status")), "left").drop("_rule_status")
    return joined.withColumns(
        {
            "status_group": F.coalesce(F.col("status_group"), F.lit("unknown")),
            "counts_as_revenue": F.coalesce(F.col("counts_as_revenue"), F.lit(False)),
            "rule_found": F.coalesce(F.col("rule_found"), F.lit(False)),
        }
    )
