"""Row rules: named conditions that send breaking rows to quarantine with reasons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """A rule a row can break: ``broken`` is true for rows that break it."""

    name: str
    broken: Column


def with_reasons(df: DataFrame, rules: Sequence[RowRule], column: str = "reasons") -> DataFrame:
    """Add ``reasons``: the names of the rules each row breaks, in rule order (empty if none)."""
    names = [F.when(F.coalesce(rule.broken, F.lit(False)), F.lit(rule.name)) for rule in rules]
    return df.withColumn(column, F.array_compact(F.array(*names)))


def split_by_rules(df: DataFrame, rules: Sequence[RowRule]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, quarantined); quarantined rows carry their ``reasons``.

    Good plus quarantined rows are exactly the input rows.
    """
    flagged = with_reasons(df, rules)
    bad = F.size("reasons") > 0
    return flagged.where(~bad).drop("reasons"), flagged.where(bad)


@dataclass(frozen=True)
class BusinessRule:
    """An ordered derivation rule: where ``when`` holds, the columns take ``values``."""

    name: str
    when: Column
    values: dict


def apply_business_rules(df: DataFrame, rules: Sequence[BusinessRule], defaults: dict | None = None) -> DataFrame:
    """Derive columns from ordered condition/value rules; the first matching rule wins.

    Every column named in any rule's ``values`` is added; rows no rule matches
    get ``defaults`` (NULL when absent). ``rule_name`` records the rule that
    fired. Everything is one ``CASE WHEN`` chain per column, evaluated in the JVM.
    """
    defaults = defaults or {}
    columns = list(dict.fromkeys([c for rule in rules for c in rule.values] + list(defaults)))
    derived = {}
    for column in [*columns, "rule_name"]:
        expr = None
        for rule in rules:
            if column == "rule_name":
                value = F.lit(rule.name)
            elif column in rule.values:
                value = F.lit(rule.values[column])
            else:
                value = F.lit(defaults.get(column))
            condition = F.coalesce(rule.when, F.lit(False))
            expr = F.when(condition, value) if expr is None else expr.when(condition, value)
        fallback = F.lit(defaults.get(column)) if column != "rule_name" else F.lit(None).cast("string")
        derived[column] = fallback if expr is None else expr.otherwise(fallback)
    return df.withColumns(derived)
