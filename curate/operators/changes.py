"""How silver came to be: the state of each order over time, and what each load changed.

A stored version counts from the load that brought it. Versions may arrive out of
order: an order's state is always its greatest ``change_seq`` among complete rows
loaded so far, so a late older version changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curate.operators.cleanse import drop_null_keys, latest_per_key, stamp_lineage, standardize_columns
from curate.session import run_timestamp

TRACKED = ("customer_id", "order_ts", "amount", "status")


def _complete(rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    stamped = stamp_lineage(rows, "rdbms", run_timestamp())
    return drop_null_keys(standardize_columns(stamped, keep=keep)).select("order_id", *TRACKED, *keep)


def order_states(rows: DataFrame, period: Column) -> DataFrame:
    """Every state an order had at the end of a period.

    ``rows`` are raw order versions and ``period`` says, as an ascending number, when
    each was loaded. Returns ``order_id, customer_id, order_ts, amount, status,
    change_seq, period, until``: the state holds from the end of ``period`` to that of
    the period before ``until`` (NULL for the current one). An order's versions are
    first reduced to one per period, before they are shuffled.
    """
    versions = _complete(rows.withColumn("period", period), ("change_seq", "period"))
    last = latest_per_key(versions, ["order_id", "period"], [F.col("change_seq").desc()])
    own = Window.partitionBy("order_id").orderBy("period")
    best = F.max("change_seq").over(own.rowsBetween(Window.unboundedPreceding, -1))
    states = last.withColumn("_best", best).where("_best IS NULL OR change_seq > _best").drop("_best")
    return states.withColumn("until", F.lead("period").over(own))


def _name_changes(rows: DataFrame, before: str) -> DataFrame:
    """Add ``op`` and ``changed_columns`` against the struct ``before`` (NULL for a new order); drop rows without a change."""
    new = F.col(before).isNull()
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"{before}.{c}")), F.lit(c)) for c in TRACKED]
    changed = F.when(new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    named = rows.withColumns({"op": F.when(new, "insert").otherwise("update"), "changed_columns": changed})
    return named.where((F.col("op") == "insert") | (F.size("changed_columns") > 0)).drop(before)


def changes_between_states(states: DataFrame) -> DataFrame:
    """The net change of every order in every period, from the output of :func:`order_states`."""
    own = Window.partitionBy("order_id").orderBy("period")
    changes = _name_changes(states.withColumn("_before", F.lag(F.struct(*TRACKED)).over(own)), "_before")
    return changes.select("period", "order_id", "op", "changed_columns", *TRACKED)


def changes_of_batch(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """What one batch of raw order versions changes in ``silver`` (``order_id``, the tracked columns, ``change_seq``).

    Work grows with the batch; silver is only looked up by key.
    """
    new = latest_per_key(_complete(batch, ("change_seq",)), "order_id", [F.col("change_seq").desc()])
    held = silver.select("order_id", F.col("change_seq").alias("_held_seq"), F.struct(*TRACKED).alias("_before"))
    newer = new.join(held, "order_id", "left").where("_held_seq IS NULL OR change_seq > _held_seq")
    return _name_changes(newer, "_before").select("order_id", "op", "changed_columns", *TRACKED)


def totals_over_time(states: DataFrame, group: str, last_period: int) -> DataFrame:
    """Orders and their amount in each ``group`` at the end of every period up to ``last_period``.

    Each state adds its order when it begins and takes it away when it ends, so the
    history costs one pass over the states however many periods they last. Sums are
    exact, NULL if no order in the group has an amount, and NaN while one holds an
    amount that is no finite number. Returns ``period, <group>, orders, amount``.
    """
    exact = F.col("amount").try_cast("decimal(28,2)")
    worth = [F.lit(1), F.coalesce(exact, F.lit(0).cast("decimal(28,2)")), exact.isNotNull().cast("int"),
             (F.col("amount").isNotNull() & exact.isNull()).cast("int")]
    names = ["orders", "total", "priced", "odd"]

    def step(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("period"), *[(w * sign).alias(n) for w, n in zip(worth, names)])

    steps = states.select(group, F.explode(F.array(step("period", 1), step("until", -1))).alias("s")).select(group, "s.*")
    changes = steps.where("period IS NOT NULL").groupBy(group, "period").agg(*[F.sum(n).alias(n) for n in names])
    own = Window.partitionBy(group).orderBy("period")  # a row for each period at most
    running = changes.select(
        group, "period", F.coalesce(F.lead("period").over(own), F.lit(last_period + 1)).alias("_next"),
        *[F.sum(n).over(own).alias(n) for n in names],
    ).where("orders > 0")
    amount = F.when(F.col("odd") > 0, F.lit(float("nan"))).when(F.col("priced") > 0, F.col("total").cast("double"))
    periods = F.explode(F.sequence(F.col("period"), F.col("_next") - 1)).alias("period")
    return running.select(periods, group, F.col("orders").cast("bigint").alias("orders"), amount.alias("amount"))
