"""Slowly changing dimensions: versions with their period of validity, and joins to the version of a time."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions_from_snapshots(snapshots: DataFrame, key: str, attributes: Sequence[str], at: str = "snapshot_at") -> DataFrame:
    """One row per key and longest run of successive snapshots with equal attributes.

    Every distinct ``at`` is a full snapshot. Returns the key, valid_from (the run's
    first snapshot), valid_to (the next snapshot after the run, NULL if there is
    none), is_current and the attributes. A key that is missing from a snapshot
    ends its version there and starts a new one when it returns. NULL equals NULL,
    and rows loaded twice count once.

    One shuffle by key serves both the comparison with the snapshot before and the
    grouping; a window holds one key's rows, as many as there are snapshots.
    """
    # One row per snapshot, so this window is short however large the snapshots are.
    in_time = Window.orderBy(at)
    calendar = snapshots.select(at).distinct().select(
        F.col(at).alias("_at"), F.row_number().over(in_time).alias("_no"), F.lead(at).over(in_time).alias("_next")
    )
    state = F.struct(*[F.col(a) for a in attributes])
    rows = snapshots.join(calendar, F.col(at) == F.col("_at")).select(key, "_at", "_no", "_next", state.alias("_state"))
    of_key = Window.partitionBy(key).orderBy("_no")
    goes_on = (F.col("_no") - F.lag("_no").over(of_key) <= 1) & F.lag("_state").over(of_key).eqNullSafe(F.col("_state"))
    marked = rows.withColumn("_starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    runs = marked.withColumn("_version", F.sum("_starts").over(of_key)).groupBy(key, "_version").agg(
        F.min("_at").alias("valid_from"), F.max_by("_next", "_no").alias("valid_to"), F.min_by("_state", "_no").alias("_state")
    )
    return runs.select(
        key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *[F.col(f"_state.{a}").alias(a) for a in attributes]
    )


def extend_versions(history: DataFrame, snapshot: DataFrame, key: str, attributes: Sequence[str], at: _dt.datetime) -> DataFrame:
    """``history`` after one more full snapshot, taken at ``at``, later than all before it.

    Current versions stay open where the snapshot holds the same attributes and
    are closed at ``at`` otherwise; new and changed keys open a version. Closed
    versions pass through, so a weekly load compares one snapshot with the current
    rows only.
    """
    moment = F.lit(at).cast("timestamp")
    state = F.struct(*[F.col(a) for a in attributes])
    fresh = snapshot.select(F.col(key).alias("_key"), state.alias("_fresh")).distinct()
    current = history.where("is_current").withColumn("_state", state)
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_state").eqNullSafe(F.col("_fresh"))
    seen = current.join(fresh, same, "left").withColumn("is_current", F.col("_fresh").isNotNull())
    checked = seen.withColumn("valid_to", F.when(~F.col("is_current"), moment))
    opened = fresh.join(current.select(key, "_state"), same, "left_anti").select(
        F.col("_key").alias(key), moment.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"), *[F.col(f"_fresh.{a}").alias(a) for a in attributes],
    )
    return history.where("NOT is_current").unionByName(checked.select(*history.columns)).unionByName(opened)


def join_version_of(
    facts: DataFrame, versions: DataFrame, key: str, at: Column, columns: dict[str, str], found_column: str
) -> DataFrame:
    """Add to each fact the columns of its key's version that was valid at the time ``at``.

    ``columns`` maps names of ``versions`` to names in the result; they are NULL,
    and ``found_column`` is false, where no version was valid. ``valid_from`` belongs
    to a period, ``valid_to`` does not.

    Each key's versions, which never overlap, travel as one row, so the join is
    by a unique key and no fact is ever paired with several versions. A key that
    holds a large share of the facts is split by adaptive execution, or not
    shuffled at all where the versions are small enough to broadcast.
    """
    version = F.struct("valid_from", "valid_to", *[F.col(c).alias(f"_{c}") for c in columns])
    per_key = versions.groupBy(F.col(key).alias("_key")).agg(F.collect_list(version).alias("_versions"))
    timed = facts.withColumn("_time", at)
    joined = timed.join(per_key, F.col(key) == F.col("_key"), "left")
    valid = F.filter("_versions", lambda v: (v["valid_from"] <= F.col("_time"))
                     & (v["valid_to"].isNull() | (F.col("_time") < v["valid_to"])))
    picked = joined.withColumn("_version", F.get(valid, F.lit(0)))
    return picked.select(
        *facts.columns, *[F.col(f"_version._{c}").alias(name) for c, name in columns.items()],
        F.col("_version").isNotNull().alias(found_column),
    )
