"""Customer versions from snapshots, weekly extension of a history, and joins to the version of a time."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from curate.operators.history import extend_versions, join_version_of, versions_from_snapshots

START = dt.datetime(2025, 1, 4, tzinfo=dt.timezone.utc)
WEEK = dt.timedelta(days=7)
SNAPSHOTS = "snapshot_at timestamp, id string, name string, active boolean"


def weeks(rows):
    return {(r.id, (r.valid_from.astimezone(dt.timezone.utc) - START) // WEEK,
             r.valid_to and (r.valid_to.astimezone(dt.timezone.utc) - START) // WEEK, r.is_current, r.name, r.active) for r in rows}


def test_a_returning_or_reverting_customer_gets_a_new_version(spark):
    names = {"same": "aaaaa", "changed": "aabbb", "back": "aabaa", "left": "aa...", "gap": "aa.aa", "late": "...aa", "null": "--a--"}
    rows = [(START + i * WEEK, key, None if n == "-" else n, None) for key, line in names.items() for i, n in enumerate(line) if n != "."]
    found = versions_from_snapshots(spark.createDataFrame(rows + rows[:9], SNAPSHOTS), "id", ["name", "active"])
    assert weeks(found.collect()) == {
        ("same", 0, None, True, "a", None), ("changed", 0, 2, False, "a", None), ("changed", 2, None, True, "b", None),
        ("back", 0, 2, False, "a", None), ("back", 2, 3, False, "b", None), ("back", 3, None, True, "a", None),
        ("left", 0, 2, False, "a", None), ("gap", 0, 2, False, "a", None), ("gap", 3, None, True, "a", None),
        ("late", 3, None, True, "a", None),
        ("null", 0, 2, False, None, None), ("null", 2, 3, False, "a", None), ("null", 3, None, True, None, None),
    }


def test_weekly_extension_equals_a_full_build(spark):
    rng = random.Random(2)
    rows = [(START + w * WEEK, f"c{c}", rng.choice(["x", "y", None]), rng.random() < 0.5) for w in range(6) for c in range(30) if rng.random() < 0.8]
    table = spark.createDataFrame(rows, SNAPSHOTS).cache()
    history = versions_from_snapshots(table.where(F.col("snapshot_at") < START + 3 * WEEK), "id", ["name", "active"])
    for week in range(3, 6):
        at = START + week * WEEK
        history = extend_versions(history, table.where(F.col("snapshot_at") == at), "id", ["name", "active"], at)
    assert weeks(history.collect()) == weeks(versions_from_snapshots(table, "id", ["name", "active"]).collect())


def test_each_fact_meets_one_version_even_for_a_heavy_key(spark):
    """Half of 20,000 facts belong to one key with 50 versions."""
    versions = spark.range(51).selectExpr(
        "IF(id = 50, 'rare', 'heavy') AS k", "timestamp_seconds(100 * id) AS valid_from",
        "IF(id < 49, timestamp_seconds(100 * id + 90), NULL) AS valid_to", "id AS version",
    )
    facts = spark.range(20_000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 'heavy' WHEN id % 4 = 1 THEN 'rare' END AS k")
    joined = join_version_of(facts, versions, "k", F.timestamp_seconds(F.col("id") % 6000), {"version": "v"}, "found").collect()
    assert len(joined) == 20_000
    for r in joined:
        second, version = r.id % 6000, None
        if r.k == "heavy" and (second % 100 < 90 or second >= 4900):
            version = min(second // 100, 49)
        elif r.k == "rare" and second >= 5000:
            version = 50
        assert (r.v, r.found) == (version, version is not None)
