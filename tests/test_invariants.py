"""Laws of the jobs on hand-built rows: idempotence, round trips, partition maintenance, brute force."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from curate.operators.cleanse import SILVER_COLUMNS, cleanse_orders, database_newest_first
from curate.operators.enrich import DuplicateDimensionKey, apply_status_rules, enrich_with_dimension
from curate.operators.marts import daily_revenue
from curate.operators.rules import RowRule, split_by_rules
from curate.plans.analytics import connected_ids
from curate.sinks.files import compact_partitions, overwrite_partitions, write_partitioned_parquet
from curate.sinks.snapshots import SnapshotStore

UTC = dt.timezone.utc
RUN = dt.datetime(2026, 2, 1, 2, 0, tzinfo=UTC)
ROWS_SCHEMA = "change_seq bigint, order_id string, customer_id string, order_ts timestamp, amount double, status string"


def _ts(day, hour=12):
    return dt.datetime(2025, 12, day, hour, tzinfo=UTC)


def _rows(spark):
    return spark.createDataFrame(
        [
            (1, "SO1", "C1", _ts(1), 10.005, "COMPLETE"),
            (2, "SO1", "C1", _ts(2), 11.0, "PENDING"),
            (3, "SO2", "C2", _ts(1), None, "COMPLETE"),
            (4, "SO2", None, _ts(1), 5.0, "COMPLETE"),
            (5, " SO1", "C1", _ts(3), 1.0, "complete "),
            (6, "", "C3", _ts(3), -1.0, None),
            (7, None, "C3", _ts(3), 2.0, "COMPLETE"),
        ],
        ROWS_SCHEMA,
    )


def _silver(df):
    return cleanse_orders(df, database_newest_first(), source_system="rdbms", run_ts=RUN, keep=("change_seq",))


def test_cleanse_rules_and_idempotence(spark):
    silver = _silver(_rows(spark))
    got = {r["order_id"]: (r["change_seq"], r["amount"], r["order_date"]) for r in silver.collect()}
    assert got == {
        "SO1": (2, 11.0, "2025-12-02"),
        "SO2": (3, None, "2025-12-01"),
        " SO1": (5, 1.0, "2025-12-03"),
        "": (6, -1.0, "2025-12-03"),
    }
    again = _silver(silver.drop("source_system", "ingestion_ts", "order_date"))
    assert sorted(again.select(*SILVER_COLUMNS).collect()) == sorted(silver.select(*SILVER_COLUMNS).collect())


def test_gold_total_equals_silver_total(spark):
    silver = _silver(_rows(spark))
    gold_total = daily_revenue(silver).agg(F.sum("daily_revenue")).first()[0]
    assert abs(gold_total - silver.agg(F.sum("amount")).first()[0]) < 1e-9


def test_static_and_dynamic_partition_writes(spark):
    path = tempfile.mkdtemp(prefix="curate-test-") + "/t"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, d string")
    write_partitioned_parquet(df, path, "d")
    overwrite_partitions(spark.createDataFrame([(3, "b")], "x int, d string"), path, "d")
    assert sorted((r.x, r.d) for r in spark.read.parquet(path).collect()) == [(1, "a"), (3, "b")]
    write_partitioned_parquet(spark.createDataFrame([(4, "c")], "x int, d string"), path, "d")
    assert sorted((r.x, r.d) for r in spark.read.parquet(path).collect()) == [(4, "c")]


def test_compaction_keeps_rows_and_bounds_files(spark):
    src = spark.range(0, 2500).select(
        F.col("id"), F.when(F.col("id") < 2300, "hot").otherwise("cold").alias("p")
    ).repartition(7)
    out = tempfile.mkdtemp(prefix="curate-test-") + "/c"
    compact_partitions(src, out, ["p"], 400)
    back = spark.read.parquet(out)
    assert sorted(r.id for r in back.collect()) == list(range(2500))
    for part, rows in (("hot", 2300), ("cold", 200)):
        files = glob.glob(os.path.join(out, f"p={part}", "*.parquet"))
        counts = [pq.ParquetFile(f).metadata.num_rows for f in files]
        assert max(counts) <= 400 and len(files) <= -(-rows // 400) + 1


def test_enrichment_keeps_every_fact_and_refuses_repeated_keys(spark):
    facts = spark.createDataFrame([("o1", "C1"), ("o2", "C1"), ("o3", "C9"), ("o4", None)], "order_id string, customer_id string")
    dim = spark.createDataFrame([("C1", "consumer")], "customer_id string, segment string")
    out = enrich_with_dimension(facts, dim, "customer_id", ["segment"])
    assert sorted((r.order_id, r.segment, r.customer_found) for r in out.collect()) == [
        ("o1", "consumer", True), ("o2", "consumer", True), ("o3", None, False), ("o4", None, False),
    ]
    doubled = dim.unionByName(dim)
    try:
        enrich_with_dimension(facts, doubled, "customer_id", ["segment"])
        raise AssertionError("a repeated dimension key must be refused")
    except DuplicateDimensionKey:
        pass


def test_status_rules_first_match_wins(spark):
    orders = spark.createDataFrame(
        [("o1", "ＣＯＭＰＬＥＴＥ"), ("o2", " pending"), ("o3", "UNKNOWN"), ("o4", None), ("o5", "COMPLETE ")],
        "order_id string, status string",
    )
    rules = spark.createDataFrame(
        [("COMPLETE", "closed", True, True, 2), ("PENDING", "open", False, False, 1), ("COMPLETE", "void", False, True, 3)],
        "status_code string, status_group string, counts_as_revenue boolean, is_final boolean, rule_rank int",
    )
    got = {r.order_id: (r.status_group, r.counts_as_revenue) for r in apply_status_rules(orders, rules).collect()}
    assert got == {
        "o1": ("closed", True), "o2": ("open", False), "o3": ("unknown", False),
        "o4": ("unknown", False), "o5": ("closed", True),
    }


def test_row_rules_split_is_complete(spark):
    df = spark.createDataFrame([("a", None), ("b", -1.0), ("c", 2.0)], "order_id string, amount double")
    rules = [RowRule("amount_missing", F.col("amount").isNull()), RowRule("amount_not_positive", F.col("amount") <= 0)]
    good, bad = split_by_rules(df, rules)
    assert [r.order_id for r in good.collect()] == ["c"]
    assert sorted((r.order_id, tuple(r.reasons)) for r in bad.collect()) == [("a", ("amount_missing",)), ("b", ("amount_not_positive",))]


def test_connected_ids_match_union_find(spark):
    # Made-up addresses for the test.
    links = [("C5", "a@x.io"), ("C3", "a@x.io"), ("C3", "b@x.io"), ("C9", "b@x.io"), ("C1", "c@x.io"), ("C2", "d@x.io"),
             ("C2", "e@x.io"), ("C4", "e@x.io"), ("C8", "f@x.io")]
    labels = {r.customer_id: r.label for r in connected_ids(spark, spark.createDataFrame(links, "customer_id string, email string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for c, e in links:
        a, b = find(c), find(e)
        if a != b:
            parent[a] = b
    groups = {}
    for c, _ in links:
        groups.setdefault(find(c), set()).add(c)
    for members in groups.values():
        assert {labels[m] for m in members} == {min(members)}


def test_snapshot_store_resolves_latest_commit(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="curate-test-"))
    assert store.current() is None
    first = store.new_version()
    spark.range(3).write.parquet(store.version_path(first, "t"))
    store.commit(first)
    second = store.new_version()
    spark.range(5).write.parquet(store.version_path(second, "t"))
    assert store.current() == first
    store.commit(second)
    assert spark.read.parquet(store.current_path("t")).count() == 5


def test_readers_see_silver_and_gold_of_one_committed_run(spark):
    from curate.operators.marts import daily_revenue as gold_of
    from curate.plans.monitoring import publish_zones, read_zones
    from curate.sinks.files import write_partitioned_parquet as write

    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="curate-test-"))
    first_run = _silver(_rows(spark).where("change_seq <= 3"))
    first = publish_zones(spark, first_run, store)
    second = store.new_version()
    everything = _silver(_rows(spark))
    write(everything.select(*SILVER_COLUMNS), store.version_path(second, "silver"), "order_date")
    silver, gold, version = read_zones(spark, store)
    assert version == first
    assert silver.count() == first_run.count()
    assert sorted(gold.collect()) == sorted(gold_of(first_run).select("order_date", "daily_revenue").collect())
    write(gold_of(everything), store.version_path(second, "gold"), "order_date")
    store.commit(second)
    silver, gold, version = read_zones(spark, store)
    assert version == second and silver.count() == everything.count()


def test_compressed_copies_use_the_chosen_codecs(spark):
    import pyarrow.orc as orc

    from curate.plans.storage import compressed_copies

    root = tempfile.mkdtemp(prefix="curate-test-")
    silver = _silver(_rows(spark)).select(*SILVER_COLUMNS)
    copies = compressed_copies(silver, root)
    assert copies.where("fmt = 'parquet'").drop("fmt").exceptAll(copies.where("fmt = 'orc'").drop("fmt")).count() == 0
    parquet_files = glob.glob(os.path.join(root, "parquet", "*.parquet"))
    orc_files = glob.glob(os.path.join(root, "orc", "*.orc"))
    assert parquet_files and orc_files
    for f in parquet_files:
        meta = pq.ParquetFile(f).metadata
        codecs = {meta.row_group(g).column(c).compression for g in range(meta.num_row_groups) for c in range(meta.num_columns)}
        assert codecs <= {"ZSTD"}
    for f in orc_files:
        assert orc.ORCFile(f).compression == "ZLIB"
