"""Exact deduplication against a persistent index of text digests.

The index is a catalog table bucketed and sorted by the SHA-256 of each text.
New documents are reduced to one row per digest, compared with the index by a
sort-merge anti-join that leaves the index where it lies, and appended to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curate.session import table_path
from llm.staging import stage

BUCKETS = 64


def create_index(spark: SparkSession, table: str, id_type: str = "bigint", buckets: int = BUCKETS) -> None:
    """Create an empty digest index unless the table exists."""
    if not spark.catalog.tableExists(table):
        empty = spark.createDataFrame([], f"digest binary, keep_id {id_type}")
        empty.write.bucketBy(buckets, "digest").sortBy("digest").format("parquet").saveAsTable(table)


def ingest(spark: SparkSession, docs: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame:
    """Deduplicate ``docs`` (doc_id, text) against an index and add what is new to it.

    Returns one row per document: doc_id, keep_id (the document that stays),
    group_size (documents of this batch with that text), kept, text_sha256.
    Texts are equal when identical; a null text equals an empty one. Of new equal
    texts the largest doc_id stays; a text that the index knows already keeps the
    document recorded there. Rows that repeat both doc_id and text are one
    document. A null doc_id stays only if no equal text has one. Other columns are
    ignored. Running the same batch again changes neither the index nor the result.
    """
    create_index(spark, table, dict(docs.dtypes)["doc_id"], buckets)
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    digests = stage(spark, docs.select("doc_id", digest.alias("digest")).distinct(), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count("*").alias("group_size"))
    groups = stage(spark, groups, "digest-groups")
    batch = groups.repartition(buckets, "digest").hint("merge")
    fresh = batch.join(spark.table(table), "digest", "left_anti").select("digest", F.col("newest").alias("keep_id"))
    # One task writes all new rows of a bucket, whatever the number of shuffle partitions: one file a bucket and batch.
    fresh = fresh.repartitionById(buckets, F.pmod(F.hash("digest"), F.lit(buckets)))
    fresh.write.mode("append").bucketBy(buckets, "digest").sortBy("digest").format("parquet").saveAsTable(table)
    spark.catalog.refreshTable(table)
    decided = stage(spark, batch.join(spark.table(table), "digest").select("digest", "keep_id", "group_size"), "kept-digests")
    return digests.join(decided, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _once(spark: SparkSession, docs: DataFrame) -> DataFrame:
    table = f"digest_index_{uuid.uuid4().hex[:12]}"
    found = ingest(spark, docs, table)
    spark.sql(f"DROP TABLE {table}")  # made above; the result reads written decisions only
    return found


def distinct_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text stays when its copies go, with the columns of ``docs``."""
    kept = _once(spark, docs).where("kept").select("doc_id", F.unhex("text_sha256").alias("digest"))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = docs.select("doc_id", digest.alias("digest"), F.struct("*").alias("row"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["digest"] == kept["digest"])
    repeats = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("doc_id"))
    return rows.join(kept, same, "left_semi").withColumn("repeat", repeats).where("repeat = 1").select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, through a new digest index."""
    return _once(spark, spark.read.parquet(table_path(tables_dir, "documents")))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
