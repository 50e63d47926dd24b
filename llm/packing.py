"""Packing: length buckets that waste the least padding, and batches of one token budget inside each.

A histogram of all sequence lengths, bounded by the context window, goes to the
driver, where dynamic programming picks the bucket lengths. Sequences are then
numbered inside their bucket without gathering a bucket in one task.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.session import table_path
from llm.staging import number_rows, stage
from llm.words import slices

# How the vocabulary's byte-level tokenizer splits text before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counts(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and n_tokens of each document (doc_id, text), by a tiktoken rank file; one more stands for the end token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                n = pa.array([len(encoding.encode_ordinary(text or "")) + 1 for text in texts], pa.int64())
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_tokens": n})

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_tokens bigint")


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` lengths that hold all sequences with the least padding; the last is the greatest length."""
    order = np.argsort(lengths)
    lengths, below = lengths[order], np.append(0, np.cumsum(counts[order])).astype(np.float64)
    cost, cuts = np.append(0.0, np.full(len(lengths), np.inf)), []
    for _ in range(min(buckets, len(lengths))):
        cut = np.zeros(len(lengths) + 1, np.int64)
        new = np.zeros(len(lengths) + 1)
        for end in range(1, len(lengths) + 1):
            options = cost[:end] + lengths[end - 1] * (below[end] - below[:end])
            cut[end] = options.argmin()
            new[end] = options[cut[end]]
        cuts.append(cut)
        cost = np.minimum(new, np.inf)
        cost[0] = 0.0
    chosen, end = [], len(lengths)
    for cut in reversed(cuts):
        if not end:
            break
        chosen.append(int(lengths[end - 1]))
        end = int(cut[end])
    return chosen[::-1]


def pack_sequences(
    spark: SparkSession, sequences: DataFrame, window: int = 8192, buckets: int = 16, budget: int = 65_536
) -> DataFrame:
    """Pack sequences (doc_id, n_tokens) into padded batches of at most ``budget`` tokens.

    Sequences longer than ``window`` are cut into pieces of that length. Returns a
    row for each piece: doc_id, piece, start, n_tokens, bucket (padded length),
    batch (number in its bucket) and slot (row in its batch). Batches are full but
    for the last of each bucket. A null length, or one of 0, counts as 1. Repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    size = F.greatest(F.coalesce("n_tokens", F.lit(1)), F.lit(1)).cast("bigint")
    last = F.floor((F.col("_size") - 1) / window).cast("int")
    pieces = sequences.select("doc_id", size.alias("_size")).select(
        "doc_id", "_size", F.explode(F.sequence(F.lit(0), last)).alias("piece")
    )
    start = F.col("piece").cast("bigint") * window
    pieces = pieces.select("doc_id", "piece", start.alias("start"), F.least(F.col("_size") - start, F.lit(window)).alias("n_tokens"))
    pieces = stage(spark, pieces, "sequence-pieces")
    histogram = pieces.groupBy("n_tokens").count().toPandas()  # a row for each length up to the window
    chosen = best_buckets(histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy(), buckets) or [window]
    fits = F.lit(chosen[-1])
    for length in reversed(chosen[:-1]):
        fits = F.when(F.col("n_tokens") <= length, length).otherwise(fits)
    numbered = number_rows(pieces.withColumn("bucket", fits.cast("int")), ["bucket"], "doc_id", "_place")
    rows = F.greatest(F.floor(F.lit(budget) / F.col("bucket")), F.lit(1))
    return numbered.select(
        "doc_id", "piece", "start", "n_tokens", "bucket", F.floor(F.col("_place") / rows).alias("batch"),
        F.pmod("_place", rows).cast("int").alias("slot"),
    )


def pack_documents(spark: SparkSession, docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Pack whole documents (doc_id, text); ``ranks`` defaults to a file of the folder TOKENIZER_DIR."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_sequences(spark, token_counts(docs, ranks))


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training batches."""
    return pack_documents(spark, spark.read.parquet(table_path(tables_dir, "documents")))
