"""Substring dedup: relative Lempel-Ziv factors of documents against all text before them.

The reference is every window of ``length`` words, kept with its first place and
cut into blocks by a hash, so a document meets only the blocks that can hold its
windows. A document is parsed greedily: a factor runs on while each next window
is in the reference at an earlier place, and the windows across a factor's end
are looked up like any other, so no repeat is lost between two factors.

To keep the reference small, each window names its least 8-word run (its anchor).
Equal windows have equal anchors, so only windows whose anchor occurs twice are
indexed at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curate.session import table_path
from llm.words import SPACE, least_of, mix, runs_of, slices, text_bytes, words_of

ANCHOR = 8
BLOCK = 48 << 20


def _documents(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    hashes, _, _, first = words_of(part.column("text"))
    for doc, a, b in zip(part.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
        yield doc, hashes[a:b]


def _anchors_of(words: np.ndarray, length: int) -> np.ndarray:
    """The anchor of each window of a document."""
    return least_of(runs_of(words, ANCHOR), length - ANCHOR + 1)


def _repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, anchors): for each document those of its anchors that occur at two places or more."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, "text", BLOCK):
                anchors, owners, places = [], [], []
                for part in slices(block, "text"):
                    for doc, words in _documents(part):
                        if len(words) >= length:
                            grams = runs_of(words, ANCHOR)
                            own, times = np.unique(grams[np.isin(grams, _anchors_of(words, length))], return_counts=True)
                            anchors.append(own)
                            places.append(np.minimum(times, 2))
                            owners.append(np.full(len(own), doc, np.int64))
                if anchors:
                    anchor = np.concatenate(anchors)
                    order = np.argsort(anchor, kind="stable")
                    anchor = anchor[order]
                    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                    ends = np.append(starts, len(anchor)).astype(np.int32)
                    yield pa.record_batch({
                        "anchor": anchor[starts].view(np.int64),
                        "docs": pa.ListArray.from_arrays(ends, np.concatenate(owners)[order]),
                        "places": np.add.reduceat(np.concatenate(places)[order], starts),
                    })

    rows = docs.mapInArrow(find, "anchor bigint, docs array<bigint>, places bigint")
    total = F.sum("places").over(Window.partitionBy("anchor"))  # at most one row of an anchor for each block of text
    repeated = rows.withColumn("total", total).where("total > 1").select("anchor", F.explode("docs").alias("doc_id"))
    return repeated.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))


def _reference(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, windows): runs of windows that also start earlier."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, "text", BLOCK):
                hashes, checks, owners, starts = [], [], [], []
                for part in slices(block, "text"):
                    anchors = part.column("anchors")
                    ends, values = anchors.offsets.to_numpy(), anchors.values.to_numpy().view(np.uint64)
                    for (doc, words), a, b in zip(_documents(part), ends[:-1], ends[1:]):
                        if b > a:
                            at = np.flatnonzero(np.isin(_anchors_of(words, length), values[a:b]))
                            hashes.append(runs_of(words, length)[at])
                            checks.append(runs_of(mix(words), length)[at].astype(np.uint32).view(np.int32))
                            owners.append(np.full(len(at), doc, np.int64))
                            starts.append(at)
                if not hashes:
                    continue
                key, check, doc, start = map(np.concatenate, (hashes, checks, owners, starts))
                order = np.lexsort((start, doc, check, key))
                key, check, doc, start = key[order], check[order], doc[order], start[order]
                new = np.append(True, (key[1:] != key[:-1]) | (check[1:] != check[:-1]))[: len(key)]
                first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
                later = (doc != doc[first]) | (start != start[first])
                yield pa.record_batch({
                    "window": key[new].view(np.int64), "check": check[new], "doc_id": doc[new], "start": start[new].astype(np.int32),
                    "windows": np.zeros(int(new.sum()), np.int32),
                })
                # Known already to start earlier: successive windows go on as one factor.
                doc, start = doc[later], start[later]
                order = np.lexsort((start, doc))
                doc, start = doc[order], start[order]
                cut = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[: len(doc)])
                if len(cut):
                    last = start[np.append(cut[1:], len(doc)) - 1]
                    yield pa.record_batch({
                        "window": mix(doc[cut].view(np.uint64) + cut.view(np.uint64)).view(np.int64),
                        "check": np.zeros(len(cut), np.int32), "doc_id": doc[cut], "start": start[cut].astype(np.int32),
                        "windows": (last - start[cut] + 1).astype(np.int32),
                    })

    rows = texts.mapInArrow(index, "window bigint, check int, doc_id bigint, start int, windows int")
    same = Window.partitionBy("window", "check")  # at most one row of a window for each block of text
    first = F.min(F.when(F.col("windows") == 0, F.col("doc_id"))).over(same)
    return rows.withColumn("first", first).where("windows > 0 OR first < doc_id").select(
        "doc_id", "start", F.greatest("windows", F.lit(1)).alias("windows")
    )


def _kept_text(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words with these bounds, joined by single spaces."""
    if not len(starts):
        return b""
    change = np.zeros(len(text) + 2, np.int8)
    change[starts] += 1
    change[ends + 1] -= 1  # one byte more: the white space after a word
    out = text[np.cumsum(change[: len(text)], dtype=np.int8).view(bool)]
    out = np.where(SPACE[out], np.uint8(32), out).tobytes()
    return out[:-1] if ends[-1] < len(text) else out


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove from each document (doc_id, text) the words that repeat earlier text.

    Words are runs of anything but ASCII white space. A word goes if some window
    of ``length`` successive words covers it whose words also start at an earlier
    place: in a document with a lesser doc_id, or earlier in the same one. Windows
    are judged on the input. Returns doc_id, n_words, n_removed and text (the kept
    words joined by one space). A null text has no words. Rows without a doc_id are
    left out; rows that repeat one count as one place, so neither goes for the
    other. Other columns are ignored.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    flagged = texts.join(_repeated_anchors(texts, length), "doc_id", "left")
    factors = _reference(flagged, length).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, bytes_at = text_bytes(part.column("text"))
                _, begin, end, first = words_of(part.column("text"))
                ends = part.column("starts").offsets.to_numpy()
                starts, windows = part.column("starts").values.to_numpy(), part.column("windows").values.to_numpy()
                kept, removed = [], []
                for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    own = slice(ends[i], ends[i + 1])
                    change = np.zeros(b - a + 1, np.int64)
                    np.add.at(change, starts[own], 1)
                    np.add.at(change, starts[own] + windows[own] + (length - 1), -1)
                    keep = np.cumsum(change[:-1]) == 0
                    kept.append(_kept_text(
                        data[bytes_at[i] : bytes_at[i + 1]], begin[a:b][keep] - bytes_at[i], end[a:b][keep] - bytes_at[i]
                    ))
                    removed.append(int(b - a - keep.sum()))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_words": np.diff(first), "n_removed": pa.array(removed, pa.int64()),
                    "text": pa.array(kept, pa.binary()).cast(pa.string()),
                })

    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return texts.join(factors, "doc_id", "left").mapInArrow(cut, schema)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 20 words or more that occur before them, as digests."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
