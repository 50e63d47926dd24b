"""Near-duplicate documents: exact Jaccard join of word-shingle sets by grouped prefixes.

Shingles are ordered from rare to common by one order for all documents. Two sets
similar enough then share several shingles within their first few (the prefix).
Documents with equal sets count as one, and those with equal prefixes and sizes
form one group, so that candidates are filtered by pairs of groups and only then
expanded to members and compared. Classes of linked documents are wanted, not all
links: members are first compared with the most central set of each shared
shingle's list, the one with the fewest rare shingles of its own, and afterwards
only pairs that are still in different classes are compared. Similar sets have
their first common shingles near the front of both, which rules out copies with too
many shingles of their own before they form a pair. A large group of near copies
thus costs few comparisons, and no link between classes is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.operators.components import connected_components
from curate.session import table_path
from llm.staging import stage
from llm.words import shingle_set, slices, words_of

COMMON_FROM = 8
COMMON_MOST = 1_000_000
# Similar sets have one shingle in common within their prefixes for every EACH they must share, from 1 to SHARED.
EACH, SHARED = 25, 4
SETS = "doc_id {0}, size bigint, own bigint, signature binary, grouping binary, prefix array<bigint>"


def _sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    hashes, _, _, first = words_of(texts, lower=True)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield shingle_set(hashes[a:b], length)


def _codes(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.int64)


def _common(spark: SparkSession, docs: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the most common shingles with the magnitude of their counts, at most COMMON_MOST of them.

    They only set the order of shingles: any common order gives the same result.
    All shingles are counted. They travel as two bytes each, in rows that share the
    other half of their 32-bit codes.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 32 << 20):
                found = [_codes(s) for piece in slices(part, "text") for s in _sets(piece.column("text"), length)]
                codes = np.sort(np.concatenate(found))
                shared, first = np.unique(codes >> 16, return_index=True)
                ends = pa.py_buffer((np.append(first, len(codes)) * 2).astype(np.int32).tobytes())
                rest = pa.py_buffer(codes.astype(np.uint16).tobytes())
                yield pa.record_batch({"shared": shared, "rest": pa.Array.from_buffers(pa.binary(), len(shared), [None, ends, rest])})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, times = np.zeros(0, np.int64), np.zeros(0, np.int64)  # of the last shared half, which may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            shared, rest = batch.column("shared").to_numpy(), batch.column("rest")
            sizes = pc.binary_length(rest).to_numpy() // 2
            own = np.repeat(shared, sizes) << 16 | np.frombuffer(b"".join(rest.to_pylist()), np.uint16)
            every, place = np.unique(np.concatenate((codes, own)), return_inverse=True)
            total = np.bincount(place, np.concatenate((times, np.ones(len(own)))), minlength=len(every)).astype(np.int64)
            open_ = every >> 16 == shared[-1]
            codes, times = every[open_], total[open_]
            done = ~open_ & (total >= COMMON_FROM)
            yield pa.record_batch({"code": every[done], "times": total[done]})
        often = times >= COMMON_FROM
        yield pa.record_batch({"code": codes[often], "times": times[often]})

    rows = docs.select("text").mapInArrow(send, "shared bigint, rest binary")
    counts = rows.repartition("shared").sortWithinPartitions("shared").mapInArrow(count, "code bigint, times bigint")
    counts = counts.select("code", F.floor(F.log2("times")).cast("int").alias("magnitude"))
    counts = stage(spark, counts, "common-shingles")
    room, least = COMMON_MOST, 64
    for magnitude, n in sorted(map(tuple, counts.groupBy("magnitude").count().collect()), reverse=True):
        if n > room:
            break
        room, least = room - n, magnitude
    chosen = counts.where(F.col("magnitude") >= least).toArrow()
    codes, magnitudes = chosen["code"].to_numpy(), chosen["magnitude"].to_numpy()
    order = np.argsort(codes)
    return codes[order], magnitudes[order].astype(np.int8)


def _prefix_length(n: int, percent: int) -> int:
    """How many of a set's ``n`` shingles, rarest first, hold as many that a similar set shares as ``enough`` asks for.

    A similar set lacks at most n - ceil(percent * n / 100) of them, so each one more in the prefix is one more in common.
    """
    return n - -(-percent * n // 100) + min(SHARED, max(percent * n // (100 * EACH), 1))


def _binary(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def _shingle_table(spark: SparkSession, docs: DataFrame, length: int, percent: int) -> DataFrame:
    common = spark.sparkContext.broadcast(_common(spark, docs, length))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, magnitudes = common.value
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, own_counts, signatures, groupings, prefixes = [], [], [], [], []
                for s in _sets(part.column("text"), length):
                    n = len(s)
                    level = np.zeros(n, np.int8)
                    if len(codes) and n:
                        own = _codes(s)
                        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
                        level = np.where(codes[at] == own, magnitudes[at], level)
                    first = s[np.argsort(level, kind="stable")[: _prefix_length(n, percent)]] if n else s
                    sizes.append(n)
                    own_counts.append(int(np.count_nonzero(level == 0)))
                    signatures.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    groupings.append(hashlib.blake2b(first.tobytes() + n.to_bytes(8, "little"), digest_size=16).digest())
                    prefixes.append(first.view(np.int64))
                ends = np.cumsum([0, *map(len, prefixes)])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "size": pa.array(sizes, pa.int64()), "own": pa.array(own_counts, pa.int64()),
                    "signature": _binary(signatures), "grouping": _binary(groupings),
                    "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes))),
                })

    id_type = dict(docs.dtypes)["doc_id"]
    return stage(spark, docs.select("doc_id", "text").mapInArrow(describe, SETS.format(id_type)), "shingle-sets")


def _similar(spark: SparkSession, pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of the (a, b) pairs whose documents are similar enough, by their whole texts."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "shingles": _binary([s.tobytes() for s in _sets(part.column("text"), length)])
                })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("_x"), batch.column("_y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    id_type = dict(docs.dtypes)["doc_id"]
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = docs.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(shingles, f"doc_id {id_type}, shingles binary")
    sets = stage(spark, sets, "candidate-sets")
    both = pairs.join(sets.toDF("a", "_x"), "a").join(sets.toDF("b", "_y"), "b").select("a", "b", "_x", "_y")
    return stage(spark, both.mapInArrow(compare, f"a {id_type}, b {id_type}"), "similar-pairs")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents (doc_id, text) linked by similar sets of word shingles.

    Words are lower-cased (A-Z) runs of anything but ASCII white space. Two
    documents link when their distinct shingles of ``length`` words have a Jaccard
    similarity of at least ``percent`` / 100; classes are what links connect. A
    shorter text is one shingle; one without words, or null, has none and links
    with nothing. Rows with a null doc_id are left out, repeated rows return as
    often as they occur, other columns are ignored.

    Returns doc_id, n_shingles and component_id, the least doc_id of the class.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sets = _shingle_table(spark, docs, length, percent)
    unique = sets.where("size > 0").groupBy("signature").agg(F.min("doc_id").alias("node"))
    unique = stage(spark, unique, "distinct-sets")
    ids = unique.select(F.col("node").alias("doc_id"), F.col("signature").alias("_signature"))
    nodes = sets.select("doc_id", "size", "signature", "grouping").join(ids, "doc_id").where("signature = _signature")
    nodes = stage(spark, nodes.select(F.col("doc_id").alias("node"), "size", "grouping"), "distinct-documents")
    groups = stage(spark, nodes.groupBy("grouping").agg(F.min("node").alias("head")), "prefix-groups")
    members = stage(spark, nodes.join(groups, "grouping").select("node", "head", "size"), "group-members")

    heads = groups.select(F.col("head").alias("doc_id"), F.col("grouping").alias("_grouping"))
    prefixes = sets.select("doc_id", "size", "own", "grouping", "prefix").join(heads, "doc_id").where("grouping = _grouping")
    postings = prefixes.select(F.col("doc_id").alias("head"), "size", "own", F.posexplode("prefix").alias("place", "shingle"))
    hub = F.struct("own", "head", "place", "size")
    hubs = postings.groupBy("shingle").agg(F.min(hub).alias("hub"), F.count("*").alias("_heads")).where("_heads > 1")
    shared = stage(spark, postings.join(hubs.select("shingle", "hub"), "shingle"), "shared-postings")

    def least_shared(smaller: Column) -> Column:
        """Shingles that similar sets have in common within their prefixes, by the size of the smaller one."""
        return F.least(F.lit(SHARED), F.greatest(F.floor(percent * smaller / (100 * EACH)), F.lit(1)))

    def early(size: Column, place: Column, other_size: Column, other_place: Column, nth: Column) -> Column:
        """Whether a common shingle stands early enough in both sets to be the ``nth`` that similar sets share, or one before.

        What two sets share is at most those and what follows the later of them in either set.
        """
        left = F.least(size - place, other_size - other_place) + nth - 1
        return ((100 + percent) * left >= percent * (size + other_size)) & (
            100 * F.least(size, other_size) >= percent * F.greatest(size, other_size)
        )

    needed = least_shared(F.least("size", "hub.size"))
    near_hub = early(F.col("size"), F.col("place"), F.col("hub.size"), F.col("hub.place"), needed) & (F.col("head") != F.col("hub.head"))
    to_hubs = shared.where(near_hub).groupBy("head", F.col("hub.head").alias("other")).agg(F.count("*").alias("both"), F.first(needed).alias("needed"))
    within = members.where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    stars = to_hubs.where("both >= needed").join(members, "head").select(F.col("node").alias("a"), F.col("other").alias("b")).union(within)
    stars = stage(spark, _ordered(stars), "star-pairs")
    links = _similar(spark, stars, docs, length, percent)

    classes = connected_components(spark, links)
    labelled = members.join(classes, "node", "left").select("node", "head", F.coalesce("component", "node").alias("class"))
    labelled = stage(spark, labelled, "labelled-members")
    spans = labelled.groupBy("head").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    lists = shared.select("shingle", "head", "size", "place").join(spans, "head")
    lists = stage(spark, lists, "labelled-postings")
    mixed = lists.groupBy("shingle").agg(F.min("low").alias("_low"), F.max("high").alias("_high")).where("_low < _high")
    rest = stage(spark, lists.join(stage(spark, mixed.select("shingle"), "mixed-shingles"), "shingle"), "mixed-postings")
    x, y = rest.alias("x"), rest.alias("y")
    apart = (
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.head") < F.col("y.head"))
        & early(F.col("x.size"), F.col("x.place"), F.col("y.size"), F.col("y.place"), F.lit(1))
        & ((F.col("x.low") != F.col("y.low")) | (F.col("x.high") != F.col("y.high")) | (F.col("x.low") != F.col("x.high")))
    )
    group_pairs = x.join(y, apart).select(F.col("x.head").alias("head"), F.col("y.head").alias("other")).distinct()
    fronts = prefixes.select(F.col("doc_id").alias("head"), "size", "prefix")
    group_pairs = group_pairs.join(fronts, "head").join(fronts.toDF("other", "_size", "_prefix"), "other")
    in_both = F.size(F.array_intersect("prefix", "_prefix"))
    group_pairs = group_pairs.where(in_both >= least_shared(F.least("size", "_size"))).select("head", "other")
    split = spans.where("low < high").select("head", F.col("head").alias("other"))
    left, right = labelled.toDF("a", "head", "class_a"), labelled.toDF("b", "other", "class_b")
    pairs = group_pairs.union(split).join(left, "head").join(right, "other").where("class_a <> class_b AND a <> b")
    pairs = stage(spark, _ordered(pairs).join(stars, ["a", "b"], "left_anti"), "cross-class-pairs")
    more = _similar(spark, pairs, docs, length, percent) if pairs.head(1) else links.where(F.lit(False))

    final = connected_components(spark, links.union(more)).withColumnRenamed("component", "_class")
    final = unique.join(final, "node", "left").select("signature", F.coalesce("_class", "node").alias("_class"))
    final = stage(spark, final, "set-classes")
    rows = sets.select("doc_id", "size", "signature").join(final, "signature", "left")
    return rows.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("_class", "doc_id").alias("component_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their class of near duplicates: those with its least doc_id."""
    found = near_duplicates(spark, docs, length, percent)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stage(spark, dropped, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of all documents whose 4-word shingle sets are at least 85 % alike."""
    return near_duplicates(spark, spark.read.parquet(table_path(tables_dir, "documents")), 4, 85)
