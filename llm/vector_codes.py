"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by slicing and intersecting bit masks. For every
dimension the entries' coordinates are sorted, and each place in that order
carries the mask of all entries before it. A radius around a coordinate is then
one range, the exclusive or of two masks its entries, and the AND over all
dimensions leaves the entries inside a box. The first radius is the distance to
some entry, so the box holds the nearest one; distances settle it.

All arithmetic is on whole numbers: results do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.session import table_path
from llm.staging import stage

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
ROWS = 1 << 14
# Coordinates up to here keep squared distances inside 64 bits.
LARGEST = 1 << 27


class MaskedEntries:
    """Up to 64 entries of one codebook, indexed by sorted coordinates with prefix masks."""

    def __init__(self, entries: np.ndarray) -> None:
        if not 0 < len(entries) <= 64:
            raise ValueError("a codebook has 1 to 64 entries")
        order = np.argsort(entries, axis=0, kind="stable")
        self.entries = entries
        self.coordinates = np.ascontiguousarray(np.take_along_axis(entries, order, 0).T)
        self.before = np.zeros((entries.shape[1], len(entries) + 1), np.uint64)
        self.before[:, 1:] = np.bitwise_or.accumulate(np.uint64(1) << order.T.astype(np.uint64), axis=1)
        self.widest = int(np.ptp(entries, axis=0).argmax()) if entries.shape[1] else None

    def inside(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per point, the mask of the entries whose every coordinate lies within ``radius`` of its own."""
        found = np.full(len(points), np.uint64(2**64 - 1))
        for axis, coordinates in enumerate(self.coordinates):
            low = np.searchsorted(coordinates, points[:, axis] - radius, "left")
            high = np.searchsorted(coordinates, points[:, axis] + radius, "right")
            found &= self.before[axis][high] ^ self.before[axis][low]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each point, the lowest of equally near ones, and the squared distance."""
        code = np.zeros(len(points), np.int64)
        if self.widest is None:
            return code, np.zeros(len(points), np.int64)
        place = np.searchsorted(self.coordinates[self.widest], points[:, self.widest]).clip(0, len(self.entries) - 1)
        order = np.argsort(self.entries[:, self.widest], kind="stable")
        first = np.square(points - self.entries[order[place]]).sum(1)
        masks = self.inside(points, np.sqrt(first.astype(np.float64)).astype(np.int64) + 1)
        least = np.full(len(points), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            rows = np.flatnonzero(masks >> np.uint64(number) & np.uint64(1))
            distance = np.square(points[rows] - entry).sum(1)
            nearer = distance < least[rows]
            code[rows[nearer]], least[rows[nearer]] = number, distance[nearer]
        return code, least


def whole_parts(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """vec_id, label and the vector's floored, scaled components as 64-bit integers; unusable vectors go."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            good = np.array(column.is_valid())
            good[owner[~np.isfinite(values)]] = False
            whole = np.floor(values[good[owner]] * scale)
            if (np.abs(whole) > LARGEST).any():
                raise ValueError(f"a component times {scale} exceeds {LARGEST}")
            if len(set(sizes[good])) > 1 or (sizes[good] % parts).any():
                raise ValueError(f"vectors need one length, a multiple of {parts}")
            kept = batch.filter(pa.array(good))
            width = 8 * int(sizes[good][0]) if good.any() else 0
            data = whole.astype("<i8").tobytes()
            rows = [data[i * width : (i + 1) * width] for i in range(kept.num_rows)]
            yield pa.record_batch([kept.column("vec_id"), kept.column("label"), pa.array(rows, pa.binary())], ["vec_id", "label", "whole"])

    types = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        convert, f"vec_id {types['vec_id']}, label {types['label']}, whole binary"
    )


def _points(column: pa.Array, parts: int) -> np.ndarray:
    """Rows of whole vectors as an array of parts, rows and components."""
    rows = np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), parts, -1)
    return np.ascontiguousarray(rows.transpose(1, 0, 2))


def train(whole: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks as an array of parts, entries and components.

    They start as the vectors of the least vec_ids. In every round each task sums
    the parts that fall to an entry, and only these sums, as many as the codebooks
    have components, are added up over tasks and reach the driver.
    """
    first = whole.orderBy("vec_id", "whole").limit(entries).select("whole").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = _points(pa.array([bytes(r.whole) for r in first], pa.binary()), parts)

    def sums_for(books: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = [MaskedEntries(book) for book in books]
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    for part, points in enumerate(_points(batch.column("whole").slice(at, ROWS), parts)):
                        code, _ = index[part].nearest(points)
                        np.add.at(total[part], code, np.concatenate([points, np.ones((len(points), 1), np.int64)], 1))
            if total.any():
                flat = total.ravel()
                yield pa.record_batch({"place": pa.array(np.arange(len(flat)), pa.int32()), "amount": pa.array(flat)})

        return whole.select("whole").mapInArrow(add, "place int, amount bigint").groupBy("place").agg(F.sum("amount").alias("amount"))

    for _ in range(rounds):
        total = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64)
        for row in sums_for(books).collect():
            total[row.place] = row.amount
        total = total.reshape(*books.shape[:2], -1)
        counts = total[:, :, -1:]
        books = np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), books)
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits for each part) and error (squared distance to the entries) of each vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = [MaskedEntries(book) for book in books if len(book)]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = [index[i].nearest(points) for i, points in enumerate(_points(part.column("whole"), len(books)))]
                codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
                yield pa.record_batch([
                    part.column("vec_id"), part.column("label"), pa.array([row.tobytes().hex() for row in codes]),
                    pa.array(np.sum([error for _, error in found], axis=0)),
                ], ["vec_id", "label", "code", "error"])

    types = dict(whole.dtypes)
    return whole.mapInArrow(assign, f"vec_id {types['vec_id']}, label {types['label']}, code string, error bigint")


def compress(spark: SparkSession, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (vec_id, embedding, label) and the codebooks they refer to.

    Components count as ``floor(scale * x)``. A vector that is null or holds a null
    or non-finite component is left out; vectors of different lengths, or of one
    that ``parts`` does not divide, are an error, as are components too large for
    exact distances. Of fewer vectors than entries all become entries. Repeated
    rows are coded alike, a null vec_id or label is kept, an empty table gives no
    rows, other columns are ignored.
    """
    whole = stage(spark, whole_parts(vectors, parts, scale), "whole-vectors")
    books = train(whole, parts, entries, rounds)
    return stage(spark, encode(whole, books), "vector-codes"), books


def books_text(books: np.ndarray) -> str:
    """All components in decimal, by part, entry and position, joined by commas."""
    return ",".join(map(str, books.ravel().tolist()))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable vector, the error of all vectors of its label, and a digest of the codebooks."""
    codes, books = compress(spark, spark.read.parquet(table_path(tables_dir, "embeddings")))
    errors = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(books_text(books).encode()).hexdigest()
    return codes.join(errors, codes["label"].eqNullSafe(errors["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
