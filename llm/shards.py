"""Sharding: pack indivisible groups of documents into shards of one capacity, best fit, largest first.

Documents with equal texts form a group that stays together. Large groups are
packed one by one; small ones are first bundled by a hash of their text, so the
number of packed items has a fixed bound however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.session import table_path
from llm.staging import number_rows, stage

ITEMS_PER_SHARD = 400


class _Node:
    __slots__ = ("key", "left", "level", "right")

    def __init__(self, key: tuple[int, int]):
        self.key, self.level, self.left, self.right = key, 1, None, None


class RoomTree:
    """A balanced (AA) search tree of open bins, ordered by the room left in them."""

    def __init__(self) -> None:
        self.root: _Node | None = None

    @staticmethod
    def _skew(node: _Node) -> _Node:
        left = node.left
        if left and left.level == node.level:
            node.left, left.right = left.right, node
            return left
        return node

    @staticmethod
    def _split(node: _Node) -> _Node:
        right = node.right
        if right and right.right and right.right.level == node.level:
            node.right, right.left = right.left, node
            right.level += 1
            return right
        return node

    def add(self, room: int, shard: int) -> None:
        def put(node: _Node | None) -> _Node:
            if node is None:
                return _Node((room, shard))
            if (room, shard) < node.key:
                node.left = put(node.left)
            else:
                node.right = put(node.right)
            return self._split(self._skew(node))

        self.root = put(self.root)

    def remove(self, key: tuple[int, int]) -> None:
        def level(node: _Node | None) -> int:
            return node.level if node else 0

        def drop(node: _Node | None, key: tuple[int, int]) -> _Node | None:
            if node is None:
                return None
            if key < node.key:
                node.left = drop(node.left, key)
            elif key > node.key:
                node.right = drop(node.right, key)
            elif node.left is None or node.right is None:
                return node.left or node.right
            else:
                heir = node.right
                while heir.left:
                    heir = heir.left
                node.key = heir.key
                node.right = drop(node.right, heir.key)
            most = min(level(node.left), level(node.right)) + 1
            if most < node.level:
                node.level = most
                if node.right and node.right.level > most:
                    node.right.level = most
            node = self._skew(node)
            if node.right:
                node.right = self._skew(node.right)
                if node.right.right:
                    node.right.right = self._skew(node.right.right)
            node = self._split(node)
            if node.right:
                node.right = self._split(node.right)
            return node

        self.root = drop(self.root, key)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """The bin with the least room that still holds ``size``."""
        node, best = self.root, None
        while node:
            if node.key >= (size, -1):
                best, node = node.key, node.left
            else:
                node = node.right
        return best


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Pack items, given largest first, into bins of ``capacity``; returns each item's bin and the number of bins.

    An item larger than the capacity gets a bin of its own.
    """
    tree, bins, opened = RoomTree(), [], 0
    for size in sizes:
        found = tree.tightest(size)
        if found:
            tree.remove(found)
            room, shard = found
        else:
            room, shard, opened = max(capacity, size), opened, opened + 1
        tree.add(room - size, shard)
        bins.append(shard)
    return bins, opened


def even_packing(sizes: list[int], shards: int) -> list[int]:
    """Pack items, given largest first, into ``shards`` bins of the least capacity that suffices.

    Items larger than an even share of what is left fill a bin alone; the capacity
    of the other bins is found by bisection.
    """
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, bins = sizes[alone:], shards - alone
    low, high = -(-left // bins), left
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(rest, middle)[1] <= bins:
            high = middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + b for b in best_fit_decreasing(rest, high)[0])]


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 24) -> DataFrame:
    """Assign documents (doc_id, text) to ``shards`` shards of nearly equal bytes, equal texts together.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard and
    slot (from 0 without gaps in each shard). A null text counts as empty. A group
    larger than an even share fills a shard alone, so shards then differ as much as
    whole groups force. Repeated rows are placed as often as they occur; other
    columns are ignored; no rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("_text"),
    )
    rows = stage(spark, rows, "document-sizes")
    groups = rows.groupBy("_text").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = max(1, total // (shards * ITEMS_PER_SHARD))
    bundle = F.when(F.col("bytes") < large, F.pmod(F.xxhash64("_text"), F.lit(shards * ITEMS_PER_SHARD)))
    parcels = stage(spark, groups.select("_text", "bytes", bundle.alias("_bundle")), "text-groups")
    alone = F.when(F.col("_bundle").isNull(), F.col("_text"))
    # At most one item for each bundle and one for each group of at least `large` bytes: twice shards * ITEMS_PER_SHARD.
    items = parcels.groupBy("_bundle", alone.alias("_alone")).agg(F.sum("bytes").alias("bytes")).collect()
    items.sort(key=lambda r: (-r.bytes, -1 if r._bundle is None else r._bundle, bytes(r._alone or b"")))
    bins = even_packing([r.bytes for r in items], shards) if items else []
    placed = spark.createDataFrame(
        [(r._bundle, r._alone, b) for r, b in zip(items, bins)], "_in bigint, _only binary, shard int"
    )
    whole = parcels.join(F.broadcast(placed), F.col("_bundle").eqNullSafe(F.col("_in")) & alone.eqNullSafe(F.col("_only")))
    by_text = stage(spark, whole.select("_text", "shard"), "text-shards")
    assigned = stage(spark, rows.join(by_text, "_text").drop("_text"), "document-shards")
    return number_rows(assigned, ["shard"], "doc_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return shard_documents(spark, docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
