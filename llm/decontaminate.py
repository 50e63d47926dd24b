"""Benchmark decontamination: CGK embedding, bit-sampling LSH and exact edit distance.

A benchmark item counts as present where some stretch of a document is within a
small edit distance of it, in words. The CGK embedding walks over a sequence of
words and, by a random bit for each step and word, stays or moves on; close
sequences give embeddings that agree in most places. Keys made of a few sampled
places find candidates among windows of the item's size; the number of walks is
raised until edited copies of the items are found with the wanted recall. Every
candidate is then checked by its exact edit distance. Items of a few words, which
allow hardly an edit, are found as exact runs of words instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from curate.session import table_path
from llm.words import folded, mix, runs_of, slices, words_of

ITEMS_PER_BLOCK = 5_000
LEAST_WORDS = 8  # of an item that may be edited
MOST_WALKS = 256
SAMPLES, PLACES, STRETCH = 4, 4, 3
GOLD = np.uint64(0x9E3779B97F4A7C15)


def embedding_keys(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, walks: int) -> np.ndarray:
    """LSH keys, a row for each window and a column for each walk and sample."""
    steps = STRETCH * int(sizes.max(initial=0))
    padded = np.append(words, np.uint64(0))
    rows = np.arange(len(starts))
    keys = np.empty((len(starts), walks * SAMPLES), np.uint64)
    for walk in range(walks):
        seen = np.empty((steps, len(starts)), np.uint64)
        at = np.zeros(len(starts), np.int64)
        for step in range(steps):
            word = padded[np.where(at < sizes, np.minimum(starts + at, len(words)), len(words))]
            seen[step] = word
            turn = np.uint64((walk * 7919 + step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
            at += (mix(word ^ turn) >> np.uint64(63)).astype(np.int64)
        places = np.random.default_rng(walk).random((SAMPLES, PLACES))
        for sample, chosen in enumerate(places):
            key = sizes.astype(np.uint64) * GOLD + np.uint64(walk * SAMPLES + sample)
            for place in chosen:
                key = mix(key ^ seen[(place * STRETCH * sizes).astype(np.int64), rows]) * GOLD
            keys[:, walk * SAMPLES + sample] = key
    return keys


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least number of word edits that turn ``item`` into some stretch of ``text``, and where that stretch ends."""
    row = np.zeros(len(text) + 1, np.int64)
    place = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.append(i, new) - place) + place
    end = int(row.argmin())
    return int(row[end]), end


class Benchmark:
    """A block of benchmark items, ready to be searched for."""

    def __init__(self, ids: list, texts: list[str | None], percent: int, recall: float):
        hashes, _, _, first = words_of(folded(pa.array(texts, pa.string())))
        every = [(i, hashes[a:b]) for i, a, b in zip(ids, first[:-1], first[1:]) if b > a]
        items = [(i, w) for i, w in every if len(w) >= LEAST_WORDS]
        short = [(i, w) for i, w in every if len(w) < LEAST_WORDS]
        self.ids, self.items = [i for i, _ in items + short], [w for _, w in items]
        self.short = {}  # by length the sorted hashes of short items, and their numbers
        for length in {len(w) for _, w in short}:
            own = np.array([len(items) + k for k, (_, w) in enumerate(short) if len(w) == length])
            runs = np.concatenate([runs_of(short[k - len(items)][1], length) for k in own])
            order = np.argsort(runs, kind="stable")
            self.short[length] = runs[order], own[order]
        self.sizes = np.array([len(w) for w in self.items], np.int64)
        self.edits = self.sizes * percent // 100
        self.triples = np.zeros(1 << 20, np.uint64)  # for each hash the sizes, as bits, of the items that have it
        for words in self.items:
            self.triples[(runs_of(words, 3) >> np.uint64(44)).astype(np.int64)] |= np.uint64(1 << len(words) % 64)
        self.walks = self._walks(recall) if items else 0
        if items:
            keys = self._keys(self.items)
            self.order = np.argsort(keys.ravel(), kind="stable")
            self.keys = keys.ravel()[self.order]
            self.owner = self.order // keys.shape[1]
            self.by_size = {int(n): int(e) for n, e in zip(self.sizes, self.edits)}

    def _keys(self, sequences: list[np.ndarray], walks: int = 0) -> np.ndarray:
        starts = np.cumsum([0, *map(len, sequences)])[:-1]
        return embedding_keys(np.concatenate(sequences), starts, self.sizes, walks or self.walks)

    def _walks(self, recall: float, trials: int = 5) -> int:
        """As many walks as it takes to find copies of the items with the most edits allowed.

        Raises ValueError if MOST_WALKS walks don't reach the recall.
        """
        rng, walks = np.random.default_rng(7), 2
        edited = []
        for _ in range(trials):
            for words, edits in zip(self.items, self.edits):
                words = words.copy()
                for kind, at in zip(rng.integers(0, 3, edits), rng.integers(0, len(words) - 1, edits)):
                    new = rng.integers(1, 2**63, 1, dtype=np.uint64)
                    words = np.concatenate((words[:at], new[: int(kind != 1)], words[at + (kind != 0) :]))
                edited.append(words)
        sized = np.tile(self.sizes, trials)
        edited = [np.append(w, np.zeros(max(0, n - len(w)), np.uint64))[:n] for w, n in zip(edited, sized)]
        starts = np.cumsum(sized) - sized
        while walks <= MOST_WALKS:
            own = np.tile(self._keys(self.items, walks), (trials, 1))
            if (embedding_keys(np.concatenate(edited), starts, sized, walks) == own).any(axis=1).mean() >= recall:
                return walks
            walks += max(2, walks // 16 * 2)
        raise ValueError(f"recall {recall} is out of reach with so many edits; allow fewer for each 100 words")

    def windows(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and sizes of windows that hold enough word triples of the items of that size to be close to one.

        An edit breaks three triples at most, so no window within the distance is left out.
        """
        longest = int(self.sizes.max())
        known = np.zeros(len(words) + longest + 1, np.uint64)
        known[1 : len(words) - 1] = self.triples[(runs_of(words, 3) >> np.uint64(44)).astype(np.int64)]
        hits = np.cumsum(known > 0, dtype=np.int32)
        least = min(n - 2 - 3 * e for n, e in self.by_size.items())
        near = np.flatnonzero(hits[longest - 2 :][: len(words)] - hits[: len(words)] >= least)
        starts, sizes = [near[:0]], [near[:0]]
        if len(near):
            limit = first[np.searchsorted(first, near, side="right")]
            for n, e in self.by_size.items():
                hits = np.cumsum(known >> np.uint64(n % 64) & np.uint64(1), dtype=np.int32)
                starts.append(near[(hits[near + n - 2] - hits[near] >= n - 2 - 3 * e) & (near + n - e <= limit)])
                sizes.append(np.full(len(starts[-1]), n, np.int64))
        return np.concatenate(starts), np.concatenate(sizes)

    def exact_runs(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Short items found word for word, each at its first place in a text; laid out like :meth:`search`."""
        for length, (known, items) in self.short.items():
            runs = runs_of(words, length)
            low, high = np.searchsorted(known, runs), np.searchsorted(known, runs, side="right")
            start = np.flatnonzero(high > low)
            text = np.searchsorted(first, start, side="right") - 1
            start, text = (x[start + length <= first[text + 1]] for x in (start, text))
            times = high[start] - low[start]  # equal items are all found
            which = np.repeat(low[start] - np.cumsum(times) + times, times) + np.arange(times.sum())
            found = np.stack([np.repeat(text, times), items[which]], axis=1)
            found, at = np.unique(found, axis=0, return_index=True)
            for (text_no, item), begin in zip(found.tolist(), np.repeat(start, times)[at].tolist()):
                yield text_no, item, 0, begin - int(first[text_no]), begin - int(first[text_no]) + length

    def search(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item number, distance, start, end) of the closest stretch for each text and item found."""
        yield from self.exact_runs(words, first)
        if not self.items or len(words) < LEAST_WORDS:
            return
        starts, sizes = self.windows(words, first)
        found = set()
        for a in range(0, len(starts), 20_000):
            start, size = starts[a : a + 20_000], sizes[a : a + 20_000]
            text = np.searchsorted(first, start, side="right") - 1
            keys = embedding_keys(words, start, size, self.walks)
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
            for row, column in zip(*np.nonzero(high > low)):
                for k in range(low[row, column], high[row, column]):
                    found.add((int(text[row]), int(self.owner[k]), int(start[row])))
        best, until = {}, {}
        for text, item, start in sorted(found):
            if start < until.get((text, item), -1):
                continue
            edits = int(self.edits[item])
            a, b = max(int(first[text]), start - edits), min(int(first[text + 1]), start + int(self.sizes[item]) + edits)
            if np.isin(self.items[item], words[a:b]).sum() < self.sizes[item] - edits:
                continue  # each word that is missing costs an edit
            distance, end = edit_distance(self.items[item], words[a:b])
            if distance <= edits:
                begin = end - edit_distance(self.items[item][::-1], words[a : a + end][::-1])[1]
                hit = (distance, a + begin - int(first[text]), a + end - int(first[text]))
                best[text, item] = min(best.get((text, item), hit), hit)
                until[text, item] = a + end
        for (text, item), hit in best.items():
            yield text, item, *hit


def find_benchmark(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, percent: int = 20, recall: float = 0.95
) -> DataFrame:
    """Find benchmark items (item_id, text) in documents (doc_id, text).

    Returns a row for each document and item found: doc_id, item_id, distance (word
    edits), start_word and end_word (of the closest stretch). Words ignore the case
    of A-Z and ASCII punctuation. At most ``percent`` edits for 100 words of the item
    are allowed. Items are searched in blocks of ITEMS_PER_BLOCK, each over all
    documents. Those under LEAST_WORDS words are found without edits only; those
    without words, or null, match nothing. A null or empty text holds nothing; repeated documents return
    repeated rows; other columns are ignored.
    """
    id_type, item_type = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    item_arrow = to_arrow_type(benchmark.schema["item_id"].dataType)
    schema = f"doc_id {id_type}, item_id {item_type}, distance int, start_word bigint, end_word bigint"
    blocks = max(1, -(-benchmark.count() // ITEMS_PER_BLOCK))
    result = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = rows.select("item_id", "text").collect()  # about ITEMS_PER_BLOCK
        items = Benchmark([r.item_id for r in rows], [r.text for r in rows], percent, recall)

        def search(batches: Iterator[pa.RecordBatch], own: Benchmark = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    words, _, _, first = words_of(folded(part.column("text")))
                    hits = list(own.search(words, first))
                    if hits:
                        text, item, distance, start, end = zip(*hits)
                        yield pa.record_batch({
                            "doc_id": part.column("doc_id").take(pa.array(text)), "item_id": pa.array([own.ids[i] for i in item], item_arrow),
                            "distance": pa.array(distance, pa.int32()), "start_word": start, "end_word": end,
                        })

        found = docs.select("doc_id", "text").mapInArrow(search, schema)
        result = found if result is None else result.union(found)
    return result


def clean_documents(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, least_words: int = 4) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found; rows without a doc_id are judged by their text too.

    Items under ``least_words`` words are everyday phrases, whose presence doesn't tell
    that a document was copied from the benchmark; they remove nothing.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    found = find_benchmark(spark, keyed, benchmark).where(F.col("distance") + F.col("end_word") - F.col("start_word") >= least_words)
    found = found.select("doc_id.*").distinct()
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return find_benchmark(spark, docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
