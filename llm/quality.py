"""Quality classifier from weak labels.

Several cheap heuristics (labellers) each raise an objection to a document or stay
silent. Expectation-maximisation over the counts of objection patterns in the whole
corpus estimates how often each labeller speaks up for bad and for good documents,
hence how accurate it is and how probably a pattern means a bad document. These
posterior labels train a hashed linear scorer, which then judges every document
from its own words and shapes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql import functions as F

from curate.session import table_path
from llm.words import BASE, BYTE_VALUES, folded, mix, slices, text_bytes, words_of

SHAPES = ["symbols", "marks", "capitals", "repeats", "few_words"]
LIMITS = np.array([0.05, 0.05, 0.2, 0.1, 0.65])  # shares of a text's words from which the labellers above object
STEPS = np.array([0.02, 0.05, 0.1, 0.2, 0.4, 0.7])
LISTS = 3  # of insulting stems, each stem in all but one
LABELLERS = len(SHAPES) + LISTS
STEM = 4
LABELLED_ROWS, TRAINING_ROWS = 20_000, 10_000
TELLING = 8  # times as frequent in toxic documents as in others, for a stem to count as insulting
FEATURES = 1 << 20
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"*$&%#!|@~^=+<>_", np.uint8))
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)


@dataclass
class Described:
    """Objections of each text as bits, and its features as (text number, bucket) pairs."""

    votes: np.ndarray
    owners: np.ndarray
    buckets: np.ndarray


def stems_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the first STEM characters of each word, without regard to case and ASCII punctuation."""
    texts = folded(texts)
    data, _ = text_bytes(texts)
    _, starts, ends, first = words_of(texts)
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), [len(data)] * STEM)
    stop = np.minimum(letters[np.searchsorted(letters, starts) + STEM], ends)
    long = letters[np.searchsorted(letters, starts) + STEM - 1] < ends
    starts, size = starts[long], (stop - starts)[long]
    stems = np.zeros(len(starts), np.uint64)
    for i in range(int(size.max(initial=0))):
        stems = np.where(i < size, stems * BASE + BYTE_VALUES[data[np.minimum(starts + i, len(data) - 1)]], stems)
    return np.repeat(np.arange(len(texts)), np.diff(first))[long], mix(stems)


def describe(texts: pa.Array, insults: np.ndarray, wanted: np.ndarray | None = None) -> Described:
    """Look at whole texts; ``insults`` are sorted stems; with ``wanted``, only stems in buckets it flags are returned."""
    data, _ = text_bytes(texts)
    hashes, starts, ends, first = words_of(texts)
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((hashes, owner))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeats = np.zeros(len(order), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    second, last = np.minimum(starts + 1, ends - 1), data[ends - 1]
    symbols = SYMBOLS[last]
    marks = symbols & ((ends - starts == 1) | (data[np.maximum(ends - 2, 0)] == last))
    capitals = (ends - starts > 1) & CAPITALS[data[starts]] & CAPITALS[data[second]]
    found = [symbols, marks, capitals, repeats, again]
    shares = np.stack([np.bincount(owner[flags], minlength=len(n)) / (n + 8) for flags in found])
    votes = ((shares > LIMITS[:, None]) << np.arange(len(SHAPES))[:, None]).sum(axis=0)

    speaker, stems = stems_of(texts)
    said = np.isin(stems, insults)
    for skipped in range(LISTS):
        own = speaker[said][stems[said] % np.uint64(LISTS) != skipped]
        votes |= (np.bincount(own, minlength=len(n)) >= 2).astype(np.int64) << (len(SHAPES) + skipped)
    buckets = (stems >> np.uint64(44)).astype(np.int64)
    if wanted is not None:
        speaker, buckets = speaker[wanted[buckets]], buckets[wanted[buckets]]
    pairs, times = np.unique(speaker * FEATURES + buckets, return_counts=True)
    pairs = np.repeat(pairs, np.minimum(times, 3))
    levels = np.searchsorted(STEPS, shares) + np.arange(len(SHAPES))[:, None] * (len(STEPS) + 1)
    shapes = np.tile(np.arange(len(n)), len(SHAPES))
    return Described(votes, np.append(pairs // FEATURES, shapes), np.append(pairs % FEATURES, FEATURES + levels.ravel()))


def insulting_stems(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> np.ndarray:
    """Word stems that mark toxic documents, from about ``rows`` labelled ones (doc_id, toxic), chosen by a hash of doc_id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                speaker, stems = stems_of(part.column("text"))
                order = np.lexsort((stems, speaker))
                speaker, stems = speaker[order], stems[order]
                new = np.append(True, (stems[1:] != stems[:-1]) | (speaker[1:] != speaker[:-1]))[: len(stems)]
                toxic = part.column("_toxic").to_numpy(zero_copy_only=False).astype(np.int64)[speaker[new]]
                yield pa.record_batch({"stem": stems[new].view(np.int64), "toxic": toxic, "fine": 1 - toxic})

    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    total = labels.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1, rows / max(total, 1)) * 1_000_000)
    known = F.broadcast(labels.where(chosen).select(F.col("doc_id").alias("_id"), F.col("_toxic").cast("int")))  # about `rows` rows
    texts = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_id")).select("text", "_toxic")
    sums = labels.where(chosen).agg(F.sum(F.col("_toxic").cast("int")), F.count("*")).first()
    toxic, fine = sums[0] or 0, sums[1] - (sums[0] or 0)
    stems = texts.mapInArrow(count, "stem bigint, toxic bigint, fine bigint").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("fine").alias("fine")
    )
    telling = (F.col("toxic") >= 8) & (F.col("toxic") * (fine + 1) > TELLING * (F.col("fine") + 0.5) * (toxic + 1))
    found = stems.where(telling).select("stem").toPandas()["stem"]  # fewer than the words of the labelled rows
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Fit how often labellers object to bad and to good documents; returns P(bad) for each pattern and those rates."""
    votes = (patterns[:, None] >> np.arange(LABELLERS)) & 1
    bad = np.where(votes.any(axis=1), 0.9, 0.05)
    for _ in range(rounds):
        chances, rates = [], []
        for weight in (counts * bad, counts * (1 - bad)):
            rate = (weight @ votes + 0.01) / (weight.sum() + 1)
            chance = np.log(weight.sum() + 1) + votes @ np.log(rate) + (1 - votes) @ np.log1p(-rate)
            chances.append(chance)
            rates.append(rate)
        bad = 1 / (1 + np.exp(np.clip(chances[1] - chances[0], -50, 50)))
    return bad, np.array(rates)


def train_scorer(
    owners: np.ndarray, buckets: np.ndarray, bad: np.ndarray, times: np.ndarray, rounds: int = 200
) -> tuple[np.ndarray, float]:
    """Logistic regression on hashed features with an L1 penalty, by accelerated proximal steps; a text counts ``times``."""
    weights, bias, momentum = np.zeros(FEATURES + 64), 0.0, 1.0
    used, column = np.unique(buckets, return_inverse=True)
    enough = np.bincount(column, times[owners]) >= 10
    column, owners = (np.cumsum(enough) - 1)[column[enough[column]]], owners[enough[column]]
    used = used[enough]
    w, ahead = np.zeros(len(used)), np.zeros(len(used))
    n = times.sum()
    spread = 1 / np.sqrt(np.maximum(np.bincount(column, times[owners], minlength=len(used)) / n, 1e-4))  # rare features step further
    rate = 4 / (1 + len(SHAPES))
    for _ in range(rounds):
        score = bias + np.bincount(owners, ahead[column], minlength=len(bad))
        error = times * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - bad)
        slope = np.bincount(column, error[owners], minlength=len(used)) / n
        new = ahead - rate * spread * slope
        new = np.sign(new) * np.maximum(np.abs(new) - rate * spread * 3e-4, 0)
        bias -= rate * error.sum() / n
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / following * (new - w), new, following
    weights[used] = w
    return weights, bias


@dataclass
class Scorer:
    insults: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.wanted = self.weights[:FEATURES] != 0

    def badness(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is bad."""
        seen = describe(texts, self.insults, self.wanted)
        score = self.bias + np.bincount(seen.owners, self.weights[seen.buckets], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def training_texts(docs: DataFrame, share: float) -> DataFrame:
    """A sample of about ``share`` of the rows: each of its texts once, with the number of rows it stands for (times).

    A hash of the text rounds its number of copies times ``share`` up or down, so
    copies weigh what they weigh in the table and never flood the sample.
    """
    hashed = docs.select("text", F.xxhash64("text").alias("_hash"))
    part = F.pmod("_hash", F.lit(1_000_000)) / 1_000_000
    counts = hashed.groupBy("_hash").agg(F.count("*").alias("_rows"))
    chosen = counts.select("_hash", F.ceil(F.col("_rows") * F.lit(share) - part).alias("times")).where("times > 0")
    rows = hashed.join(F.broadcast(chosen), "_hash")  # no more texts than rows in the sample
    return rows.groupBy("_hash", "times").agg(F.first("text").alias("text")).select("text", "times")


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Scorer:
    """Fit the label model on all documents with a text and the scorer on about ``rows`` of them."""

    docs = docs.where("text <> ''")
    insults = insulting_stems(docs, labels)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                patterns, n = np.unique(describe(part.column("text"), insults, np.zeros(FEATURES, bool)).votes, return_counts=True)
                yield pa.record_batch({"pattern": patterns.astype(np.int32), "n": n})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                seen = describe(part.column("text"), insults)
                order = np.argsort(seen.owners, kind="stable")
                ends = np.searchsorted(seen.owners[order], np.arange(part.num_rows + 1)).astype(np.int32)
                buckets = pa.ListArray.from_arrays(ends, seen.buckets[order].astype(np.int32))
                yield pa.record_batch({"pattern": seen.votes.astype(np.int32), "buckets": buckets, "times": part.column("times")})

    counts = docs.select("text").mapInArrow(vote, "pattern int, n bigint").groupBy("pattern").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()  # a row for each pattern, 2 ** LABELLERS at most
    total = int(counts["n"].sum())
    if not total:
        return Scorer(insults, np.zeros(FEATURES + 64), -1.0)
    patterns = counts["pattern"].to_numpy(np.int64)
    bad, _ = label_model(patterns, counts["n"].to_numpy(np.float64))
    sample = training_texts(docs, min(1.0, rows / total)).mapInArrow(learn, "pattern int, buckets array<int>, times bigint").toArrow()
    sample = sample.combine_chunks()
    if not sample.num_rows:
        return Scorer(insults, np.zeros(FEATURES + 64), -1.0)
    lists = sample["buckets"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    posterior = np.zeros(1 << LABELLERS)
    posterior[patterns] = bad
    weights, bias = train_scorer(
        np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy().astype(np.int64), posterior[sample["pattern"].to_numpy()],
        sample["times"].to_numpy().astype(np.float64),
    )
    return Scorer(insults, weights, bias)


def good_documents(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (any columns with a text) that the classifier accepts.

    A row goes if its text is bad with a probability over ``limit``: mostly symbols,
    capitals or repeated words, or insulting. A null or empty text gives no reason
    to go. Equal texts share their fate; no rows give no rows.
    """
    scorer = fit(docs, labels)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(scorer.badness(part.column("text")) <= limit))

    return docs.mapInArrow(accept, docs.schema)


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and badness (0 to 1) of every row of ``docs``."""
    scorer = fit(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"doc_id": part.column("doc_id"), "badness": scorer.badness(part.column("text"))})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("badness", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def accepted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their badness."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    return scored_documents(docs, labels).where("badness <= 0.5").withColumn("kept", F.lit(True))
