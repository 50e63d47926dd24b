"""URL filter: host and path rules first, character language models for the rest.

Two variable-order Markov models are trained on the characters of URLs that rules
accept and reject. A URL that no rule covers is judged by the difference of its log
likelihoods per character, against a threshold calibrated on URLs held out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.session import table_path
from llm.words import BASE, BYTE_VALUES, mix, slices, text_bytes

ORDERS = 6  # up to five characters of context
LEAST_BITS = 12  # of a cell's number; more contexts in the URLs get more cells
SMOOTHING = 4.0
HELD_OUT = 10
DIGITS = np.where((np.arange(256) >= 48) & (np.arange(256) <= 57), 48, np.arange(256)).astype(np.uint8)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Verdict, host (with its subdomains) and beginning of the path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, UPPER.lower()), path


def apply_rules(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, site, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        rule, verdict = F.when(fits, site + start).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character its text, and by order the hashes of its context and of context with character."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    pad = ORDERS - 1
    owner = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(data)) + (owner + 1) * pad  # each text follows a run of zeros, so that no context crosses texts
    padded = np.zeros(len(data) + (len(size) + 1) * pad, np.uint8)
    padded[at] = DIGITS[data]
    context, pairs, contexts = np.zeros(len(data), np.uint64), [], []
    for order in range(ORDERS):
        if order:
            context = context * BASE + BYTE_VALUES[padded[at - order]] + np.uint64(order)
        for key, out in ((context, contexts), (context * BASE + BYTE_VALUES[padded[at]] + np.uint64(7), pairs)):
            out.append(mix(key + np.uint64(order)))
    return owner, np.array(contexts), np.array(pairs)


def _cells(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hashes, a row for each order, as cells of one table with ``2 ** bits`` for each order."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64) + (np.arange(ORDERS) << bits)[:, None]


@dataclass
class UrlModel:
    """Counts of contexts and of contexts with the next character, for rejected (0) and accepted (1) URLs."""

    contexts: np.ndarray
    pairs: np.ndarray
    bits: int
    threshold: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log likelihood per character under the accepted model less that under the rejected one."""
        owner, *keys = _keys(texts)
        contexts, pairs = (_cells(k, self.bits) for k in keys)
        chances = []
        for side in (0, 1):
            chance = np.full(len(owner), 1 / 256)
            for context, pair in zip(contexts, pairs):  # a context never seen leaves the shorter one's estimate
                seen = self.contexts[side][context]
                chance = (np.minimum(self.pairs[side][pair], seen) + SMOOTHING * chance) / (seen + SMOOTHING)
            chances.append(np.log(chance))
        total = np.bincount(owner, chances[1] - chances[0], minlength=len(texts))
        return total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)


def table_bits(known: DataFrame) -> int:
    """Bits for at least two cells to each distinct longest context with its next character."""

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "address", 1 << 20):
                yield pa.record_batch({"key": np.unique(_keys(part.column("address"))[2][-1]).view(np.int64)})

    distinct = known.mapInArrow(longest, "key bigint").agg(F.approx_count_distinct("key", 0.02)).first()[0]
    return max(LEAST_BITS, (2 * distinct).bit_length())


def train(known: DataFrame) -> UrlModel:
    """Train on all rows of (address, accepted) but each tenth address, which calibrates the threshold.

    The table of counts grows with the distinct contexts in the addresses, not with their number.
    """
    bits = table_bits(known)
    cells = ORDERS << bits
    held = F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "address", 1 << 20):
                owner, *keys = _keys(part.column("address"))
                accepted = part.column("accepted").to_numpy(zero_copy_only=False)[owner].astype(np.int64)
                for kind, own in enumerate(keys):
                    codes = ((np.int64(kind) * cells + _cells(own, bits)) * 2 + accepted).ravel()
                    codes, n = np.unique(codes, return_counts=True)
                    yield pa.record_batch({"cell": codes, "n": n})

    counts = known.where(~held).mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(4 * cells, np.float32)  # bounds the rows above, too
    table[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    contexts, pairs = table.reshape(2, cells, 2).transpose(0, 2, 1)
    model = UrlModel(contexts, pairs, bits)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.clip(model.scores(batch.column("address")) * 100, -1000, 1000).round().astype(np.int32)
            yield pa.record_batch({"step": steps, "accepted": batch.column("accepted")})

    held_out = known.where(held).mapInArrow(score, "step int, accepted boolean").groupBy("step", "accepted").count().collect()
    sides = np.zeros((2, 2003))
    for row in held_out:
        sides[int(row.accepted), row.step + 1001] += row["count"]
    if sides.sum(axis=1).all():
        rejected, accepted = np.cumsum(sides, axis=1) / sides.sum(axis=1, keepdims=True)
        gain = rejected - accepted  # the share of rejected URLs at or below a threshold less that of accepted ones
        best = np.flatnonzero(gain >= gain.max() - 1e-12)
        model.threshold = (best[len(best) // 2] - 1001 + 0.5) / 100
    elif not sides[0].any():
        model.threshold = -np.inf
    return model


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every row of (page_id, url): returns page_id, host, path, rule and verdict (allow or block).

    The longest fitting rule decides. Without one the character models do; a URL
    without host and path says nothing and is allowed. If the rules reject no URL
    there is nothing to learn from, and the rest is allowed. Repeated rows return
    as often as they occur; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("verdict"), F.concat("host", "path").alias("address"))
    known = rows.where("verdict IS NOT NULL").select("address", (F.col("verdict") == "allow").alias("accepted"))
    model = train(known)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            open_ = batch.column("verdict").is_null().to_numpy(zero_copy_only=False)
            address = batch.column("address")
            bad = np.zeros(batch.num_rows, bool)
            bad[open_] = model.scores(address.filter(pa.array(open_))) < model.threshold
            bad &= pc.binary_length(address).to_numpy(zero_copy_only=False) > 0
            judged = pa.array(np.where(bad, "block", "allow"), pa.string())
            kept = ["page_id", "host", "path", "rule"]
            columns = [batch.column(c) for c in kept]
            yield pa.record_batch([*columns, pc.coalesce(batch.column("verdict"), judged)], names=[*kept, "verdict"])

    id_type = dict(pages.dtypes)["page_id"]
    return rows.mapInArrow(decide, f"page_id {id_type}, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")))
