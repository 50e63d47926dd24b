"""Token-id shards, compressed by Re-Pair grammars that allow random access.

Documents are encoded in ascending doc_id order and cut into shards. In each shard
frequent pairs of neighbouring ids are replaced by new symbols, round after round;
the rules, and how many ids each symbol stands for, are stored with the symbols
left over, so any stretch of ids can be decoded without the rest. A shard is one
row of a Parquet table, which any executor can read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curate.session import scratch_path, table_path
from llm.words import BASE, slices, text_bytes

END = 2
SHARD_TOKENS = 1 << 20
SYMBOLS = 1 << 16  # symbols are stored in two bytes, or in four if a shard's ids alone need more
LEAST_USES = 12
ROUNDS = 8
CELL_BITS = 19
KNOWN_PIECES = 400_000
SLICE_BYTES = 8 << 20
ENCODERS: dict[str, Encoder] = {}
# A word of Latin letters is never split before byte-pair merging. Byte-level models name these bytes by other characters.
LATIN_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+$"
BYTE_NAMES = np.arange(256, dtype="<u2")
BYTE_NAMES[[*range(10), *range(11, 33), *range(127, 161), 173]] = [*range(256, 266), *range(267, 324)]
SHARDS = (
    "part int, shard int, tokens_before bigint, n_tokens bigint, doc_ids array<{0}>, doc_tokens array<bigint>, "
    "rules binary, rounds array<int>, lengths binary, symbols binary"
)


def _kinds() -> np.ndarray:
    kind = np.full(256, OTHER, np.uint8)
    kind[33:127] = MARK
    kind[[*range(65, 91), *range(97, 123)]] = LETTER
    kind[48:58] = DIGIT
    kind[39] = APOSTROPHE
    kind[9:14] = BREAK
    kind[32] = SPACE
    kind[128:] = WIDE
    return kind


def _cuts() -> np.ndarray:
    cuts = np.zeros((8, 8), bool)
    cuts[[LETTER, DIGIT, MARK, APOSTROPHE, WIDE], SPACE] = True
    cuts[[LETTER, DIGIT, MARK, APOSTROPHE, WIDE], BREAK] = True
    cuts[[LETTER, DIGIT], MARK] = cuts[[LETTER, DIGIT], APOSTROPHE] = True
    cuts[LETTER, DIGIT] = cuts[DIGIT, LETTER] = cuts[MARK, LETTER] = cuts[MARK, DIGIT] = cuts[APOSTROPHE, DIGIT] = True
    return cuts.ravel()


OTHER, LETTER, DIGIT, MARK, APOSTROPHE, SPACE, BREAK, WIDE = range(8)
KINDS, CUTS = _kinds(), _cuts()


def piece_starts(data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where the pieces of joined texts begin; a text marked ``whole`` is one piece.

    A byte-level tokenizer never joins letters, digits and marks with each other, nor
    with white space after them, so cutting there leaves the ids as they are. It may
    join a space with what follows, and an apostrophe with letters.
    """
    kind = KINDS[data]
    at = np.flatnonzero(CUTS[kind[:-1] << 3 | kind[1:]])
    wide = at[kind[at] == WIDE]
    two, three = data[np.maximum(wide - 1, 0)], data[np.maximum(wide - 2, 0)]
    # White space beyond ASCII ends in one of these pairs of bytes, or in those of few other characters.
    blank = ((two == 0xC2) & np.isin(data[wide], (0x85, 0xA0))) | (np.isin(three, (0xE1, 0xE2, 0xE3)) & np.isin(two, (0x9A, 0x80, 0x81)))
    cut = np.zeros(len(data) + 1, bool)
    cut[at + 1] = True
    cut[wide[blank] + 1] = False
    for text in np.flatnonzero(whole):
        cut[offsets[text] : offsets[text + 1]] = False
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Encodes whole texts piece by piece, remembering the ids of pieces.

    Only new pieces meet the tokenizer, and no work is done for each single word.
    Texts that hold one of the tokenizer's added tokens are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.recent = np.zeros(0, bool)
        rest = json.loads(self.tokenizer.to_str())
        split = {key: (rest["pre_tokenizer"] or {}).get(key) for key in ("type", "add_prefix_space", "use_regex")}
        steps = any(rest[key] for key in ("normalizer", "post_processor", "truncation", "padding"))
        latin = pc.match_substring_regex(pa.array(self.added, pa.string()), LATIN_WORD)
        self.byte_level = split == {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True} and not steps and not any(latin.to_pylist())

    @classmethod
    def of_worker(cls, path: str) -> Encoder:
        """The encoder of this Python worker, kept for the tasks that follow."""
        if path not in ENCODERS:
            ENCODERS[path] = cls(path)
        return ENCODERS[path]

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        """Ids of pieces by the tokenizer; plain words go straight to its model, which saves half the time."""
        plain = pc.match_substring_regex(pieces, LATIN_WORD) if self.byte_level else pa.array(np.zeros(len(pieces), bool))
        data = np.frombuffer("\n".join(pieces.filter(plain).to_pylist()).encode(), np.uint8)
        words = BYTE_NAMES[data].tobytes().decode("utf-16-le").split("\n") if len(data) else []
        tokenize, ids, sizes = self.tokenizer.model.tokenize, [], [0]
        for word in words:
            found = tokenize(word)
            ids += [token.id for token in found]
            sizes.append(len(found))
        for found in self.tokenizer.encode_batch_fast(pieces.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False):
            ids += found.ids
            sizes.append(len(found))
        ends, ids = np.cumsum(sizes, dtype=np.int64) * 4, np.array(ids, np.uint32)
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        return ids.take(pa.array(np.argsort(order)))

    def _ids(self, pieces: pa.Array) -> pa.Array:
        """Ids of distinct pieces. Known ones are found by Arrow; only new ones become Python strings."""
        at = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(at.is_null())
        place = at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = len(self.pieces) + np.arange(len(new))
        self.pieces, self.ids = pa.concat_arrays([self.pieces, new]), pa.concat_arrays([self.ids, self._encode_new(new)])
        self.recent = np.append(self.recent, np.ones(len(new), bool))
        self.recent[place] = True
        out = self.ids.take(pa.array(place))
        if self.recent.sum() > KNOWN_PIECES:  # pieces not met since the last time are forgotten
            kept = pa.array(self.recent)
            self.pieces, self.ids = self.pieces.filter(kept), self.ids.filter(kept)
            self.recent = np.zeros(len(self.pieces), bool)
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return [b""] * len(texts)
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        starts = piece_starts(data, offsets, whole)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        pieces = pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(data)).dictionary_encode()
        ids = self._ids(pieces.dictionary).take(pieces.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, offsets)]
        joined = memoryview(ids.buffers()[2])
        return [bytes(joined[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def _cells(pairs: np.ndarray) -> np.ndarray:
    """A cell of a hash table for each pair."""
    return (pairs * BASE >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _places(chosen: np.ndarray, pairs: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Where each pair stands in the sorted array ``chosen``; for a pair that is not in it, any place."""
    own, order = _cells(chosen), np.arange(len(chosen))
    table = np.zeros(1 << CELL_BITS, np.int32)
    table[own] = order
    table[own[table[own] != order]] = len(chosen)  # a cell of several pairs: these are searched for
    at = table[cells]
    shared = np.flatnonzero(at == len(chosen))
    at[shared] = np.minimum(np.searchsorted(chosen, pairs[shared]), len(chosen) - 1)
    return at


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Re-Pair: returns the rules (symbol pairs), the number of rules after each round and the symbols.

    ``ends`` marks the last id of each document; no rule crosses it. In a round every
    pair in frequent use gets a symbol, and its uses are replaced from left to right.
    """
    symbols = ids.astype(np.uint32)
    first = int(ids.max(initial=0)) + 1
    rules, rounds = [np.zeros((0, 2), np.uint32)], []
    for _ in range(ROUNDS):
        wide = symbols.astype(np.uint64)
        inner = np.flatnonzero(~ends[:-1])
        pair = (wide[:-1] << np.uint64(32) | wide[1:])[inner]
        cell = _cells(pair)
        often = np.flatnonzero((np.bincount(cell, minlength=1 << CELL_BITS) >= LEAST_USES)[cell])
        inner, pair, cell = inner[often], pair[often], cell[often]
        chosen, uses = np.unique(pair, return_counts=True)
        most = (SYMBOLS - first if first <= SYMBOLS else SYMBOLS) - sum(map(len, rules))
        good = np.argsort(-uses, kind="stable")[: max(0, most)]
        chosen = np.sort(chosen[good[uses[good] >= LEAST_USES]])
        if not len(chosen):
            break
        at = _places(chosen, pair, cell)
        hit = np.flatnonzero(chosen[at] == pair)
        inner, at = inner[hit], at[hit]
        start = np.append(True, inner[1:] != inner[:-1] + 1)[: len(inner)]
        run = np.maximum.accumulate(np.where(start, inner, 0))
        free = np.flatnonzero((inner - run) % 2 == 0)  # of overlapping uses every other one
        inner, at = inner[free], at[free]
        symbols[inner] = (first + sum(map(len, rules)) + at).astype(np.uint32)
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        rounds.append(sum(map(len, rules)))
        stay = np.ones(len(symbols), bool)
        stay[inner + 1] = False
        ends[inner] |= ends[inner + 1]
        symbols, ends = symbols[stay], ends[stay]
    return np.concatenate(rules), rounds, symbols


def _width(first: int) -> type:
    return np.uint16 if first <= SYMBOLS else np.uint32


def expand(symbols: np.ndarray, rules: np.ndarray, rounds: list[int], first: int) -> np.ndarray:
    """Undo the rules, the latest round first."""
    symbols = symbols.astype(np.uint32)
    for begin in [0, *rounds][-2::-1] if rounds else []:
        made = symbols >= first + begin
        pairs = rules[symbols[made].astype(np.int64) - first]
        at = np.arange(len(symbols)) + np.cumsum(made) - made
        out = np.empty(len(symbols) + len(pairs), np.uint32)
        out[at] = symbols
        out[at[made]], out[at[made] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


class Shard:
    """One stored shard, opened for reading."""

    def __init__(self, row: dict):
        self.rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
        self.lengths = np.frombuffer(row["lengths"], np.uint32)
        self.first = int(self.lengths[0])
        self.rounds, self.symbols = list(row["rounds"]), np.frombuffer(row["symbols"], _width(self.first))
        size = np.ones(max(SYMBOLS, self.first + len(self.rules)), np.int64)
        size[self.first : self.first + len(self.rules)] = self.lengths[1:]
        self.ends = np.cumsum(size[self.symbols])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, decoding only the symbols that hold them."""
        a, b = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[a - 1]) if a else 0
        return expand(self.symbols[a : b + 1], self.rules, self.rounds, self.first)[start - before : stop - before]


def pack(documents: list[bytes]) -> dict:
    """The stored form of some encoded documents."""
    ids = np.frombuffer(b"".join(documents), np.uint32)
    ends = np.zeros(len(ids), bool)
    ends[np.cumsum([len(d) // 4 for d in documents]) - 1] = True
    rules, rounds, symbols = compress(ids, ends)
    first = int(ids.max(initial=0)) + 1
    lengths = np.ones(first + len(rules), np.uint32)
    for begin, end in zip([0, *rounds], rounds):
        lengths[first + begin : first + end] = lengths[rules[begin:end]].sum(axis=1)
    return {
        "rules": rules.tobytes(), "rounds": rounds, "symbols": symbols.astype(_width(first)).tobytes(),
        "lengths": np.append(np.uint32(first), lengths[first:]).astype(np.uint32).tobytes(),
    }


def write_shards(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode documents (doc_id, text) with the tokenizer file ``tokenizer`` into a new table of shards at ``path``.

    Every document gets the id END after its text; a null text is only that id.
    Documents follow by ascending doc_id, then text; a null doc_id comes first.
    Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType
    shards = SHARDS.format(id_type.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(shards))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder.of_worker(tokenizer), TaskContext.get().partitionId()
        names, documents, held, before, number = [], [], 0, 0, 0
        end = np.array([END], np.uint32).tobytes()

        def finished() -> pa.RecordBatch:
            row = {
                "part": part, "shard": number, "tokens_before": before, "n_tokens": held, "doc_ids": names,
                "doc_tokens": [len(d) // 4 for d in documents], **pack(documents),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                for name, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text"))):
                    names.append(name)
                    documents.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= SHARD_TOKENS:
                        yield finished()
                        before, number, held, names, documents = before + held, number + 1, 0, [], []
        if documents:
            yield finished()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, shards).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode all documents of a table of shards: doc_id, start (ids before it in the whole table), n_tokens and ids."""
    table = spark.read.parquet(path)
    # A row for each partition that was written.
    sizes = table.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("part").alias("_part"), F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                shard = Shard(row.select(["rules", "rounds", "symbols", "lengths"]).to_pylist()[0])
                n = row.column("doc_tokens").flatten().to_numpy()
                start = np.cumsum(n) - n
                for a in range(0, len(n), 500):
                    own = n[a : a + 500]
                    ids = shard.ids(int(start[a]), int(start[a] + own.sum())).tobytes()
                    cuts = np.append(0, np.cumsum(own)) * 4
                    yield pa.record_batch({
                        "part": np.full(len(own), row.column("part")[0].as_py(), np.int32),
                        "doc_id": row.column("doc_ids").flatten()[a : a + 500],
                        "start": start[a : a + 500] + row.column("tokens_before")[0].as_py(), "n_tokens": own,
                        "ids": pa.array([ids[x:y] for x, y in zip(cuts[:-1], cuts[1:])], pa.binary()),
                    })

    id_type = table.schema["doc_ids"].dataType.elementType.simpleString()
    rows = table.mapInArrow(decode, f"part int, doc_id {id_type}, start bigint, n_tokens bigint, ids binary")
    rows = rows.join(F.broadcast(starts), F.col("part") == F.col("_part"))
    return rows.select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into shards, read them back and digest the ids of each document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-shards")
    write_shards(spark.read.parquet(table_path(tables_dir, "documents")), path, tokenizer)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
