"""Fill-in-the-middle training texts, rearranged through a piece table.

A document never moves: it is a list of pieces, each a range of an immutable
buffer. One buffer holds the document, the other the sentinels. Cutting splits
pieces, an arrangement orders them, and digests read the ranges one by one, so
even a very long text is copied only where its new form is asked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curate.session import table_path
from llm.words import slices, text_bytes

SENTINELS = b"<P><S><M>"
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer: 0 is the text, 1 the sentinels."""

    buffer: int
    start: int
    end: int


PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = Piece(1, 0, 3), Piece(1, 3, 6), Piece(1, 6, 9)
# Places of prefix, middle and suffix among the six pieces of each form.
PLACES = {"psm": (1, 5, 3), "spm": (3, 5, 1)}


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """Split the piece that holds byte ``at`` of the sequence; at an edge an empty piece appears."""
    for i, piece in enumerate(pieces):
        size = piece.end - piece.start
        if at <= size:
            middle = piece.start + at
            return [*pieces[:i], piece._replace(end=middle), piece._replace(start=middle), *pieces[i + 1 :]]
        at -= size
    raise IndexError("cut beyond the end")


def arrange(size: int, first: int, second: int, form: str) -> list[Piece]:
    """The pieces of a text of ``size`` bytes, cut at two places, in the order of ``form``."""
    whole = [Piece(0, 0, size)]
    if form == "plain":
        return whole
    prefix, middle, suffix = cut(cut(whole, first), second) if second > first else cut(cut(whole, first), first)
    if form == "psm":
        return [PREFIX_MARK, prefix, SUFFIX_MARK, suffix, MIDDLE_MARK, middle]
    return [SUFFIX_MARK, suffix, PREFIX_MARK, prefix, MIDDLE_MARK, middle]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of ``output`` that make up the text it was arranged from.

    Sentinels do not occur in an arranged text and cannot overlap themselves, so
    the first of each after the one before it is the real one.
    """
    if form == "plain":
        return [Piece(0, 0, len(output))]
    second = output.index(SENTINELS[3:6] if form == "psm" else SENTINELS[:3], 3)
    third = output.index(SENTINELS[6:], second + 3)
    found = [Piece(0, 0, 3), Piece(0, 3, second), Piece(0, second, second + 3), Piece(0, second + 3, third),
             Piece(0, third, third + 3), Piece(0, third + 3, len(output))]
    return [found[place] for place in PLACES[form]]


def stream(pieces: list[Piece], text: bytes) -> Iterator[memoryview]:
    """The bytes that the pieces stand for, one range at a time and without a copy."""
    buffers = memoryview(text), memoryview(SENTINELS)
    return (buffers[piece.buffer][piece.start : piece.end] for piece in pieces)


def _digest(pieces: list[Piece], text: bytes) -> str:
    digest = hashlib.sha256()
    for part in stream(pieces, text):
        digest.update(part)
    return digest.hexdigest()


def _draws(doc_id) -> list[int]:
    seed = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    return [int(seed[i : i + 8], 16) for i in range(0, 32, 8)]


def _arranged(part: pa.RecordBatch) -> Iterator[tuple]:
    """Per document: units, form, code points of prefix and middle, pieces and text."""
    data, offsets = text_bytes(part.column("text"))
    starts = (data & 0xC0) != 0x80
    letter = LETTER[data]
    units = starts.copy()
    units[1:] &= ~(letter[1:] & letter[:-1])
    units[offsets[:-1][offsets[:-1] < len(data)]] = True
    at = np.flatnonzero(units)
    first_unit = np.searchsorted(at, offsets)
    for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
        begin, end = int(offsets[i]), int(offsets[i + 1])
        text = data[begin:end].tobytes()
        n = int(first_unit[i + 1] - first_unit[i])
        a, b, plain, order = _draws(doc_id)
        if not n or plain % 100 >= 100 - PLAIN_PERCENT or any(SENTINELS[s : s + 3] in text for s in (0, 3, 6)):
            yield n, "plain", None, None, arrange(end - begin, 0, 0, "plain"), text
            continue
        form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
        bounds = [int(at[first_unit[i] + u]) - begin if u < n else end - begin for u in sorted((a % (n + 1), b % (n + 1)))]
        chars = [int(np.count_nonzero(starts[begin + s : begin + e])) for s, e in ((0, bounds[0]), bounds)]
        yield n, form, *chars, arrange(end - begin, *bounds, form), text


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """Rearrange each document (doc_id, text) for fill-in-the-middle training.

    A unit is a run of ASCII letters or any other single character. Two units drawn
    from a hash of the doc_id bound the middle, so a repeated run gives the same
    texts. Returns doc_id, n (units), form (plain, psm: prefix, suffix, middle; spm:
    suffix first), prefix_chars, middle_chars (null if plain) and output. A tenth of
    the texts, empty ones and those that hold a sentinel stay plain. A null text
    counts as empty, a null doc_id is a value like any other, repeated rows give
    repeated results, and other columns are ignored.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n, form, prefix, middle, pieces, texts = zip(*_arranged(part))
                output = [b"".join(stream(p, t)) for p, t in zip(pieces, texts)]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n": pa.array(n, pa.int64()), "form": pa.array(form),
                    "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                    "output": pa.array(output, pa.binary()).cast(pa.string()),
                })

    id_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return docs.select("doc_id", "text").mapInArrow(move, schema)


def restore_texts(moved: DataFrame) -> DataFrame:
    """doc_id and text of documents that :func:`fill_in_middle` rearranged, from output and form alone; a null output is empty."""

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "output"):
                rows = [((t or "").encode(), f) for t, f in zip(part.column("output").to_pylist(), part.column("form").to_pylist())]
                texts = [b"".join(stream(restore(t, f), t)) for t, f in rows]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    return moved.select("doc_id", "form", "output").mapInArrow(back, f"doc_id {dict(moved.dtypes)['doc_id']}, text string")


def arrangement_digests(docs: DataFrame) -> DataFrame:
    """As :func:`fill_in_middle`, with digests in place of texts: of the output, and of the text restored from it."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n, form, prefix, middle, moved, restored = [], [], [], [], [], []
                for units, name, before, inside, pieces, text in _arranged(part):
                    output = b"".join(stream(pieces, text))
                    n.append(units)
                    form.append(name)
                    prefix.append(before)
                    middle.append(inside)
                    moved.append(_digest(pieces, text))
                    restored.append(_digest(restore(output, name), output))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n": pa.array(n, pa.int64()), "form": pa.array(form),
                    "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                    "output_sha256": pa.array(moved), "restored_sha256": pa.array(restored),
                })

    id_type = dict(docs.dtypes)["doc_id"]
    schema = (f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
              "output_sha256 string, restored_sha256 string")
    return docs.select("doc_id", "text").mapInArrow(digests, schema)


def middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of its new and its restored text."""
    return arrangement_digests(spark.read.parquet(table_path(tables_dir, "documents")))
