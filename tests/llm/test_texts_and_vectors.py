"""Fill-in-the-middle texts, text-shape rules and vector codes against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from llm import digest_index, fill_middle, text_shape, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> dict[int, str | None]:
    rng = random.Random(8)
    letters = ["ab", "Äö", "x1", ".", " ", "\n", "  ", "日本", "🙂", "<P", "|", "word", "Word"]
    rows = {i: "".join(rng.choices(letters, k=i * 3)) for i in range(60)}
    return rows | {100: None, 101: "", 102: "a", 103: "é", 104: "has <S> inside", 105: "<<", 106: "many words " * 9000, 107: "z" * 90_000}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "xx", "s") for i, t in texts().items()]
    return spark.createDataFrame(rows, "doc_id int, text string, lang string, output string")


def test_fill_in_middle_matches_plain_slices_and_restores(docs):
    moved = fill_middle.fill_in_middle(docs.union(docs.where("doc_id < 5"))).cache()
    restored = {r.doc_id: r.text for r in fill_middle.restore_texts(moved).collect()}
    digests = {r.doc_id: r for r in fill_middle.arrangement_digests(docs).collect()}
    rows = moved.collect()
    assert len(rows) == len(texts()) + 5 and {r.form for r in rows} == {"plain", "psm", "spm"}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in rows:
        text = texts()[r.doc_id] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert r.n == len(units) and restored[r.doc_id] == text
        assert (digests[r.doc_id].output_sha256, digests[r.doc_id].restored_sha256) == (sha(r.output), sha(text))
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        seed = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        a, b = sorted(int(seed[i : i + 8], 16) % (len(units) + 1) for i in (0, 8))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        wanted = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[r.form]
        assert (r.output, r.prefix_chars, r.middle_chars) == (wanted, len(prefix), len(middle))
    assert fill_middle.fill_in_middle(docs.where("false")).count() == 0


def test_basic_text_counts_match_a_plain_scan(spark, docs):
    extra = {200: "one two three four five six " * 3, 201: "a b c d e x a b c d e", 202: "\n".join(["same", " ", "same", "", "same "]), 203: "a a a a a a"}
    rows = docs.select("doc_id", "text", "lang").union(spark.createDataFrame([(i, t, "xx") for i, t in extra.items()], "a int, b string, c string"))
    got = {r.doc_id: r for r in text_shape.judge(spark, rows).collect()}
    everything = texts() | extra
    assert len(got) == len(everything)
    for i, text in everything.items():
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
        often, covered = Counter(runs), set()
        for at, run in enumerate(runs):
            if often[run] > 1:
                covered.update(range(at, at + 5))
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert tuple(got[i])[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed,
        )
        assert not (failed and got[i].kept)
    assert text_shape.judge(spark, docs.where("false")).count() == 0


def test_text_unlike_its_language_is_rejected(spark):
    """Invented prose in two languages, some of it shouted, set in tables or full of symbols."""
    rng = random.Random(4)
    syllables = {"aa": "ba be bi bo bu da de di do du".split(), "bb": "шо ше ши жа жо жу ро ре".split()}
    small = {"aa": "the of and to in".split(), "bb": "и в не на что".split()}
    def prose(lang, k):
        return [rng.choice(small[lang]) if rng.random() < 0.5 else "".join(rng.choices(syllables[lang], k=4)) for _ in range(k)]
    rows = [(i, " ".join(prose("ab"[i % 2] * 2, 40 + i)) + ".", "ab"[i % 2] * 2) for i in range(200)]
    bad = {
        900: " ".join(prose("aa", 90)).upper(), 901: " ".join(w + "***" for w in prose("aa", 90)),
        902: " | ".join("".join(rng.choices(syllables["aa"], k=4)) for _ in range(90)), 903: " ".join(prose("bb", 90)).upper(),
        904: " ".join("".join(rng.choices(syllables["aa"], k=4)) for _ in range(90)), 905: " ".join(prose("bb", 90)),
    }
    rows += [(i, t, "bb" if i == 903 else "aa") for i, t in bad.items()]
    kept = {r.doc_id for r in text_shape.judge(spark, spark.createDataFrame(rows, "doc_id int, text string, lang string")).where("kept").collect()}
    assert kept == set(range(200))


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.floor(vectors * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: np.square(points[:, :, None] - books[None]).sum(-1)
    for _ in range(rounds):
        codes = nearest().argmin(-1)
        for part in range(parts):
            for entry in range(books.shape[1]):
                mine = points[codes[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(0) // len(mine)
    return nearest().argmin(-1), nearest().min(-1).sum(-1), books


@pytest.mark.parametrize("rows, entries", [(400, 16), (9, 16), (1, 4), (300, 64)])
def test_vector_codes_match_all_distances(spark, rows, entries):
    rng = np.random.default_rng(rows)
    vectors = rng.normal(size=(rows, 12)).astype(np.float32)
    vectors[rows // 2 :] = vectors[: rows - rows // 2]  # repeated vectors tie
    bad = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    table = [(i, v.tolist(), None if i % 3 else i % 2, 0) for i, v in enumerate(vectors)] + [(-i - 1, v, 1, 0) for i, v in enumerate(bad)]
    random.Random(1).shuffle(table)
    frame = spark.createDataFrame(table, "vec_id int, embedding array<float>, label int, whole int")
    found, books = vector_codes.compress(spark, frame, 4, entries, 3)
    codes, errors, wanted = plain_codes(vectors, 4, entries, 3)
    assert np.array_equal(books, wanted)
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == {
        i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(rows)
    }


def test_vectors_of_no_use_give_no_codes(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id int, embedding array<float>, label int")
    assert vector_codes.compress(spark, none)[0].count() == 0
    assert vector_codes.compress(spark, none.where("false"))[0].count() == 0


def test_index_has_one_file_for_each_bucket_at_any_partition_count(spark):
    spark.sql("DROP TABLE IF EXISTS many_partitions")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "211")
    try:
        digest_index.ingest(spark, spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text"), "many_partitions", 8)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert spark.table("many_partitions").count() == 3000
    assert len(spark.table("many_partitions").inputFiles()) == 8


def test_extra_columns_of_any_name_survive_exact_dedup(spark):
    rows = spark.createDataFrame([(1, "a", 5, "x", 7), (2, "a", 6, "y", 8)], "doc_id int, text string, digest int, `repeat` string, `row` int")
    kept = digest_index.distinct_documents(spark, rows)
    assert kept.columns == rows.columns and [tuple(r) for r in kept.collect()] == [(2, "a", 6, "y", 8)]
