"""Corpus operators against brute-force versions and round trips, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from llm import decontaminate, digest_index, near_join, packing, quality, shards, substrings, token_shards, url_filter, wrappers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(4000)]
    base = [" ".join(rng.choices(words, k=k)) for k in (60, 90, 140, 220, 30)]
    passage = " ".join(rng.choices(words, k=25))
    rows = {i: t for i, t in enumerate(base)}
    rows |= {10 + i: base[i % 5] for i in range(8)}
    rows |= {30 + i: re.sub(r"\S+$", f"end{i}", base[3]) for i in range(12)}
    rows |= {50 + i: " ".join([*rng.choices(words, k=40), passage, *rng.choices(words, k=10)]) for i in range(6)}
    rows |= {70: None, 71: "", 72: " \n ", 73: "one", 74: "One", 75: "a  b\tc", 76: "x" * 50_000 + " y", 77: "same " * 400, 78: "  odd   gaps \n end "}
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts().items()], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_and_second_batch(spark, docs, none):
    spark.sql("DROP TABLE IF EXISTS known_texts")
    rows = {r.doc_id: r for r in digest_index.ingest(spark, docs, "known_texts", 4).collect()}
    same = {}
    for i, t in texts().items():
        same.setdefault(t or "", []).append(i)
    for t, ids in same.items():
        for i in ids:
            assert tuple(rows[i]) == (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
    again = {r.doc_id: r.kept for r in digest_index.ingest(spark, docs, "known_texts", 4).collect()}
    assert again == {i: r.kept for i, r in rows.items()}
    later = spark.createDataFrame([(900, texts()[0]), (901, "new")], "doc_id bigint, text string")
    assert {r.doc_id: r.kept for r in digest_index.ingest(spark, later, "known_texts", 4).collect()} == {900: False, 901: True}
    assert digest_index.distinct_documents(spark, docs.union(docs)).count() == len(same)
    assert digest_index.distinct_documents(spark, none).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, none):
    sets = {}
    for i, t in texts().items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_join.near_duplicates(spark, docs, 4, 85).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), label[i]) for i in sets}
    assert near_join.near_duplicates(spark, none).count() == 0


@pytest.mark.parametrize("percent, shared", [(85, 170), (85, 169), (80, 160)])
def test_copied_text_links_with_a_copy_that_adds_rare_words(spark, percent, shared):
    """Ten copies of a text, and one with words of its own: 200 shingles, of which ``shared`` are the text's."""
    text = [f"t{i}" for i in range(shared + 3)]
    longer = text + [f"own{i}" for i in range(200 - shared)]
    rows = [(i, " ".join(text)) for i in range(10)] + [(10, " ".join(longer))]
    found = near_join.near_duplicates(spark, spark.createDataFrame(rows, "doc_id int, text string"), 4, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 for i in range(10)} | {10: 0 if shared >= 2 * percent else 10}


def test_many_copies_around_the_limit_match_all_pairs(spark):
    """Two texts with 150 copies each, edited so that most pairs are a little less alike than the limit asks."""
    rng, rows = random.Random(12), []
    for base in range(2):
        text = [f"b{base}w{i}" for i in range(260)]
        for copy in range(150):
            words = list(text)
            for at in rng.sample(range(260), rng.randint(1, 9)):
                words[at] = f"own{base}x{copy}x{at}"
            rows.append((len(rows), " ".join(words)))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in (text.split() for _, text in rows)]
    label = list(range(len(sets)))
    pairs = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    assert 10 < len(set(label)) < 280
    found = near_join.near_duplicates(spark, spark.createDataFrame(rows, "doc_id int, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))


def test_repeated_windows_match_a_plain_scan(docs, none):
    seen, wanted = set(), {}
    for i, t in sorted(texts().items()):
        w = WORD.findall(t or "")
        gone = [False] * len(w)
        for s in range(len(w) - 19):
            if tuple(w[s : s + 20]) in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(tuple(w[s : s + 20]))
        wanted[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    assert {r.doc_id: tuple(r)[1:] for r in substrings.remove_repeats(docs).collect()} == wanted
    assert substrings.remove_repeats(none).count() == 0


def test_token_shards_round_trip(spark, docs, none, tmp_path):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    token_shards.write_shards(docs, str(tmp_path / "a"), path)
    rows, before = {r.doc_id: r for r in token_shards.read_documents(spark, str(tmp_path / "a")).collect()}, 0
    for i, t in sorted(texts().items()):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (rows[i].start, rows[i].n_tokens, zlib.crc32(rows[i].ids)) == (before, len(ids) // 4, zlib.crc32(ids))
        before += len(ids) // 4
    ids = np.tile(np.arange(7, dtype=np.uint32), 300)
    shard = token_shards.Shard(token_shards.pack([ids.tobytes()]))
    assert len(shard.symbols) < 200 and (shard.ids(1001, 1013) == ids[1001:1013]).all()


@pytest.mark.parametrize("greatest", [65_535, 65_536, 200_000])
def test_token_shards_hold_ids_of_large_vocabularies(greatest):
    ids = np.tile(np.arange(greatest - 6, greatest + 1, dtype=np.uint32), 300)
    shard = token_shards.Shard(token_shards.pack([ids.tobytes()]))
    assert (shard.ids(0, len(ids)) == ids).all() and (shard.ids(1001, 1013) == ids[1001:1013]).all()


def test_shards_keep_groups_and_balance(spark, docs, none):
    rows = shards.shard_documents(spark, docs, 3).collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(texts()[r.doc_id] or "", set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert shards.shard_documents(spark, none).count() == 0
    sizes = sorted((random.Random(1).choices(range(1, 500), k=900)), reverse=True)
    bins = shards.even_packing(sizes, 7)
    loads = np.bincount(bins, sizes, minlength=7)
    assert loads.max() - loads.min() <= 0.02 * loads.mean()


def test_packing_is_optimal_and_complete(spark):
    lengths, counts = np.array([3, 5, 9, 10, 20]), np.array([4, 1, 2, 7, 1])
    pad = lambda cuts: sum(c * (min(x for x in cuts if x >= n) - n) for n, c in zip(lengths, counts))
    options = [(a, b, 20) for a in (3, 5, 9, 10) for b in (3, 5, 9, 10)]
    assert pad(packing.best_buckets(lengths, counts, 3)) == min(map(pad, options))
    rows = packing.pack_sequences(spark, spark.createDataFrame([(1, 25), (2, None), (3, 8), (3, 8)], "doc_id int, n_tokens int"), 10, 2, 20).collect()
    assert sum(r.n_tokens for r in rows) == 25 + 1 + 16
    assert len({(r.bucket, r.batch, r.slot) for r in rows}) == len(rows) and all(r.n_tokens <= r.bucket for r in rows)


def test_benchmark_items_are_found_with_edits(spark, docs):
    rng = random.Random(9)
    item = [f"b{i}" for i in rng.sample(range(900), 30)]
    edited = item[:7] + ["other"] + item[8:20] + item[21:]
    rows = [(1, " ".join(["start", *item, "end"])), (2, "x, " + ", ".join(edited).upper()), (3, " ".join(item[:15])), (4, None)]
    found = decontaminate.find_benchmark(
        spark, spark.createDataFrame(rows, "doc_id int, text string").union(docs.select("doc_id", "text")),
        spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id int, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(1, 5, 0), (2, 5, 2)}


def test_short_benchmark_items_are_found_word_for_word(spark, docs):
    texts = ["Who wrote the first one?", "so: who wrote THE first one... who wrote the first one", "who wrote the", "first one who wrote", None, "yes", ""]
    items = [(1, "who wrote the first one"), (2, "Who wrote the first one?"), (3, "yes"), (4, "the first"), (5, " "), (6, None)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.distance, r.start_word, r.end_word) for r in decontaminate.find_benchmark(spark, rows, benchmark).collect()}
    exact = {(d, i, 0, s, s + 5) for d, s in ((0, 0), (1, 1)) for i in (1, 2)}
    assert found == exact | {(0, 4, 0, 2, 4), (1, 4, 0, 3, 5), (5, 3, 0, 0, 1)}
    extra = rows.selectExpr("*", "doc_id AS _text", "text AS text_hash")
    left = decontaminate.clean_documents(spark, extra, benchmark)
    assert left.columns == extra.columns and {(r.doc_id, r._text, r.text_hash) for r in left.collect()} == {(i, i, texts[i]) for i in range(2, 7)}


def test_most_edited_benchmark_items_are_found(spark):
    rng = random.Random(12)
    words = [f"v{i}" for i in range(5000)]
    items, rows = {}, []
    for i in range(150):
        items[i] = own = rng.choices(words, k=rng.randrange(10, 60))
        edited = list(own)
        for at in rng.sample(range(1, len(own) - 1), len(own) // 5):
            edited[at] = f"new{at}"
        rows.append((i, " ".join([*rng.choices(words, k=40), *edited, *rng.choices(words, k=40)])))
    found = decontaminate.find_benchmark(
        spark, spark.createDataFrame(rows, "doc_id int, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string"),
    ).collect()
    assert all(r.doc_id == r.item_id and r.distance <= len(items[r.item_id]) // 5 for r in found) and len(found) >= 0.9 * len(items)


def test_url_rules_and_models(spark):
    urls = ["http://A.com/x?q", "https://m.example.com/en/1", "http://www.example.com/en/1", "ftp://s.net/fr/", "nothing", None]
    rows = [(i, u) for i, u in enumerate(urls)] + [(10 + i, f"http://h{i % 9}.net/{'fr' if i % 2 else 'zz'}/{i}") for i in range(60)]
    rows += [(100 + i, f"http://good{i}.com/zz/{i}") for i in range(60)] + [(200, "http://s.org/fr/5"), (201, "http://goods.org/zz/5")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string")).collect()}
    assert got[0] == ("a.com", "/x", "com/", "allow") and got[1][2:] == ("example.com/en/", "block")
    assert got[2][2:] == ("www.example.com/en/", "allow") and got[3][2:] == ("net/fr/", "block")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert len(got) == len(rows) and got[201][3] == "allow" and got[200][3] == "block"


def test_url_models_tell_held_out_addresses_apart_and_grow(spark):
    rng = random.Random(6)
    kinds = {True: ["news", "science", "history", "travel"], False: ["casino", "bonus", "poker", "jackpot"]}
    make = lambda good: f"{rng.choice(kinds[good])}{rng.choice('abcdefgh')}.org/{rng.choice(kinds[good])}/{rng.randrange(999)}"
    rows = [(make(good), good) for good in (True, False) for _ in range(400)]
    known = spark.createDataFrame(rows, "address string, accepted boolean")
    model = url_filter.train(known)
    new = [(make(good), good) for good in (True, False) for _ in range(200)]
    scores = model.scores(pa.array([a for a, _ in new]))
    assert np.mean((scores >= model.threshold) == np.array([g for _, g in new])) >= 0.95
    varied = spark.createDataFrame([("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)), True) for _ in range(800)], known.schema)
    assert url_filter.table_bits(varied) > url_filter.table_bits(known)


def test_page_text_without_template(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><header>Top</header><nav><a>Menu {0}</a></nav>"
            "<div class='sidebar'>Side {0}</div><div id=c><h1>Head {0}</h1><p>Text &amp; <b>bo</b>ld {0}<p>More {0}</p><p>Follow us</p></div>"
            "<div class='comments'><p>I liked {0}</p></div><form>Mail</form><footer>Foot {0}</footer>")
    rows = [(i, f"http://h.org/{i}", page.format(f"n{i}" * 5)) for i in range(9)] + [(20, None, None), (21, "x", "")]
    got = {r.page_id: r.text for r in wrappers.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: "Head {0} Text & bold {0} More {0}".format(f"n{i}" * 5) for i in range(9)} | {20: "", 21: ""}


def test_each_page_keeps_its_own_article():
    """Invented pages of one host: two layouts, several articles on a page, text in places where others have none or a fixed line."""
    line = lambda i: f"Words of page {chr(97 + i) * 9}"
    page = lambda inner: f"<nav>Menu</nav>{inner}<footer>Foot</footer>"
    layouts = [page(f"<article class='post {'news' if i % 3 else 'sport'}'><p>{line(i)}</p></article>") for i in range(12)]
    assert wrappers.extract(layouts) == [line(i) for i in range(12)]
    mixed = [page(f"<article><p>{line(i)}</p></article>" if i else f"<div><p>{line(i)}</p></div>") for i in range(9)]
    assert wrappers.extract(mixed) == [line(i) for i in range(9)]
    several = [page(f"<article><p>{line(i)}</p></article><article><p>Also {line(i)}</p></article>") for i in range(9)]
    assert wrappers.extract(several) == [f"{line(i)} Also {line(i)}" for i in range(9)]
    direct = [page(f"<article><p>{line(i)}</p></article>" if i else f"<article>{line(i)}</article>") for i in range(10)]
    assert wrappers.extract(direct) == [line(i) for i in range(10)]
    byline = [page(f"<article><p>{'By our staff' if i else 'A first paragraph'}</p><p>{line(i)}</p></article>") for i in range(10)]
    assert wrappers.extract(byline) == [f"A first paragraph {line(0)}", *(f"By our staff {line(i)}" for i in range(1, 10))]


def test_a_marked_article_stays_whole():
    """Invented pages: equal articles, fixed headings, telling class names, deep menus and very many siblings."""
    page = lambda inner: f"<nav>Menu</nav>{inner}<footer>Foot</footer>"
    assert wrappers.extract([page("<article><p>The same words</p></article>")] * 6) == ["The same words"] * 6
    assert wrappers.extract([page("<div><p>The same words</p></div>")] * 6) == ["The same words"] * 6
    fixed = [page(f"<article><h2>Results</h2><p>Number {i}</p></article>") for i in range(9)]
    assert wrappers.extract(fixed) == [f"Results Number {i}" for i in range(9)]
    for opening in ("<div class='content has-sidebar'><article>", "<div><article class='post category-search'>", "<div class='sidebar'><article>"):
        pages = [page(f"{opening}<p>Text {i}</p><div class='share-buttons'>Share</div></article></div>") for i in range(6)]
        assert wrappers.extract(pages) == [f"Text {i}" for i in range(6)]
    comments = "<div class='comments'><article class='comment'>I agree</article></div><aside><article>Other news</article></aside>"
    assert wrappers.extract([page(f"<article>Text {i}</article>{comments}") for i in range(6)]) == [f"Text {i}" for i in range(6)]
    deep = "<div>" * 150 + "<nav>Deep menu</nav><p>Deep text</p>" + "</div>" * 150
    assert wrappers.extract([page(f"<article>{deep}</article>")]) == ["Deep text"]
    rows = ["".join(f"<{'p' if (i + k) % 3 else 'h2'}>{i}</p>" for i in range(20_000)) for k in range(2)]
    assert wrappers.extract([f"<article>{r}</article>" for r in rows]) == [" ".join(map(str, range(20_000)))] * 2


@pytest.mark.parametrize("length", [10, 1_100])
def test_templates_are_found_in_lists_of_any_length(length):
    """A part that stands before the list on some pages and after it on others must not keep the list from pairing."""
    listed = "".join(f"<div>Entry {i}</div>" for i in range(length))
    own = [f"<section>Own text of page {i}</section>" for i in range(8)]
    pages = [part + listed if i % 2 else listed + part for i, part in enumerate(own)]
    assert wrappers.extract(pages) == [f"Own text of page {i}" for i in range(8)]


def test_pages_of_a_host_do_not_depend_on_where_blocks_end(spark):
    """66 invented pages without an article element: two more than a block holds."""
    rows = [(i, f"http://h.org/{i}", f"<div>Welcome</div><div><p>Words {chr(97 + i % 26) * (i + 5)}</p><p>Thanks for reading</p></div>") for i in range(66)]
    got = wrappers.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Words {chr(97 + i % 26) * (i + 5)}" for i in range(66)}


def test_training_sample_is_bounded_with_many_copies(spark, monkeypatch):
    """Half of all rows without a text, a quarter with one and the same."""
    samples, train = [], quality.train_scorer
    monkeypatch.setattr(quality, "train_scorer", lambda *args: samples.append(args) or train(*args))
    text = "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 4 = 1 THEN 'the same words' ELSE concat('other words ', id) END AS text"
    quality.fit(spark.range(20_000).selectExpr("id AS doc_id", text), spark.createDataFrame([], "doc_id bigint, toxic int"), 500)
    bad, times = samples[0][2:]
    assert len(bad) < 350 and 400 < times.sum() < 600 and times.max() in (250, 251)


def test_classifier_and_pipeline(spark, none):
    """Invented documents: half plain, some of symbols, some with invented insults."""
    rng = random.Random(3)
    plain = lambda k: [rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(k)]
    rows, labels = [], []
    for i in range(600):
        words, kind = plain(80), i % 6
        if kind == 0:
            words = [w + "***" for w in words]
        elif kind == 1:
            words[5:40:9] = ["zoxxer", "quivvle", "zoxxers", "quivvled"]
        rows.append((i, " ".join(words), "en", "s", 1))
        labels.append((i, int(kind != 0), int(kind == 1)))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    good = {i for i in range(600) if i % 6 > 1}
    assert len(kept & good) >= 0.98 * len(good) and len(kept - good) <= 4
    assert quality.good_documents(none, labels).count() == 0
    assert [f.name for f in corpus_pipeline.drop_near_copies(spark, docs, "").schema] == docs.columns


def test_encoder_keeps_few_pieces_and_right_ids(monkeypatch):
    monkeypatch.setattr(token_shards, "KNOWN_PIECES", 50)
    encoder = token_shards.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for start in [*range(0, 300, 20), 0, 40]:
        texts = [f"word{i} {i * i}," for i in range(start, start + 40)]
        plain = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32).tobytes() for t in texts]
        assert encoder.encode(pa.array(texts)) == plain
        assert len(encoder.pieces) < 250


def test_latin_words_encode_as_by_the_plain_tokenizer():
    """Words of random letters, made up for the test."""
    encoder = token_shards.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    letters = [chr(i) for i in [*range(65, 91), *range(97, 123), *range(0xC0, 0x250)]]
    rng = random.Random(8)
    texts = ["", *(rng.choice(["", " ", "\n", "x "]) + "".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(4000)), *letters]
    assert encoder.byte_level
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert np.frombuffer(ids, np.uint32).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_pairs_that_share_a_cell_are_all_replaced(monkeypatch):
    ids = np.random.default_rng(5).integers(0, 12, 20_000, dtype=np.uint32)
    wanted = token_shards.pack([ids.tobytes()])
    monkeypatch.setattr(token_shards, "CELL_BITS", 3)
    assert token_shards.pack([ids.tobytes()]) == wanted


def test_texts_encode_as_by_the_plain_tokenizer():
    """Texts mix letters, marks and white space of many kinds, made up for the test."""
    encoder = token_shards.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    parts = ["a", "B", "é", "7", "٣", " ", "  ", "\n", "\t", "'", "'s", "'ll", ",", "“", "—", "\xa0", "　", " ", "\x85", "\x00", "\x1f",
             "<|endoftext|>", "x'", "中", "́", "²", ".", "\r\n", "…", "​", "\x7f"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(8000)]
    plain = [np.array(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, np.uint32).tobytes() for t in texts]
    assert encoder.encode(pa.array(texts)) == plain
    assert encoder.encode(pa.array(texts).slice(100, 50)) == plain[100:150]
    assert encoder.encode(pa.array([None, ""], pa.string())) == [b"", b""]
