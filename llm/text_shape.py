"""Quality rules: does a document's mix of characters and common words look like its language?

Every language has two reference histograms, learned from the documents
themselves: the shares of character classes, and the shares of the words it uses
most. A document whose histograms lie too far from them, by Jensen-Shannon
distance, is markup, a table, shouting or noise. Everything is built from SQL
functions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.session import table_path
from llm.staging import stage

SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
# Character classes, told apart in this order; what is left counts as other marks.
CLASSES = (r"\p{Ll}+", SPACE + "+", r"\p{Lu}+", r"[\p{L}\p{M}]+", r"\p{N}+", SYMBOL + "+")
COMMON_WORDS = 20
TRACKED_WORDS = 10_000
WINDOW = 5
LEAST_WORDS = 10
# Shorter documents are judged by their characters alone: too few words for a histogram.
LEAST_WORDS_FOR_SHARES = 60
# In still shorter ones a single number or name shifts the characters, so twice the distance passes.
LEAST_WORDS_FOR_CLASSES = 20
CLASS_LIMIT = 0.25
WORD_LIMIT = 0.42


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, unchanged; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def repeated_words(all_words: Column) -> Column:
    """Words that lie in a run of five which the text holds twice or more, the first one included."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        same = lambda rows, row, other: F.coalesce(F.get(rows, other)["window"] == row["window"], F.lit(False))
        again = lambda rows: F.filter(rows, lambda row, i: same(rows, row, i - 1) | same(rows, row, i + 1))
        places = F.sort_array(F.transform(bound(ordered, again), lambda row: row["at"]))
        reach = lambda at: F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW))))
        return F.aggregate(bound(places, reach), F.lit(0), lambda total, n: total + n)

    windows = lambda w: F.slice(
        F.transform(w, lambda _, at: F.xxhash64(F.slice(w, at + 1, WINDOW))), F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))
    )
    none_twice = lambda found: F.size(F.array_distinct(found)) == F.size(found)
    count = lambda found: F.when(none_twice(found), F.lit(0)).otherwise(covered(found))
    return bound(bound(all_words, windows), count).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def class_counts(text: Column) -> Column:
    """Characters of each class, the rest last. Each class is taken out before the next is counted."""

    def take(pattern: str) -> Callable[[Column], Column]:
        counted = lambda s, rest: F.array_append(s["counts"], (F.length(s["left"]) - F.length(rest)).cast("long"))
        return lambda s: bound(
            F.regexp_replace(s["left"], pattern, ""), lambda rest: F.struct(rest.alias("left"), counted(s, rest).alias("counts"))
        )

    state = F.struct(F.coalesce(text, F.lit("")).alias("left"), F.array().cast("array<bigint>").alias("counts"))
    for pattern in CLASSES:
        state = bound(state, take(pattern))
    return bound(state, lambda s: F.array_append(s["counts"], F.length(s["left"]).cast("long")))


def common_words(docs: DataFrame, size: int = COMMON_WORDS) -> DataFrame:
    """The words that each language uses most (lang, common), from counts over all its documents."""
    top = F.expr(f"approx_top_k(word, {size}, {TRACKED_WORDS})")
    found = docs.select("lang", F.explode(words(F.col("text"))).alias("word")).groupBy("lang").agg(top.alias("top"))
    return found.select(F.col("lang").alias("_lang"), F.transform("top", lambda word: word["item"]).alias("common"))


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; all zero if there are none."""
    total = F.aggregate(counts, F.lit(0.0), lambda sum_, n: sum_ + n)
    return bound(total, lambda t: F.transform(counts, lambda n: F.when(t > 0, n / t).otherwise(F.lit(0.0))))


def divergence(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 for equal ones, 1 for those without a common part."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))
    terms = F.zip_with(left, right, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda sum_, term: sum_ + term), F.lit(0.0)))


def measure(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Per document (doc_id, text, lang): the basic counts, and the shares of character classes and common words."""
    text = F.col("text")
    split = docs.join(common, docs["lang"].eqNullSafe(common["_lang"]), "left").select(
        "doc_id", "lang", "text", "common", words(text).alias("words"), class_counts(text).alias("classes")
    )
    uses = lambda w: F.transform("common", lambda one: F.size(w) - F.size(F.array_remove(w, one)))
    rest = lambda w, used: F.array_append(used, F.size(w) - F.aggregate(used, F.lit(0), lambda total, n: total + n))
    return split.select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        (F.length(F.coalesce(text, F.lit(""))) - F.get("classes", F.lit(1))).cast("long").alias("word_chars"),
        F.get("classes", F.lit(5)).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        shares(F.col("classes")).alias("class_shares"),
        bound(F.col("words"), lambda w: bound(uses(w), lambda used: shares(rest(w, used)))).alias("word_shares"),
    )


def _average(column: str, size: int) -> Column:
    return F.array(*[F.coalesce(F.avg(F.get(column, F.lit(i))), F.lit(0.0)) for i in range(size)])


def judge(spark: SparkSession, docs: DataFrame, class_limit: float = CLASS_LIMIT, word_limit: float = WORD_LIMIT) -> DataFrame:
    """Judge documents (doc_id, text, lang) by basic rules and by their distance from their language.

    Returns one row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words, or a fifth of them repeated),
    class_distance, word_distance and kept. References are the average shares over
    the language's documents that pass the basic rules. A null text has no words and
    fails; documents without a language form one of their own; repeated rows are
    judged alike; an empty table gives no rows; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang")
    common = stage(spark, common_words(docs), "common-words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = stage(spark, measure(docs, common).withColumn("base_failed", failed), "text-measures")
    usual = measured.where("NOT base_failed").groupBy(F.col("lang").alias("_lang")).agg(
        _average("class_shares", len(CLASSES) + 1).alias("_classes"),
        _average("word_shares", COMMON_WORDS + 1).alias("_words"),
    )
    judged = measured.join(usual, measured["lang"].eqNullSafe(usual["_lang"]), "left").select(
        *[c for c in measured.columns if c not in ("lang", "class_shares", "word_shares")],
        divergence(F.col("class_shares"), F.col("_classes")).alias("class_distance"),
        F.when(F.col("n_words") >= LEAST_WORDS_FOR_SHARES, divergence(F.col("word_shares"), F.slice("_words", 1, F.size("word_shares"))))
        .alias("word_distance"),
    )
    allowed = F.when(F.col("n_words") < LEAST_WORDS_FOR_CLASSES, 2 * class_limit).otherwise(class_limit)
    near = (F.col("class_distance") <= allowed) & (F.coalesce("word_distance", F.lit(0.0)) <= word_limit)
    return judged.withColumn("kept", F.coalesce(~F.col("base_failed") & near, F.lit(False)))


def text_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its basic counts and whether it looks like text of its language."""
    return judge(spark, spark.read.parquet(table_path(tables_dir, "documents")))
