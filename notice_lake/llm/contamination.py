"""Benchmark passages inside training documents, found with DataFrame operations only.

Benchmark texts are cut into n-grams of 13 words; a shorter text is one n-gram. Their hashes form a set that
every task gets. It holds the hashes cut to 21 bits, so it has at most two million entries however large the
benchmark is. Each document's n-grams are looked up in it where the document is read. Only those found there
move on, to be compared word by word with the benchmark's own.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notice_lake.llm.shared import stored

WINDOW = 13
#: Possible entries of the hash set that is broadcast.
SLOTS = 1 << 21
#: Words of a text whose n-grams are made at a time.
PART = 1000
#: A document is contaminated if at least one word in so many lies in a benchmark passage.
WORDS_PER_HIT = 20

#: ASCII characters other than digits and letters separate words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Words of a text, with A to Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, _SEPARATORS), lambda word: word != "")


def _windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """One row per item and distinct n-gram: its words, and its slot in the hash set."""
    words = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), benchmark_words(F.col(f"`{text}`").cast("string")).alias("all"))
    size = F.least(F.size("all"), F.lit(WINDOW))
    cut = words.where(F.size("all") > 0).select("item", F.explode(_ngrams(F.col("all"), F.size("all") - size + 1, size)).alias("window"))
    return cut.distinct().withColumn("slot", _slot(F.col("window")))


def _slot(window: Column) -> Column:
    return F.pmod(F.xxhash64(window), F.lit(SLOTS)).cast("int")


def _ngrams(words: Column, count: Column, size: Column) -> Column:
    """The first ``count`` runs of ``size`` words."""
    return F.transform(F.sequence(F.lit(1), count), lambda start: F.slice(words, start, size))


def _placed_ngrams(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Every n-gram of the given sizes in the texts (content, words): content, first word's number, words.

    Texts are cut into overlapping parts first, so that no row ever holds all n-grams of a long text.
    """
    first = F.sequence(F.lit(0), F.size("words"), F.lit(PART))
    part = F.transform(first, lambda at: F.struct(at.alias("first"), F.slice("words", at + 1, PART + WINDOW - 1).alias("words")))
    parts = texts.select("content", F.explode(part).alias("part")).select("content", "part.*").where(F.size("words") > 0)
    count = F.least(F.size("words"), F.lit(PART))
    grams = F.explode(F.array(*[F.struct(F.lit(size).alias("size"), _ngrams(F.col("words"), count, F.lit(size)).alias("windows")) for size in sizes]))
    return (parts.select("content", "first", grams.alias("g")).select("content", "first", "g.size", F.posexplode("g.windows").alias("at", "window"))
            # Runs cut short by the end of the text aren't n-grams of this size.
            .where(F.size("window") == F.col("size")).select("content", (F.col("first") + F.col("at")).alias("start"), "window"))


def _covered(spans: Column) -> Column:
    """Number of words in any of the (start, stop) spans."""
    def add(done: Column, span: Column) -> Column:
        return F.struct(F.greatest(done["upto"], span["stop"]).alias("upto"),
                        (done["words"] + F.greatest(span["stop"] - F.greatest(done["upto"], span["start"]), F.lit(0))).alias("words"))

    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("words"))
    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["words"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside benchmark windows), ``items`` (sorted ids) and ``contaminated``.

    Every row is kept, repeated ones too; input columns named like a result are replaced. A null
    or empty text has no words and is clean. Items without words match nothing, and items without
    an id count as hits but are not listed. Results are joined back by the text's content, so
    keys may be missing or repeated, and each distinct text is counted once.
    """
    windows = stored(_windows(benchmark, item, item_text))
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    content = F.struct(F.xxhash64(body).alias("a"), F.xxhash64(F.lit(1), body).alias("b"))
    words = docs.select(content.alias("content"), benchmark_words(body).alias("words"))
    # Short items add n-grams of their own size, of at most 13 sizes in all.
    sizes = sorted({WINDOW} | {r["size"] for r in windows.select(F.size("window").alias("size")).distinct().collect()})
    known = F.broadcast(windows.select("slot").distinct())
    candidates = _placed_ngrams(words, sizes).withColumn("slot", _slot(F.col("window"))).join(known, "slot", "left_semi")
    found = (candidates.join(windows.select("item", "window"), "window")
             .groupBy("content").agg(F.collect_set(F.struct("start", (F.col("start") + F.size("window")).alias("stop"))).alias("spans"),
                                     F.sort_array(F.collect_set("item")).alias("found")))
    added = {"n_words", "n_hit", "items", "contaminated"}
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in added]
    rows = docs.select(F.struct(*kept).alias("row"), content.alias("content"), F.size(benchmark_words(body)).cast("long").alias("n_words"))
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long")
    return (rows.join(found, "content", "left")
            .select("row.*", "n_words", n_hit.alias("n_hit"), F.coalesce("found", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, with the columns they came with."""
    marked = docs.select("*", F.struct(*docs.columns).alias("row")) if docs.columns else docs
    return find_contamination(marked, benchmark).where(~F.col("contaminated")).select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the passages' items and the verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")
