"""Word sequences that occur together far more often than their parts do apart, per language.

Frequent phrases are found as Toivonen does it:

1. Every document whose id falls into an eighth of the hash range is mined for phrases that occur twice there.
   These are proposed as frequent.
2. One pass over all documents counts each word and every phrase whose two longest parts are proposed: the
   proposed phrases themselves and their negative border, the phrases just outside.
3. Where a word or border phrase turns out frequent after all, phrases built on it were left out. An
   expansion pass counts those, and in the same pass whatever can be built on them in turn, so that nothing
   stays open after it.

Phrases are told apart by 64-bit hashes while most of them are rare. The frequent ones are counted once more
by their text during the expansion pass, so results are exact. Tasks get the proposals as a bit table of
bounded size; phrases that it lets through by mistake are merely counted in vain. Counts are summed within
tasks before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notice_lake.llm.shared import stored
from notice_lake.llm.words import BASE, hash_words, mix, text_slices
from notice_lake.session import ship_package

LONGEST = 4
LEAST_COUNT = 30
#: Share of the documents that propose phrases, and how often a phrase must occur there.
SAMPLE_SHARE, SAMPLE_COUNT = 8, 2
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
#: Bits of a phrase table: so many per phrase, within these bounds (16 MB at most).
BITS_EACH, FEWEST_BITS, MOST_BITS = 64, 1 << 16, 1 << 27
#: Bytes of text that a task turns into phrases at a time; one text is never cut.
SLICE_BYTES = 2_000_000

# What each byte is: part of a word, white space within a piece, or an end of the piece.
_ROLE = np.zeros(256, np.uint8)
_ROLE[[0x20, 0x09]] = 1
_ROLE[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_COUNTS = "hash long, lang string, phrase string, words int, count long"
_NAMES = ["hash", "lang", "phrase", "words", "count"]


@dataclass
class Words:
    """Words of some texts in order: their codes and distinct forms, and the piece and text that each lies in."""

    codes: np.ndarray
    forms: pa.Array
    piece: np.ndarray
    text: np.ndarray


def piece_words(texts: pa.Array) -> Words:
    """Lower-case words of whole texts; punctuation and line ends close a piece. Null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        none = np.empty(0, np.int64)
        return Words(none, pa.array([], pa.large_string()), none, none)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    role = _ROLE[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets[:-1] - first] = True
    opens = opens[:-1]
    inside = role == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | opens[1:]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    at = np.flatnonzero(begins)
    ends = np.concatenate(([0], np.cumsum(np.flatnonzero(closes) + 1 - at)))
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]]))
    coded = words.dictionary_encode()
    # A text that starts inside the data closes the piece before it.
    piece = np.searchsorted(np.flatnonzero((role == 2) | opens), at, side="right")
    return Words(coded.indices.to_numpy(), coded.dictionary, piece, np.searchsorted(offsets - first, at, side="right") - 1)


def _contains(table: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in a bit table; no table holds nothing."""
    if table is None:
        return np.zeros(len(hashes), bool)
    place = hashes & np.uint64(64 * len(table) - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrase_table(phrases: DataFrame) -> np.ndarray:
    """Bit table of the column ``hash``, built in Spark; only its words of 64 bits, at most 16 MB, reach the driver."""
    wanted = BITS_EACH * phrases.count()
    bits = FEWEST_BITS
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    place = F.col("hash").bitwiseAND(bits - 1)
    words = phrases.groupBy(F.shiftright(place, 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[words["slot"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


@dataclass
class Pass:
    """What one pass over the texts counts. Without ``proposed``, it counts every phrase.

    ``proposed`` holds the phrases taken as frequent, ``added`` those among them that earlier passes did not
    know of, and ``named`` the phrases to count by text. ``words`` tells whether to count single words, and
    all words of a language (as a phrase of 0 words).
    """

    proposed: Broadcast | None = None
    added: Broadcast | None = None
    named: Broadcast | None = None
    words: bool = False


def _counted(batch: pa.RecordBatch, plan: Pass, tables: list[np.ndarray | None]) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in one batch: by hash, or by text where the pass names them."""
    proposed, added, named = tables
    found = piece_words(batch["text"])
    size = len(found.codes)
    langs = pc.fill_null(batch["lang"], "und").dictionary_encode()
    lang_of = langs.indices.to_numpy()[found.text]
    seeds = mix(hash_words(langs.dictionary, 1))
    single = mix(hash_words(found.forms)[found.codes] ^ seeds[lang_of])
    hashes = single
    if plan.words:
        total = np.bincount(lang_of, minlength=len(langs.dictionary))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seeds.view(np.int64)), langs.dictionary, pa.nulls(len(total), pa.string()), pa.array(np.zeros(len(total), np.int32)), pa.array(total)],
            _NAMES)
    # Whether the phrase that starts at each word may be frequent, and whether that is news of this pass.
    frequent, news = (np.ones(size, bool), np.zeros(size, bool)) if plan.proposed is None else (_contains(proposed, single), _contains(added, single))
    for length in range(1, LONGEST + 1):
        if length > 1:
            count = size - length + 1
            if count <= 0:
                return
            with np.errstate(over="ignore"):
                hashes = mix(hashes[:count] * BASE + single[length - 1 :])
            both = frequent[:count] & frequent[1 : count + 1] & (found.piece[:count] == found.piece[length - 1 :])
            fresh = both & (news[:count] | news[1 : count + 1])
            by_text = _contains(named, hashes) & both
            if plan.proposed is None:
                counted = both
            elif plan.added is None:
                counted, frequent = both, both & _contains(proposed, hashes)
            else:
                # Phrases built on something new were never counted, so they may be frequent as well.
                counted = by_text = fresh | by_text
                news = fresh | both & _contains(added, hashes)
                frequent = both & (_contains(proposed, hashes) | news)
        elif plan.words or plan.proposed is None:
            counted, by_text = np.ones(size, bool), np.full(size, plan.words)
        else:
            continue
        at = np.flatnonzero(counted)
        if not len(at):
            continue
        distinct, one, many = np.unique(hashes[at], return_index=True, return_counts=True)
        at = at[one]
        write = by_text[at]
        texts = pa.nulls(len(at), pa.string())
        if write.any():
            parts = [found.forms.take(pa.array(found.codes[at[write] + n])) for n in range(length)]
            joined = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())
            texts = pc.replace_with_mask(texts, pa.array(write), joined)
        lang = pc.if_else(pa.array(write), langs.dictionary.take(pa.array(lang_of[at])), pa.scalar(None, pa.string()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct.view(np.int64)), lang, texts, pa.array(np.full(len(at), length, np.int32)), pa.array(many)],
            _NAMES)


def count_phrases(texts: DataFrame, plan: Pass) -> DataFrame:
    """Occurrences of the phrases that ``plan`` asks for, summed over all texts (columns ``lang`` and ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [None if t is None else t.value for t in (plan.proposed, plan.added, plan.named)]
        for whole in batches:
            for batch in text_slices(whole, "text", SLICE_BYTES):
                yield from _counted(batch, plan, tables)

    return texts.mapInArrow(run, _COUNTS).groupBy("hash", "lang", "phrase", "words").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): ``lang``, ``phrase``, ``words``, ``count`` of all with ``least`` occurrences, and words per ``lang``.

    Phrases have up to four words of one piece of text. All occurrences count, overlapping ones too. Null and
    empty texts have none; a null language is ``und``. ``key`` only spreads the sample.
    """
    spark = docs.sparkSession
    ship_package(spark)
    columns = [F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").cast("string").alias("text")]
    texts = docs.select(*columns)
    shared = lambda phrases: spark.sparkContext.broadcast(phrase_table(phrases))

    sample = docs.where(F.pmod(F.xxhash64(F.col(f"`{key}`"), F.lit("phrases")), F.lit(SAMPLE_SHARE)) == 0).select(*columns)
    proposed = stored(count_phrases(sample, Pass()).where(F.col("count") >= SAMPLE_COUNT).select("hash"))
    table = shared(proposed)
    first = stored(count_phrases(texts, Pass(proposed=table, words=True)).where((F.col("count") >= least) | (F.col("words") == 0)))
    totals = first.where("words = 0").select("lang", F.col("count").alias("total"))
    known = first.where((F.col("words") > 0) & (F.col("count") >= least))
    missed = stored(known.select("hash").join(proposed, "hash", "left_anti"))
    plan = Pass(proposed=shared(proposed.union(missed)), added=shared(missed), named=shared(known.where("words > 1").select("hash")))
    second = stored(count_phrases(texts, plan).where(F.col("count") >= least))
    return known.where("words = 1").unionByName(second).drop("hash"), totals


def collocations(phrases: DataFrame, totals: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases per language by how much more often their words occur together than apart.

    A phrase cut in two scores 2,000,000 times its count over the sum of both parts' counts, rounded down; its
    weakest cut counts (``a`` whole, ``l`` left and ``r`` right part, ``n`` all words of the language). Phrases that a longer
    frequent phrase mostly covers are left out. Ties go to the more frequent phrase, then by its text's bytes.
    """
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("all", start, length), " ")
    longer = phrases.where("words > 1").withColumn("all", words)
    cuts = longer.select("lang", "phrase", F.col("count").alias("a"), "all", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("all") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr("(2000000BD * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(all, i, n), ' '))))")
    around = longer.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    covered = F.coalesce(F.col("around"), F.lit(0)).cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * COVERED_PERCENT
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = weakest.join(around, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language among all documents."""
    return collocations(*frequent_phrases(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")))
