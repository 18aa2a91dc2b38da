"""Removal of long passages that already occur earlier in the corpus.

Every window of 20 words is an edge of a De Bruijn graph whose nodes are its first and last 19
words. Windows along a document that agree on their smallest 8-word hash form a path without
branches, and only the compacted path is shuffled: one row for about seven windows, keyed by that
hash. Equal windows have equal smallest hashes, so repeats always meet.

1. Paths whose key occurs once in the corpus hold no repeated window and are dropped.
2. Paths equal from end to end count as repeated wherever they are not the first.
3. Where paths of one key differ, a repeated passage begins or ends. Their windows are
   compared one by one, on one copy of each distinct path.

Source coordinates (document, first word, number of windows) lead back to the texts, where every
word of a repeated window is removed. All aggregation starts before the shuffle, and joins have one
row per key on one side, so Spark can split a passage that a large share of all documents hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notice_lake.llm.shared import stored
from notice_lake.llm.words import hash_words, mix, run_hashes, split_words, text_slices
from notice_lake.session import ship_package

WINDOW = 20
ANCHOR = 8

_PATHS = "key long, path long, doc {kind}, part int, start int, windows int"
COUNTS = T.StructType().add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
_WINDOWS = "a long, b long, doc {kind}, part int, start int"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _paths(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(key, path hash, document, first word, windows) arrays of the compacted paths of some documents."""
    lengths = np.diff(starts)
    whole = run_hashes(hashes, WINDOW)
    if not len(whole):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    grams = run_hashes(hashes, ANCHOR)
    # Smallest hash among the 13 anchors of each window, from spans of 1, 2, 4 and 8.
    least, width, span = grams, 1, WINDOW - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    doc = np.repeat(np.arange(len(lengths)), lengths)
    inside = doc[: len(whole)] == doc[WINDOW - 1 :]
    # A path ends where the smallest hash changes or its leftmost place drops out of the window.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (doc[1 : len(whole)] != doc[: len(whole) - 1]) | (least[1:] != least[:-1]) | (grams[: len(whole) - 1] == least[:-1])
    first = np.flatnonzero(begins)
    count = np.add.reduceat(inside, first) if len(first) else np.empty(0, np.int64)
    path = mix(whole[first] * np.uint64(3) + whole[first + count - 1] + count.astype(np.uint64))
    return least[first], path, doc[first], first - starts[doc[first]], count


def _find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, "text"):
            starts, codes, words = split_words(batch["text"])
            key, path, doc, start, count = _paths(hash_words(words)[codes], starts)
            yield pa.RecordBatch.from_arrays(
                [_signed(key.astype(np.uint64)), _signed(path.astype(np.uint64)), batch["doc"].take(pa.array(doc)),
                 batch["part"].take(pa.array(doc)), pa.array(start, pa.int32()), pa.array(count, pa.int32())],
                ["key", "path", "doc", "part", "start", "windows"])


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the listed paths, with a 128-bit hash."""
    for whole in batches:
        for batch in text_slices(whole, "text"):
            starts, codes, words = split_words(batch["text"])
            hashes = [run_hashes(hash_words(words, seed)[codes], WINDOW) for seed in (0, 1)]
            paths = batch["paths"]
            doc = pc.list_parent_indices(paths).to_numpy()
            flat = paths.flatten()
            start, count = flat.field("start").to_numpy(), flat.field("windows").to_numpy()
            doc = np.repeat(doc, count)
            start = np.repeat(start, count) + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            at = starts[doc] + start
            yield pa.RecordBatch.from_arrays(
                [_signed(hashes[0][at]), _signed(hashes[1][at]), batch["doc"].take(pa.array(doc)), batch["part"].take(pa.array(doc)),
                 pa.array(start, pa.int32())], ["a", "b", "doc", "part", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words, number removed, and the words kept, joined by one space."""
    for whole in batches:
        for batch in text_slices(whole, "text"):
            starts, codes, words = split_words(batch["text"])
            spans = batch["spans"]
            doc, flat = pc.list_parent_indices(spans).to_numpy(), spans.flatten()
            edges = np.zeros(len(codes) + 1, np.int64)
            np.add.at(edges, starts[doc] + flat.field("start").to_numpy(), 1)
            np.add.at(edges, starts[doc] + flat.field("stop").to_numpy(), -1)
            keep = np.cumsum(edges[:-1]) == 0
            left = np.concatenate(([0], np.cumsum(keep)))[starts]
            kept = pa.LargeListArray.from_arrays(pa.array(left), words.take(pa.array(codes[keep])))
            count = np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(count), pa.array(count - np.diff(left)), pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                [*batch.schema.names[:-2], "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` (the words kept, joined by one space).

    A word goes if a window of 20 words around it also starts earlier: in a document with a smaller
    ``key``, or before this place in the same one. Windows are judged on the input texts. Null and
    empty texts have no words. A null key sorts first; rows that share a key are told apart by
    their texts, and exact repeats of a row are one document with one outcome. Input columns named
    like a result are replaced.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{key}`").alias("doc"), F.hash(body).alias("part"), body.alias("text"))
    place = F.struct("doc", "part", "start")

    paths = texts.mapInArrow(_find_paths, _PATHS.format(kind=kind))
    # Written first, so that the join stands by itself and Spark can split a key that holds many paths.
    met = stored(paths.groupBy("key").count().where("count > 1").select("key"))
    paths = stored(paths.join(met, "key"))
    first = paths.groupBy("key", "path").agg(F.min(F.struct("doc", "part", "start", "windows")).alias("first"))
    first = stored(first)
    later = (paths.join(first, ["key", "path"]).where(~place.eqNullSafe(F.struct("first.doc", "first.part", "first.start")))
             .select("doc", "part", "start", (F.col("start") + F.col("windows") + (WINDOW - 1)).alias("stop")))

    mixed = first.groupBy("key").count().where("count > 1").select("key")
    listed = (first.join(mixed, "key").select("first.*").groupBy("doc", "part")
              .agg(F.collect_set(F.struct("start", "windows")).alias("paths")))
    same = lambda a, b: a["doc"].eqNullSafe(b["doc"]) & (a["part"] == b["part"])
    opened = texts.join(listed, same(texts, listed)).select(texts["doc"], texts["part"], "text", "paths")
    windows = stored(opened.mapInArrow(_list_windows, _WINDOWS.format(kind=kind)))
    earliest = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("count")).where("count > 1")
    singles = (windows.join(earliest, ["a", "b"]).where(~place.eqNullSafe(F.col("first")))
               .select("doc", "part", "start", (F.col("start") + WINDOW).alias("stop")))

    spans = later.union(singles).groupBy("doc", "part").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    added = {"n_words", "n_removed", "kept_text"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(f"`{key}`").alias("doc"), F.hash(body).alias("part"))
    none = F.array().cast("array<struct<start:int,stop:int>>")
    text_of = F.coalesce(F.col("row").getField(text).cast("string"), F.lit(""))
    found = rows.join(spans, same(rows, spans), "left").select("row", text_of.alias("text"), F.coalesce("spans", none).alias("spans"))
    schema = T.StructType([found.schema["row"], *COUNTS.fields])
    return found.mapInArrow(_cut, schema).select("row.*", "n_words", "n_removed", "kept_text")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeated, and a digest of the words kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = remove_repeats(docs)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
