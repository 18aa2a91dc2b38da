"""Language-model scores of texts from word classes.

Words belong to classes, and a text's probability is that of its sequence of classes times that of each
word within its class. The exchange algorithm finds the classes: every item in turn moves to the class
that raises the likelihood of the training text the most. Its items are the most frequent words, and groups
of all other words by their last letters. With these classes as a start, every other word then leaves its
group for the class that makes its own neighbours in the training text most likely.

Counts and classes cover every word of the training text. Tasks get those of a fixed number of frequent words;
the other words of a document are looked up by a join with the table of all words, so no task and no driver
holds the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notice_lake.llm.shared import stored
from notice_lake.llm.words import hash_words, split_words, text_slices
from notice_lake.session import ship_package

#: Frequent words that are items of their own, groups in which other words start by ending, and classes.
FREQUENT, ENDINGS, CLASSES = 1000, 500, 48
SWEEPS = 6
#: Most frequent words whose counts and classes every task gets; those of other words are joined.
COMMON = 200_000
#: Weight of the class-independent distribution in every class transition, in pseudo-counts.
BACKOFF = 20.0
#: Stands for the class of a word that the training text lacks.
UNSEEN = CLASSES

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class ClassModel:
    """What scoring needs of the training text besides its words, of fixed size."""

    #: log10 of a class after a class, over the tokens of the second; a word's count completes it.
    #: After an unseen word, classes have their overall shares.
    steps: np.ndarray
    #: log10 probability of the unseen word.
    unseen: float
    #: Training texts, tokens and distinct tokens.
    texts: int
    tokens: int
    words: int


def _find(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def _items(hashes: np.ndarray, words: pa.Array, frequent: np.ndarray) -> np.ndarray:
    """Item of each distinct word: its ending's group, or after those its place among the frequent hashes."""
    endings = hash_words(pc.utf8_slice_codeunits(words, -2))
    at, found = _find(hashes, frequent)
    return np.where(found, ENDINGS + 1 + at, 1 + (endings % np.uint64(ENDINGS)).astype(np.int64))


def exchange(counts: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each item from a square table of how often one item follows another. Item 0 keeps class 0."""
    total = counts.sum(axis=0) + counts.sum(axis=1)
    order = np.argsort(-total, kind="stable")
    order = order[(order != 0) & (total[order] > 0)]
    member = np.zeros(len(counts), np.int64)
    member[order] = 1 + np.arange(len(order)) % (classes - 1)
    term = lambda n: n * np.log(np.maximum(n, 1e-300))

    pick = np.eye(classes)[member]
    after, before = counts @ pick, counts.T @ pick
    table = pick.T @ after
    for _ in range(sweeps):
        moved = 0
        for item in order:
            old, own = member[item], counts[item, item]
            right, left = after[item].copy(), before[item].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            # What the item's neighbours count is the same wherever it goes.
            rows, columns = table.sum(axis=1) + left, table.sum(axis=0) + right
            # Gain of joining each class: class pairs, less the classes' own counts on either side.
            gain = (term(table + right) - term(table)).sum(axis=1) + (term(table + left[:, None]) - term(table)).sum(axis=0)
            corner = np.diag(table)
            gain += term(corner + right + left + own) - term(corner + right) - term(corner + left) + term(corner)
            gain -= term(rows + right.sum() + own) - term(rows) + term(columns + left.sum() + own) - term(columns)
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                member[item] = new
                after[:, old] -= counts[:, item]
                after[:, new] += counts[:, item]
                before[:, old] -= counts[item]
                before[:, new] += counts[item]
        if not moved:
            break
    return member


def _followers(rows: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often one item follows another in the training text; item 0 is the end of a text."""
    size = ENDINGS + len(frequent) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size * size, np.int64)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                starts, codes, words = split_words(batch["text"])
                items = _with_ends(_items(hash_words(words), words, frequent)[codes], starts, 0)
                found += np.bincount(np.concatenate(([0], items[:-1])) * size + items, minlength=size * size) if len(items) else 0
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["pair", "count"])

    table = rows.where("training").select("text").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    out = np.zeros(size * size)
    out[table["pair"].to_numpy()] = table["count"].to_numpy()
    return out.reshape(size, size)


def _with_ends(values: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Values of all texts in a row, each text followed by ``end``."""
    return np.insert(values, starts[1:], end)


def _count_words(rows: DataFrame) -> DataFrame:
    """(word, seen) over all training text."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text", 16_000_000):
                _, codes, words = split_words(batch["text"])
                seen = np.bincount(codes, minlength=len(words))
                yield pa.RecordBatch.from_arrays([pa.array(hash_words(words).view(np.int64)), pa.array(seen)], ["word", "seen"])

    found = rows.where("training").select("text").mapInArrow(tally, "word long, seen long")
    return stored(found.groupBy("word").agg(F.sum("seen").alias("seen")).where("seen > 0"))


def _transitions(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of a class after a class, overall share and tokens of each class, from counts of class pairs."""
    totals = table.sum(axis=0)
    share = (totals + 1e-3) / (totals + 1e-3).sum()
    return (table + BACKOFF * share) / (table.sum(axis=1, keepdims=True) + BACKOFF), share, totals


def classify_words(rows: DataFrame) -> DataFrame:
    """(word, seen, class) of every word in the training text of the rows (training, text)."""
    top = _count_words(rows).orderBy(F.desc("seen"), "word").limit(FREQUENT).toArrow()
    frequent = np.sort(top["word"].to_numpy().view(np.uint64))
    followers = _followers(rows, frequent)
    start = exchange(followers)
    pick = np.eye(CLASSES)[start]
    after, _, totals = _transitions(pick.T @ followers @ pick)
    # What a neighbour's class before a word, and then one after it, adds to the likelihood of each class.
    gains = np.concatenate((np.log(after) - np.log(np.maximum(totals, 1)), np.log(after).T))
    gains[:, 0] = -1e9

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text", 16_000_000):
                starts, codes, words = split_words(batch["text"])
                if not len(codes):
                    continue
                hashes = hash_words(words)
                path = np.concatenate(([0], _with_ends(start[_items(hashes, words, frequent)][codes], starts, 0)))
                at = np.arange(1, len(codes) + 1) + np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                slots = codes.astype(np.int64) * (2 * CLASSES)
                pairs, times = np.unique(np.concatenate((slots + path[at - 1], slots + CLASSES + path[at + 1])), return_counts=True)
                used, first = np.unique(pairs // (2 * CLASSES), return_index=True)
                near = pa.array(times * (2 * CLASSES) + pairs % (2 * CLASSES))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[used].view(np.int64)), pa.ListArray.from_arrays(pa.array(np.append(first, len(pairs)), pa.int32()), near)],
                                                 ["word", "near"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch["near"].flatten().to_numpy()
            owner = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["near"]).to_numpy())
            counts = np.bincount(owner * (2 * CLASSES) + near % (2 * CLASSES), near // (2 * CLASSES), len(batch) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            at, found = _find(batch["word"].to_numpy().view(np.uint64), frequent)
            member = np.argmax(counts @ gains, axis=1)
            member[found] = start[ENDINGS + 1 + at[found]]
            # Every occurrence has one neighbour before it.
            seen = counts[:, :CLASSES].sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(seen), pa.array(member.astype(np.int32))], ["word", "seen", "class"])

    found = rows.where("training").select("text").mapInArrow(neighbours, "word long, near array<long>")
    found = found.groupBy("word").agg(F.flatten(F.collect_list("near")).alias("near"))
    return stored(found.mapInArrow(choose, "word long, seen long, class int"))


def _path_batch(texts: pa.Array, common: tuple[np.ndarray, np.ndarray, np.ndarray], n_texts: int) -> list[pa.Array]:
    """Per text: tokens, known tokens, sums of log10 counts plus one and of log10 counts, a byte per token with
    its class, and a list of the words that are not common, with their places."""
    starts, codes, words = split_words(texts)
    hashes = hash_words(words)
    at, found = _find(hashes, common[0])
    seen, member = np.zeros(len(words), np.int64), np.full(len(words), UNSEEN, np.uint8)
    seen[found], member[found] = common[1][at[found]], common[2][at[found]]
    path = _with_ends(member[codes], starts, 0).tobytes()
    ends = starts + np.arange(len(starts))
    total = lambda values: np.diff(np.concatenate(([0], np.cumsum(values[codes])))[starts])
    size = np.diff(starts)

    rest = np.flatnonzero(~found[codes])
    owner = np.searchsorted(starts, rest, side="right") - 1
    keys = owner * max(len(words), 1) + codes[rest]
    order = np.argsort(keys, kind="stable")
    pairs, first = np.unique(keys[order], return_index=True)
    places = pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)), pa.int32()), pa.array((rest - starts[owner])[order].astype(np.int32)))
    items = pa.StructArray.from_arrays([pa.array(hashes[pairs % max(len(words), 1)].view(np.int64)), places], ["word", "at"])
    bounds = np.searchsorted(pairs // max(len(words), 1), np.arange(len(starts)))
    return [pa.array(size + 1), pa.array(total(found.astype(np.int64)) + (n_texts > 0)), pa.array(total(np.log10(seen + 1)) + math.log10(n_texts + 1)),
            pa.array(total(np.log10(np.maximum(seen, 1))) + math.log10(max(n_texts, 1))),
            pa.array([path[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)]


def class_paths(rows: DataFrame, words: DataFrame, texts: int) -> DataFrame:
    """The rows (row, training, text) with token counts, sums of log10 counts and, for ``text``, the class of every token."""
    top = words.orderBy(F.desc("seen"), "word").limit(COMMON).toArrow()
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = rows.sparkSession.sparkContext.broadcast((hashes[order], top["seen"].to_numpy()[order], top["class"].to_numpy()[order].astype(np.uint8)))
    source = rows.select("row", "training", "text")
    other = T.ArrayType(T.StructType().add("word", T.LongType()).add("at", T.ArrayType(T.IntegerType())))
    sums = [*(T.StructField(c, T.LongType()) for c in ("tokens", "known")), *(T.StructField(c, T.DoubleType()) for c in ("base", "inner"))]
    head = [source.schema["row"], source.schema["training"], *sums, T.StructField("path", T.BinaryType())]
    schema = T.StructType([*head, T.StructField("others", other)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                yield pa.RecordBatch.from_arrays([batch["row"], batch["training"], *_path_batch(batch["text"], shared.value, texts)], schema.names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_pylist()
            ends = np.cumsum([0, *map(len, paths)])
            path = np.frombuffer(b"".join(paths), np.uint8).copy()
            found = batch["found"].flatten()
            owner = np.repeat(np.arange(len(batch)), pc.fill_null(pc.list_value_length(batch["found"]), 0).to_numpy(zero_copy_only=False))
            at, times = found.field("at"), pc.list_value_length(found.field("at")).to_numpy(zero_copy_only=False)
            path[np.repeat(ends[owner], times) + at.flatten().to_numpy()] = np.repeat(found.field("class").to_numpy(), times)
            path = path.tobytes()
            whole = pa.array([path[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in head[:-1]), whole], [f.name for f in head])

    # Ids are fixed by writing them, as both uses of the table must agree on them.
    partial = stored(source.mapInArrow(run, schema).withColumn("id", F.monotonically_increasing_id()))
    times = F.size("at")
    more = partial.select("id", F.explode("others").alias("o")).select("id", "o.*").join(words, "word").groupBy("id").agg(
        F.sum(times).alias("more_known"), F.sum(times * F.log10(F.col("seen") + 1)).alias("more_base"), F.sum(times * F.log10("seen")).alias("more_inner"),
        F.collect_list(F.struct("at", "class")).alias("found"))
    plus = lambda a: (F.col(a) + F.coalesce(F.col(f"more_{a}"), F.lit(0))).alias(a)
    joined = partial.drop("others").join(more, "id", "left").select("row", "training", "tokens", plus("known"), plus("base"), plus("inner"), "path", "found")
    return stored(joined.mapInArrow(fill, T.StructType(head)))


def fit_steps(paths: DataFrame, words: DataFrame, texts: int) -> ClassModel:
    """The class model of the training rows among ``paths``, whose words are ``words``."""
    size = CLASSES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size * size, np.int64)
        for batch in batches:
            path = np.frombuffer(b"\0" + b"".join(batch["path"].to_pylist()), np.uint8).astype(np.int64)
            found += np.bincount(path[:-1] * size + path[1:], minlength=size * size)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["pair", "count"])

    got = paths.where("training").select("path").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(size * size)
    table[got["pair"].to_numpy()] = got["count"].to_numpy()
    after, share, totals = _transitions(table.reshape(size, size)[:CLASSES, :CLASSES])
    sums = words.agg(F.sum("seen"), F.count("*"), F.count_if(F.col("seen") == 1)).first()
    tokens = (sums[0] or 0) + texts
    unseen = (sums[2] + 1) / (tokens + 2)
    steps = np.full((size, size), math.log10(unseen))
    steps[:, :CLASSES] = np.log10((1 - unseen) * np.vstack((after, share))) - np.log10(np.maximum(totals, 1))
    if not texts:
        steps[:, 0] = math.log10(unseen)
    return ClassModel(steps, math.log10(unseen), texts, tokens, sums[1] + (texts > 0))


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with token counts and log10 probabilities under a word-class model.

    Tokens are words in lower case (A to Z only) and one end per text. The model learns from the rows
    where ``training`` holds. Added: ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (single words with add-one smoothing) and ``score``. Both models spread their
    probability over the training vocabulary and one unseen word. A null or empty text is one end
    token. Rows keep their number; input columns named like a result are replaced.
    """
    ship_package(docs.sparkSession)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in added]
    lower = F.translate(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), _UPPER, _LOWER)
    rows = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), F.coalesce(training, F.lit(False)).alias("training"), lower.alias("text"))
    texts = rows.where("training").count()
    words = classify_words(rows)
    paths = class_paths(rows, words, texts)
    model = fit_steps(paths, words, texts)
    steps = model.steps
    source = paths.select("row", "tokens", "known", "base", "inner", "path")
    schema = T.StructType([*source.schema.fields[:-2], T.StructField("own", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                path = np.frombuffer(b"\0" + b"".join(batch["path"].to_pylist()), np.uint8)
                starts = np.cumsum(batch["tokens"].to_numpy()) - batch["tokens"].to_numpy()
                own = np.add.reduceat(steps[path[:-1], path[1:]], starts) + batch["inner"].to_numpy()
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in schema.names[:-1]), pa.array(own)], schema.names)

    return source.mapInArrow(run, schema).select(
        "row.*", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * F.lit(math.log10(model.tokens + model.words + 1))).alias("base_score"), F.col("own").alias("score")).drop("_")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learnt from six sevenths of them (by a checksum of the id)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    found = score_texts(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
