"""Toxicity scores from two letter models, one of toxic and one of ordinary documents.

Both models give the probability of a word's letters, each letter after up to five before it.
They are Kneser-Ney models with an absolute discount, and what a class has not seen often is
left to one backoff model of the contexts that both classes share. So a word rare in both
classes says nothing, while one that only toxic documents repeat says much. A document's
evidence is the log-likelihood ratio of its words, each beyond a margin and up to a limit,
divided by the number of words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notice_lake.llm.words import split_words, text_slices
from notice_lake.session import ship_package

#: Labelled documents that the models learn from, at most; chosen by a hash of their id.
TRAINING_DOCS = 12_000
ORDER = 6
CLASS_DISCOUNT = 2.0
SHARED_DISCOUNT = 0.75
#: Natural-log ratio that a word must pass to count, and the most that it counts.
MARGIN, LIMIT = 2.5, 6.0
#: Letters assumed possible where nothing is known.
ALPHABET = 200
#: Distinct words whose evidence a task remembers.
CACHED_WORDS = 500_000

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class LetterRatios:
    """Log ratio (toxic over ordinary) of a letter in its context, by the whole letter group or else by context."""

    groups: dict[str, float]
    contexts: dict[str, float]
    threshold: float = 0.05

    def word(self, word: str) -> float:
        """Evidence of one lower-case word."""
        marked, total = f"^{word}$", 0.0
        for end in range(2, len(marked) + 1):
            group = marked[max(0, end - ORDER) : end]
            ratio = self.groups.get(group)
            total += self.contexts.get(group[:-1], 0.0) if ratio is None else ratio
        return min(max(total - MARGIN, 0.0), LIMIT)


def fit_letters(words: Iterable[tuple[str, int, int]]) -> LetterRatios:
    """Models from (word, number of toxic documents, number of ordinary documents) rows."""
    counts: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0])
    shorter: set[str] = set()
    for word, toxic, ordinary in words:
        marked = f"^{word}$"
        for end in range(2, len(marked) + 1):
            count = counts[marked[max(0, end - ORDER) : end]]
            count[0] += toxic
            count[1] += ordinary
            for start in range(max(0, end - ORDER + 1), end):
                shorter.add(marked[max(0, start - 1) : end])
    # Shared backoff: in how many contexts one letter longer a group occurs.
    spread: dict[str, int] = defaultdict(int)
    for group in shorter:
        spread[group[1:]] += 1
    spread_sum: dict[str, int] = defaultdict(int)
    spread_kinds: dict[str, int] = defaultdict(int)
    for group, count in spread.items():
        if group:
            spread_sum[group[:-1]] += count
            spread_kinds[group[:-1]] += 1
    known: dict[str, float] = {"": 1 / ALPHABET}

    def shared(group: str) -> float:
        if group not in known:
            low, total = shared(group[1:]), spread_sum.get(group[:-1], 0)
            known[group] = low if not total else (
                max(spread.get(group, 0) - SHARED_DISCOUNT, 0) + SHARED_DISCOUNT * spread_kinds[group[:-1]] * low) / total
        return known[group]

    sums: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    for group, pair in counts.items():
        context = sums[group[:-1]]
        for side, count in enumerate(pair):
            context[side] += count
            context[2 + side] += min(count, CLASS_DISCOUNT)

    def ratio(pair: Iterable[float], context: list[float], low: float) -> float:
        chance = [(max(count - CLASS_DISCOUNT, 0) + context[2 + side] * low) / context[side] if context[side] else low
                  for side, count in enumerate(pair)]
        return math.log(chance[0] / chance[1])

    groups = {group: ratio(pair, sums[group[:-1]], shared(group[1:])) for group, pair in counts.items()}
    contexts = {context: value for context, total in sums.items() if (value := ratio((0, 0), total, 1.0))}
    return LetterRatios(groups, contexts)


def _evidence(docs: DataFrame, text: str, model: LetterRatios) -> DataFrame:
    """``docs`` without ``text``, with ``evidence`` as the last column."""
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.col(f"`{text}`").cast("string").alias("evidence"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("evidence", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, seen = shared.value, {}
        for whole in batches:
            for batch in text_slices(whole, "evidence"):
                starts, codes, words = split_words(batch["evidence"])
                if len(seen) > CACHED_WORDS:
                    seen = {}
                values = np.empty(len(words))
                for n, word in enumerate(words.to_pylist()):
                    value = seen.get(word)
                    if value is None:
                        value = seen[word] = sum(map(ratios.word, _LETTERS.findall(word.lower())))
                    values[n] = value
                sums = np.concatenate(([0.0], np.cumsum(values[codes])))
                mean = (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(np.diff(starts), 1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.maximum(mean, 0))], schema.names)

    return source.mapInArrow(run, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 most: int = TRAINING_DOCS) -> LetterRatios:
    """Letter models and the evidence from which on a document counts as toxic.

    ``labels`` has ``key`` and ``label`` (1 toxic, 0 ordinary; others are ignored). At most
    ``most`` labelled documents are used, whatever the size of the tables, so what reaches the
    driver is bounded. The threshold is the one with the most right decisions on them.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(label).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(most))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("body")).join(chosen, "id").select("toxic", "body")
    rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        words = (rows.select("toxic", F.explode(F.array_distinct(F.split(F.lower("body"), r"[^\p{L}]+"))).alias("word"))
                 .where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))
        table = words.orderBy("word").toArrow()
        model = fit_letters(zip(*(table[c].to_pylist() for c in ("word", "toxic", "ordinary")), strict=True))
        found = _evidence(rows, "body", model).toArrow()
    finally:
        rows.unpersist()
    model.threshold = _threshold(found["evidence"].to_numpy(), found["toxic"].to_numpy())
    return model


def _threshold(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """Middle of the widest gap among the cuts that decide the most documents rightly; infinite without toxic ones."""
    if not toxic.any():
        return math.inf
    order = np.argsort(evidence, kind="stable")
    values = np.concatenate(([0.0], evidence[order], [evidence.max() + 1]))
    # Cut after position n: everything up to n is ordinary.
    right = np.concatenate(([0], np.cumsum(np.where(toxic[order] == 1, -1, 1))))
    gaps = np.diff(values)
    right = np.where(gaps > 0, right, right.min() - 1)
    best = np.flatnonzero(right == right.max())
    at = best[np.argmax(gaps[best])]
    upper = values[at + 1] if at + 2 < len(values) else 2 * values[at]
    return max(float(values[at] + upper) / 2, 1e-6)


def score_toxicity(docs: DataFrame, model: LetterRatios, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``toxicity`` from 0 to 1; from 0.5 on a document counts as toxic.

    Whole texts are scored. A null or empty text, or one without letters, scores 0. An input
    column named like the result is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"evidence", "toxicity"} or c == text])
    found = _evidence(docs, text, model)
    share = F.lit(0.0) if math.isinf(model.threshold) else F.col("evidence") / (F.col("evidence") + F.lit(model.threshold))
    return found.select(*[F.col(f"`{c}`") for c in found.columns[:-1]], share.alias("toxicity"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones (by a checksum of the id)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
