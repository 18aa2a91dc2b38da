"""Stretches of a text that repeat themselves with a fixed period, such as a generator stuck in a loop.

Comparing a text with itself shifted by a lag gives one diagonal per lag. Reading word by word, an
earlier occurrence of the same word lets the match length of its lag grow by one; a diagonal that stops
matching is emitted at once if it was long enough, and forgotten otherwise. Only few of the earlier
occurrences can lie on such a diagonal, which keeps the table sparse: a run of period q repeats its last
k words, for k from q to 2q, exactly q words earlier and never nearer. So per scale k = 1, 2, 4, ... a
word has a single active lag, the distance to the latest place where the last k words occurred, and
counts only if that lies between k/2 and k. A text of n words takes about n log n steps, even if it is one word
repeated throughout. All texts of an Arrow batch advance together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notice_lake.llm.words import split_words, text_slices
from notice_lake.session import ship_package

#: A run has at least this many words, and holds its period at least this many times.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
FOUND = T.StructType().add("n_words", "long").add("runs", T.ArrayType(RUN)).add("collapsed_text", "string")
_ADDED = {"n_words", "runs", "collapsed_text"}


def _active_lags(names: np.ndarray, places: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, lags) where equal ``names`` lie more than half of ``scale`` and at most ``scale`` words apart."""
    order = np.argsort(names, kind="stable")
    sorted_names, sorted_places = names[order], places[order]
    lags = np.diff(sorted_places)
    fits = (sorted_names[1:] == sorted_names[:-1]) & (2 * lags > scale) & (lags <= scale)
    found, lags = sorted_places[1:][fits], lags[fits]
    order = np.argsort(found)
    return found[order], lags[order]


def _ranks(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of each distinct value, how often it occurs), per entry."""
    _, number, count = np.unique(pairs, return_inverse=True, return_counts=True)
    return number, count[number]


def find_periodic(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, length, period) of every run in several texts, by first word and then period.

    Text ``i`` has the words ``codes[starts[i]:starts[i + 1]]``; places count from the first word of all.
    """
    lengths = np.diff(starts)
    text = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(codes))
    # ``names`` numbers the last ``scale`` words before each place; words of different texts never get one number.
    names, often = _ranks(text * (int(codes.max(initial=0)) + 1) + codes)
    scale, out = 1, []
    while True:
        # Words that never occur again end every diagonal, at this scale and at all longer ones.
        again = often > 1
        places, names = places[again], names[again]
        if not len(places):
            break
        at, lags = _active_lags(names, places, scale)
        if len(at):
            ends = np.flatnonzero(np.append((np.diff(at) != 1) | (np.diff(lags) != 0), True))
            begins = np.append(0, ends[:-1] + 1)
            period, matched = lags[ends], ends - begins + scale
            length = matched + period
            kept = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            out.append((at[ends[kept]] - length[kept] + 1, length[kept], period[kept]))
        # A run of the next scale's periods needs a text of this many words.
        room = lengths[text[places]] >= LEAST_PERIODS * (scale + 1)
        places, names = places[room], names[room]
        # The last 2k words are the k words up to here and the k words before them.
        before = np.searchsorted(places, places - scale)
        paired = (before < len(places)) & (places >= scale)
        paired[paired] = places[before[paired]] == places[paired] - scale
        paired &= text[places] == text[np.maximum(places - scale, 0)]
        if not paired.any():
            break
        names, often = _ranks(names[before[paired]] * (int(names.max()) + 1) + names[paired])
        places = places[paired]
        scale *= 2
    if not out:
        return tuple(np.empty(0, np.int64) for _ in range(3))
    first, length, period = (np.concatenate(part) for part in zip(*out, strict=True))
    order = np.lexsort((period, first))
    return first[order], length[order], period[order]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, "text"):
            starts, codes, words = split_words(batch["text"])
            first, length, period = find_periodic(codes, starts)
            text = np.searchsorted(starts, first, side="right") - 1
            bounds = np.searchsorted(text, np.arange(len(batch) + 1))
            runs = pa.StructArray.from_arrays([pa.array(first - starts[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            # A run's first period stays; the words after it go.
            edges = np.zeros(len(codes) + 1, np.int64)
            np.add.at(edges, first + period, 1)
            np.add.at(edges, first + length, -1)
            keep = np.cumsum(edges[:-1]) == 0
            left = np.concatenate(([0], np.cumsum(keep)))[starts]
            kept = pa.LargeListArray.from_arrays(pa.array(left), words.take(pa.array(codes[keep])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                 pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                [*batch.schema.names[:-1], "n_words", "runs", "collapsed_text"])


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed_text``.

    A run is a stretch of at least 6 words that repeats its shortest period at least 4 times and that no
    neighbouring word continues; ``runs`` lists start (word number from 0), length and period, by start and
    then period. ``collapsed_text`` holds the words without each run's repetitions, joined by one space.

    Whole texts are read. A null or empty text has no words, no runs and an empty ``collapsed_text``.
    Rows are independent, so repeated rows give repeated results. Input columns named like a result are
    replaced.
    """
    ship_package(docs.sparkSession)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in _ADDED]
    source = docs.select(F.struct(*kept).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    return source.mapInArrow(_find, T.StructType([source.schema["row"], *FOUND.fields])).select("row.*", *FOUND.names)


def run_digests(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: number of runs, the one that repeats its period most often, and digests of all runs and of the text left.

    ``exponent_milli`` is length over period in thousandths, rounded down. Ties go to the smaller start, then
    the smaller period. Documents without runs have nulls there.
    """
    found = periodic_runs(docs.select(key, "text"))
    # The smallest entry has the largest exponent; quotients of whole numbers this small differ as doubles.
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("falling"), *[r[c].alias(c) for c in ("start", "period", "length")]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), F.array_min(ranked).alias("best"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(key, "n_runs", "best.start", "best.length", "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
