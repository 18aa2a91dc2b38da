"""Personal data in texts: e-mail addresses, network addresses, card numbers and phone numbers.

Fixed patterns find what is written the usual way. A linear-chain conditional random field over the shapes
of words then finds what they miss: phone numbers without a country code, numbers with marks or table bars
between their groups, or a number that runs into the next one. It is trained in about a second from a
small labelled table, and its best labelling is found by the Viterbi algorithm for all word sequences of an Arrow
batch at once.

A word that holds neither a digit nor ``@`` is never part of a number, so only the stretches of words
between such plain words have to be labelled; this is the same labelling as for the whole text.
"""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notice_lake.llm.words import text_slices
from notice_lake.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"

# Possessive repeats and the look-behind keep the search linear, whatever the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, number of the kind, end; code points


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = np.frombuffer(digits[::-1].encode(), np.uint8).astype(int) - 48
    doubled = 2 * values[1::2]
    return int(values[::2].sum() + (doubled - 9 * (doubled > 9)).sum()) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find; the first match counts per kind, and one that fails its test is dropped."""
    found: list[Span] = []
    done = 0
    for m in _DOMAIN.finditer(text):
        start = done + len(text[done : m.start()].rstrip(LOCAL))
        if start < m.start():
            found.append((start, 0, m.end()))
            done = m.end()
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m.group().split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# ------------------------------------------------------------------ word sequences and their features

_OPEN = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
_LETTER = re.compile(r"[^\W\d_]|\n")
#: Characters looked at on either side of a sequence for the words next to it.
NEARBY = 40


@dataclass
class WordSequence:
    """Neighbouring words with digits or ``@``: (start, end) of each, without marks around it, and its features."""

    words: list[tuple[int, int]]
    features: list[tuple[str, ...]]


def _shape(word: str) -> str:
    """Digits as 9, letters as a, other characters kept; long runs are cut to five."""
    plain = "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in word[:60])
    return re.sub(r"(.)\1{5,}", lambda m: m.group(1) * 5 + "*", plain)


def _core(text: str, start: int, end: int) -> tuple[int, int]:
    """The word without marks before its first letter, digit, ``+`` or ``(`` and after its last letter or digit."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


def word_sequences(text: str) -> Iterator[WordSequence]:
    """Every sequence of words with digits or ``@`` that only white space and marks separate, within a line."""
    words: list[tuple[int, int]] = []
    for m in itertools.chain(_OPEN.finditer(text), [None]):
        if words and (m is None or _LETTER.search(text, words[-1][1], m.start())):
            yield _with_features(text, words)
            words = []
        if m is not None:
            core = _core(text, *m.span())
            if core[0] < core[1]:
                words.append(core)


def _with_features(text: str, words: list[tuple[int, int]]) -> WordSequence:
    before = text[max(0, words[0][0] - NEARBY) : words[0][0]].lower().split()
    after = text[words[-1][1] : words[-1][1] + NEARBY].lower().split()
    shapes = ["|" + (re.sub(r"\W", "", before[-1]) if before else ""), *[_shape(text[a:b]) for a, b in words], "|" + (re.sub(r"\W", "", after[0]) if after else "")]
    features = []
    for n, (start, end) in enumerate(words, 1):
        digits = sum(c.isdigit() for c in text[start:end][:60])
        features.append((
            f"is {shapes[n]}", f"after {shapes[n - 1]}", f"before {shapes[n + 1]}", f"{shapes[n - 1]} {shapes[n]}", f"{shapes[n]} {shapes[n + 1]}",
            f"digits {min(digits, 20)}", f"letters {any(c.isalpha() for c in text[start:end][:60])}", f"first {shapes[n][0]}", f"at {'@' in shapes[n]}", "any"))
    return WordSequence(words, features)


# ------------------------------------------------------------------ the labelled table

#: How each kind may be written (# stands for a digit), and what looks alike but is no personal data.
WRITTEN = {
    "email": ["ann.##@mail#.example.com", "j_doe@example.org", "info@dept#.example.net", "kim##@example.co"],
    "ip": ["1##.2#.1##.7#", "##.1##.#.2##", "10.#.#.##"],
    "card": ["#### #### #### ####", "####-####-####-####", "################", "#### ###### #####"],
    "phone": ["+1 (###) 555-####", "(###) 555-####", "+## ### ### ####", "0##-####-####", "0## #### ####", "+1-###-555-####", "###-555-####", "+##(#)### ######"],
    "": ["#.#", "v#.#.#", "20##", "19##-0#-1#", "1#:3#", "#,### won", "##%", "no. #####", "pages ##-##", "#### #### items", "10 000", "a###b##", "##/##/20##",
         "deadbeef####a#b#", "20## 20## 20##", "1# 2# 3# 4#", "version #.#", "ISBN 978-#-###-#####-#", "room ###", "# of ##", "##########################", "###.###.###", "@home", "#@#"],
}
#: What may stand around a value, and the marks that some texts put after every word.
AROUND = ["call {} now", "{}", "write to {} today", "tel {}", "the {} and", "is {}.", "card {} expires", "see {} for more", "from {} on", "host {} failed", "({})", "und {} der", "de {} la"]
MARKS = ["", "", "", "", "%%%", "***", "!!", " |", ",", "###"]


def _written(kind: str, rng: random.Random) -> str:
    """An invented value of a kind; card numbers get their right check digit."""
    value = "".join(str(rng.randrange(10)) if c == "#" else c for c in rng.choice(WRITTEN[kind]))
    if kind == "card":
        value = next(v for v in (value[:-1] + str(d) for d in range(10)) if luhn(_digits(v)))
    return value


def labelled_lines(count: int = 600, seed: int = 1) -> list[tuple[str, list[Span]]]:
    """A labelled table of invented lines: (text, spans), made from the written forms above."""
    rng = random.Random(seed)
    lines = []
    for number in range(count):
        text, spans, mark = "", [], rng.choice(MARKS)
        values = rng.choice([1, 1, 1, 2])
        for _ in range(values):
            # Look-alikes make up nearly half of the table; some values follow each other directly.
            kind = "" if number % 2 and values == 1 else rng.choice(KINDS)
            value = _written(kind, rng)
            left, right = ("", "") if values == 2 and number % 2 else rng.choice(AROUND).split("{}")
            value = (mark + " ").join(value.split(" ")) if mark else value
            text += left
            if kind:
                spans.append((len(text), KINDS.index(kind), len(text) + len(value)))
            text += value + mark + right + " "
        lines.append((text, spans))
    return lines


# ------------------------------------------------------------------ the conditional random field

#: Labels: 0 outside, then per kind its first word and its further words.
_LABELS = 1 + 2 * len(KINDS)
_ALLOWED = np.array([[not (b and b % 2 == 0) or a in (b, b - 1) for b in range(_LABELS)] for a in range(_LABELS)])
_NEVER = -1e4


def _total(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Recognizer:
    """Weights of the features and of the steps from label to label."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, features: Iterable[tuple[str, ...]]) -> np.ndarray:
        """Score of every label per word; features that training never met count nothing."""
        known, last = self.features, len(self.weights) - 1
        rows = [[known.get(f, last) for f in word] for word in features]
        return self.weights[np.array(rows, np.int64)].sum(axis=1)

    def labels(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Most likely labels of several word sequences that lie one after another in ``scores``.

        All sequences take one step at a time, the longest ones first in the arrays, so that nothing is padded.
        """
        order = np.argsort(-lengths, kind="stable")
        sizes, at = lengths[order], (np.cumsum(lengths) - lengths)[order]
        active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes[0]) + 1)] if len(sizes) else [0]
        best, back = self.steps[0] + scores[at], []
        ends = np.empty(len(sizes), np.int64)
        for t in range(1, len(active)):
            going = active[t]
            ends[going : active[t - 1]] = (best[going:] + self.steps[:, 0]).argmax(axis=1)
            if going:
                paths = best[:going, :, None] + self.steps
                back.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + scores[at[:going] + t]
        out = np.empty(len(scores), np.int64)
        for t in range(len(active) - 2, -1, -1):
            here = active[t]
            out[at[:here] + t] = ends[:here]
            if t:
                ends[:here] = back[t - 1][np.arange(here), ends[:here]]
        return out


def fit_recognizer(lines: Sequence[tuple[str, list[Span]]] | None = None, passes: int = 80, decay: float = 0.02) -> Recognizer:
    """Train on a small labelled table of (text, spans) rows, by default :func:`labelled_lines`.

    Likelihood is maximised over the whole table at once with steps scaled per weight, on the driver.
    """
    sequences, gold = [], []
    for text, spans in labelled_lines() if lines is None else lines:
        for sequence in word_sequences(text):
            labels, previous = [], None
            for start, end in sequence.words:
                span = next((s for s in spans if s[0] <= start and end <= s[2]), None)
                labels.append(0 if span is None else 2 * span[1] + 1 + (span == previous))
                previous = span
            sequences.append(sequence.features)
            gold.append(labels)
    names = {f: n for n, f in enumerate(sorted({f for s in sequences for word in s for f in word}))}
    longest = max(map(len, sequences))
    filled = np.array([[t < len(s) for t in range(longest)] for s in sequences])
    ids = np.array([[names[f] for f in word] for s in sequences for word in s])
    met = np.zeros((len(names) + 1, len(ids)))
    np.add.at(met, (ids, np.arange(len(ids))[:, None]), 1)
    truth = np.zeros((*filled.shape, _LABELS))
    truth[filled] = np.eye(_LABELS)[np.concatenate(gold)]
    last = filled.sum(axis=1) - 1
    rows = np.arange(len(sequences))
    forbidden = np.where(_ALLOWED, 0, _NEVER)
    true_steps = np.einsum("sta,stb->ab", truth[:, :-1], truth[:, 1:])
    true_steps[0] += truth[:, 0].sum(axis=0)
    true_steps[:, 0] += truth[rows, last].sum(axis=0)
    weights, steps = np.zeros((len(names) + 1, _LABELS)), np.zeros((_LABELS, _LABELS))
    speed = [np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)]
    for _ in range(passes):
        scores = np.zeros_like(truth)
        scores[filled] = weights[ids].sum(axis=1)
        step = steps + forbidden
        ahead = np.empty_like(truth)
        ahead[:, 0] = step[0] + scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(filled[:, t, None], _total(ahead[:, t - 1, :, None] + step, 1) + scores[:, t], ahead[:, t - 1])
        all_paths = _total(ahead[:, -1] + step[:, 0], 1)
        behind = np.empty_like(truth)
        behind[:, -1] = step[:, 0]
        expected = np.zeros_like(steps)
        for t in range(longest - 1, 0, -1):
            rest = (scores[:, t] + behind[:, t])[:, None, :]
            behind[:, t - 1] = np.where(filled[:, t, None], _total(step + rest, 2), behind[:, t])
            expected += np.exp(ahead[:, t - 1, :, None] + step + rest - all_paths[:, None, None])[filled[:, t]].sum(axis=0)
        likely = np.exp(ahead + behind - all_paths[:, None, None])
        expected[0] += likely[:, 0].sum(axis=0)
        expected[:, 0] += likely[rows, last].sum(axis=0)
        slope = met @ (truth - likely)[filled]
        for value, change, seen in ((weights, slope - decay * weights, speed[0]), (steps, true_steps - expected - decay * steps, speed[1])):
            seen += change**2
            value += 0.5 * change / np.sqrt(seen)
    weights[-1] = 0
    return Recognizer(names, weights, steps + forbidden)


def _labelled_spans(sequence: WordSequence, labels: np.ndarray, text: str) -> Iterator[Span]:
    """Spans of the labelled words; a card number whose check digit is wrong is left out."""
    n = 0
    while n < len(labels):
        stop = n + 1
        if labels[n]:
            kind = (int(labels[n]) - 1) // 2
            while stop < len(labels) and labels[stop] == 2 * kind + 2:
                stop += 1
            start, end = sequence.words[n][0], sequence.words[stop - 1][1]
            # A bracket opened before the whole number isn't part of it.
            while text[start] == "(" and text.count("(", start, end) > text.count(")", start, end):
                start += 1
            digits = _digits(text[start:end]) if KINDS[kind] == "card" else ""
            if not digits or len(digits) <= 19 and luhn(digits):
                yield start, kind, end
        n = stop


def text_spans(texts: Sequence[str], model: Recognizer) -> list[tuple[list[Span], list[Span]]]:
    """(spans of the fixed patterns, all spans) per text; labelled spans that touch one of the former are left out."""
    sequences = [(n, s) for n, text in enumerate(texts) for s in word_sequences(text)]
    base = [pattern_spans(text) for text in texts]
    out = [(spans, list(spans)) for spans in base]
    if sequences:
        lengths = np.array([len(s.words) for _, s in sequences])
        labels = model.labels(model.scores(itertools.chain.from_iterable(s.features for _, s in sequences)), lengths)
        for (n, sequence), part in zip(sequences, np.split(labels, np.cumsum(lengths)[:-1]), strict=True):
            if part.any():
                for span in _labelled_spans(sequence, part, texts[n]):
                    # Both lists are short: most texts hold none or a few.
                    if not any(span[0] < other[2] and other[0] < span[2] for other in base[n]):
                        out[n][1].append(span)
    return [(spans, sorted(every)) for spans, every in out]


SPAN = T.StructType().add("start", "integer").add("kind", "string").add("end", "integer")


def personal_spans(docs: DataFrame, model: Recognizer | None = None, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``pattern_spans`` and ``spans``: (start, kind, end) by start, ends exclusive, in code points.

    ``pattern_spans`` come from the fixed patterns; ``spans`` has these and what the model adds. Whole texts
    are read. A null or empty text has none. Rows are independent, so repeated rows give repeated results.
    Input columns named like a result are replaced.
    """
    ship_package(docs.sparkSession)
    added = {"pattern_spans", "spans"}
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in added], F.col(f"`{text}`").cast("string").alias("spans"))
    kinds = T.ArrayType(SPAN)
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("pattern_spans", kinds), T.StructField("spans", kinds)])
    shared = docs.sparkSession.sparkContext.broadcast(model or fit_recognizer())
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "spans"):
                texts = batch["spans"]
                # Most texts hold neither a digit nor @, and so no personal data.
                some = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False))
                columns = [[[] for _ in range(len(batch))] for _ in range(2)]
                for n, found in zip(some, text_spans(texts.take(pa.array(some)).to_pylist(), shared.value), strict=True):
                    for column, spans in zip(columns, found, strict=True):
                        column[n] = [{"start": a, "kind": KINDS[kind], "end": b} for a, kind, b in spans]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(c, span_type) for c in columns]], schema.names)

    return source.mapInArrow(run, schema)


def span_digests(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: spans of the fixed patterns, counted by kind and as a digest, and all spans as text."""
    found = personal_spans(docs.select(key, "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(key, *map(number, KINDS), F.sha2(listed("pattern_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    return span_digests(spark.read.parquet(f"{folder}/documents.parquet"))
