"""Collocations against a version that counts every phrase in memory."""

import random
import re
from collections import Counter, defaultdict

from notice_lake.llm.phrases import collocations, frequent_phrases


def by_counting(rows, least, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, found in counts.items():
        frequent = {p: c for p, c in found.items() if c >= least}
        rows = []
        for phrase, a in frequent.items():
            if len(phrase) == 1:
                continue
            score, _, left, right = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            inside = any(len(q) > len(phrase) and 100 * c >= 80 * a and any(q[i : i + len(phrase)] == phrase for i in range(len(q))) for q, c in frequent.items())
            if not inside:
                rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_matches_counting_everything(spark):
    rng = random.Random(8)
    words = ["of", "The", "the", "São", "paulo", "new", "YORK", "x", "#", "a.b", "ß", "city", "\x00", "İ"]
    rows = []
    for number in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "! "]) for _ in range(rng.randint(0, 60)))
        rows.append((number, rng.choice(["en", "de", None, "und", ""]), text))
    # Phrases that few documents hold, so that the sample is likely to miss them.
    rows += [(1000 + n, "en", f"rare{n} pair{n} of{n} words{n} here{n}. " * 30) for n in range(12)]
    rows += [(None, "en", None), (2000, "de", ""), (2001, "fr", "?!"), (2001, "fr", "?!")]
    table = spark.createDataFrame(rows, "doc_id int, lang string, text string").repartition(5)
    for least in (30, 12):
        found = collocations(*frequent_phrases(table, least=least))
        assert sorted(tuple(r) for r in found.collect()) == by_counting(rows, least)
    few = collocations(*frequent_phrases(table), top=3)
    assert sorted(tuple(r) for r in few.collect()) == by_counting(rows, 30, top=3)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id int, lang string, text string, hash string")
    assert collocations(*frequent_phrases(none)).count() == 0
