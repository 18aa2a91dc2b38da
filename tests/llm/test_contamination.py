"""Benchmark passages in documents, against a plain-Python search over made-up texts."""

from __future__ import annotations

import random
import re

from notice_lake.llm.contamination import drop_contaminated, find_contamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        other = words_of(body)
        for window in {tuple(other[n : n + 13]) for n in range(max(1, len(other) - 12))} - {()}:
            for n in range(len(words) - len(window) + 1):
                if tuple(words[n : n + len(window)]) == window:
                    hit |= set(range(n, n + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_against_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["a", "B", "Σας", "ciónes", "x1", "longer", "É", "word"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", ". "]) for _ in range(n))
    items = [(n, text(size)) for n, size in enumerate([13, 14, 20, 40, 3, 1, 0])] + [(7, None), (2, "zq zq zq"), (2, "zq zq zq")]
    texts = [None, "", "...", text(30), "zq zq zq zq zq"] + [text(rng.randint(0, 40)) + " " + (rng.choice(items)[1] or "").upper() + "! " + text(rng.randint(0, 400)) for _ in range(40)]
    # Long texts, with a passage at every place around the end of a part.
    texts += [" ".join(["pad"] * before + [items[3][1], "zq zq zq"] + ["pad"] * 1200) for before in range(955, 1003, 4)]
    texts += ["pad " * 997 + "zq zq zq", "pad " * 999 + "zq zq zq zq"]
    rows = [(n, t, "clash") for n, t in enumerate(texts)] + [(3, texts[3], "clash"), (None, texts[5], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(docs, benchmark).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == expected(r.text, items), r.text
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not r.contaminated for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in find_contamination(docs, none).collect()] == [(2, 0, False)]
    assert find_contamination(docs.limit(0), none).count() == 0
