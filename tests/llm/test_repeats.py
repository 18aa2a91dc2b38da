"""Removed passages against a plain-Python rule over made-up documents."""

from __future__ import annotations

import random
import re

from notice_lake.llm.repeats import remove_repeats


def expected(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for n in range(len(words) - 19):
            window = tuple(words[n : n + 20])
            if window in seen:
                gone |= set(range(n, n + 20))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    return out


def test_against_plain_rule(spark):
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choice(["the", "of", "Of", "é", "w%d" % rng.randint(0, 300)]) for _ in range(n))
    passages = [text(n) for n in (19, 20, 21, 35, 60, 150)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "hare " * 200), (4, "a b " * 50), (5, "x hare " + "hare " * 30)]
    for doc in range(6, 90):
        parts = [text(rng.randint(0, 60)) if rng.random() < 0.6 else rng.choice(passages) for _ in range(rng.randint(1, 6))]
        rows.append((doc, rng.choice([" ", "\n\t", "  "]).join(parts)))
    rows += [(doc + 100, body) for doc, body in rows[10:30]]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, N_Words string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got == expected([(d, t or "") for d, t in rows])


def test_null_and_repeated_keys(spark):
    body = " ".join(f"w{n}" for n in range(40))
    other = " ".join(f"v{n}" for n in range(10)) + " " + body
    docs = spark.createDataFrame([(None, body), (1, body), (1, body), (1, other)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(-1, 40, 0), (1, 40, 40), (1, 40, 40), (1, 50, 40)]
    assert remove_repeats(docs.limit(0)).count() == 0
