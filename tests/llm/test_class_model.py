"""Word-class scores: exact base scores, a proper distribution, and better held-out scores than single words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from notice_lake.llm import class_model as cm


def likelihood(counts, member):
    pick = np.eye(member.max() + 1)[member]
    table = pick.T @ counts @ pick
    term = lambda n: (n * np.log(np.maximum(n, 1e-300))).sum()
    return term(table) - term(table.sum(axis=0)) - term(table.sum(axis=1))


def test_no_single_move_improves_the_classes():
    rng = np.random.default_rng(1)
    counts = rng.poisson(rng.gamma(0.3, 20, (25, 25)))
    member = cm.exchange(counts, classes=5, sweeps=50)
    best = likelihood(counts, member)
    assert best > likelihood(counts, np.array([0, *(1 + np.arange(24) % 4)]))
    for item in range(1, 25):
        for other in range(1, 5):
            moved = member.copy()
            moved[item] = other
            assert likelihood(counts, moved) <= best + 1e-6


def made_up(rng):
    first, second = [f"{c}no" for c in "abcdefgh"], [f"{c}ve" for c in "abcdefgh"]
    words = []
    for _ in range(rng.randint(1, 60)):
        words += [rng.choice(first), rng.choice(second)]
    return " ".join(words + rng.choices(["Rare%d" % rng.randint(0, 400), "É"], k=2))


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(cm, "COMMON", 12)
    rng = random.Random(8)
    rows = [(n, made_up(rng)) for n in range(300)] + [(300, None), (301, ""), (302, " \n"), (303, "new words only")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, Score double").repartition(3)
    got = {r.doc_id: r for r in cm.score_texts(docs, F.col("doc_id") % 7 != 2).collect()}
    lower = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter(w for n, text in rows if n % 7 != 2 for w in lower(text))
    total = sum(counts.values())
    for n, text in rows:
        words, r = lower(text), got[n]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
    held = [r for n, r in got.items() if n % 7 == 2]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    # Over every word known after a given one, the end and the unseen word, probabilities add up to one.
    one = [(n, f"ano {w}") for n, w in enumerate(w for w in counts if w)] + [(-1, "ano"), (-2, "ano neverseen"), (-3, "")]
    both = spark.createDataFrame([(n, t, False) for n, t in one] + [(-9, t, True) for n, t in rows if n % 7 != 2], "doc_id long, text string, old boolean")
    scored = cm.score_texts(both, F.col("old"))
    final = {r.doc_id: r.score for r in scored.where("not old").collect()}
    rows_in = both.selectExpr("struct(doc_id) row", "old training", f"translate(coalesce(text, ''), '{cm._UPPER}', '{cm._LOWER}') text")
    texts = rows_in.where("training").count()
    words = cm.classify_words(rows_in)
    model = cm.fit_steps(cm.class_paths(rows_in, words, texts), words, texts)
    member = {r["word"]: r["class"] for r in words.collect()}
    ends = lambda word: model.steps[member.get(_hash(word), cm.UNSEEN), 0] + math.log10(model.texts)
    start = final[-1] - ends("ano")
    mass = sum(10 ** (final[n] - start - ends(text.split()[1])) for n, text in one if n >= 0)
    mass += 10 ** ends("ano") + 10 ** model.unseen
    assert abs(mass - 1) < 1e-6


def _hash(word):
    import pyarrow as pa

    return int(cm.hash_words(pa.array([word], pa.large_string())).view(np.int64)[0])


def test_rare_words_get_classes_from_their_own_neighbours(spark, monkeypatch):
    monkeypatch.setattr(cm, "FREQUENT", 4)
    monkeypatch.setattr(cm, "COMMON", 6)
    # Both kinds of rare words end alike; only the words around them tell them apart.
    things, acts = [f"thing{n}xx" for n in range(40)], [f"act{n}xx" for n in range(40)]
    rng = random.Random(3)
    old = [(n, " ".join(f"the {rng.choice(things)} will {rng.choice(acts)}" for _ in range(12)), True) for n in range(60)]
    new = [(100 + n, f"the {things[n]} will {acts[n]}", False) for n in range(40)] + [(200 + n, f"the {acts[n]} will {things[n]}", False) for n in range(40)]
    docs = spark.createDataFrame(old + new, "doc_id long, text string, old boolean")
    got = {r.doc_id: r for r in cm.score_texts(docs, F.col("old")).collect()}
    assert all(got[100 + n].n_known == 5 and got[100 + n].score > got[200 + n].score + 1 for n in range(40))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in cm.score_texts(docs, F.lit(False)).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[1].base_score) == (3, 0, 0, 0.0)
    assert all(math.isfinite(r.score) for r in got.values())
    assert cm.score_texts(docs.limit(0), F.lit(True)).count() == 0
