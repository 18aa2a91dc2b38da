"""Toxicity scores: accuracy on documents that the models haven't seen. All words, rude ones too, are made up."""

import random

from notice_lake.llm.toxicity import fit_toxicity, score_toxicity

PLAIN = [a + b + c for a in ("ba", "lo", "mi", "tu") for b in ("ren", "sil", "tam", "vo") for c in ("", "de", "ka", "s")]
RUDE = ["snorgface", "vilgax", "krudding", "blornig", "zwackhead"]


def documents(first, count, seed):
    """(id, text, toxic) rows: three rude words among thirty plain ones make a document toxic."""
    rng = random.Random(seed)
    for number in range(first, first + count):
        words = rng.choices(PLAIN, k=30)
        toxic = int(number % 5 == 0)
        if toxic:
            words += [rng.choice(RUDE) + rng.choice(["", "s", "ed"]) for _ in range(3)]
            rng.shuffle(words)
        yield number, " ".join(words), toxic


def test_unseen_documents_are_told_apart(spark):
    known, unseen = list(documents(0, 600, 1)), list(documents(1000, 300, 2))
    docs = spark.createDataFrame([(n, text) for n, text, _ in known], "doc_id int, text string")
    labels = spark.createDataFrame([(n, toxic) for n, _, toxic in known] + [(7777, 1), (None, 1)], "doc_id int, toxic int")
    model = fit_toxicity(docs, labels)
    rows = [(n, text, "kept") for n, text, _ in unseen]
    odd = [(-1, None, ""), (-2, "", ""), (-3, "12 ?! --", ""), (None, "snorgface " * 50_000, ""), (-4, PLAIN[0], ""), (-4, PLAIN[0], "")]
    scored = score_toxicity(spark.createDataFrame(rows + odd, "doc_id int, text string, toxicity string"), model)
    assert scored.columns == ["doc_id", "toxicity"]
    found = scored.collect()
    assert len(found) == len(rows) + len(odd)
    scores = {r.doc_id: r.toxicity for r in found}
    right = sum((scores[n] >= 0.5) == bool(toxic) for n, _, toxic in unseen)
    assert right >= 0.97 * len(unseen)
    assert all(scores[n] == 0 for n in (-1, -2, -3)) and scores[-4] < 0.5 <= scores[None]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "snorgface baren")], "doc_id int, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id int, toxic int"))
    assert [r.toxicity for r in score_toxicity(docs, model).collect()] == [0.0]
    assert score_toxicity(docs.limit(0), model).count() == 0
