"""Periodic runs against a version that tries every start and period."""

import random

from notice_lake.llm.periodic_runs import periodic_runs


def runs_by_trial(words):
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period if end > start else 0
            if length >= max(6, 4 * period):
                # The shortest period of a stretch is met first.
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repetitions(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_trial_of_all_periods(spark):
    rng = random.Random(5)
    texts = ["", None, " \t\n", "a", "a a a a a", "a a a a a a", "a b " * 4, "x " + "a a b " * 4 + "a", "a b a b a b a c " * 5]
    for _ in range(300):
        base = [rng.choice("ab" if rng.random() < 0.6 else "abcdé") for _ in range(rng.randint(0, 25))]
        block = [rng.choice("abc") for _ in range(rng.randint(1, 17))]
        texts.append(" ".join(base + block * rng.randint(0, 8) + block[: rng.randint(0, len(block))] + base[::-1]))
    texts.append("so it goes " * 20_000)
    texts.append("again " * 30_000 + "end")
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    result = {r["id"]: r for r in periodic_runs(rows).collect()}
    assert len(result) == len(texts)
    for number, text in enumerate(texts[:-2]):
        words = (text or "").split()
        runs = runs_by_trial(words)
        assert [tuple(r) for r in result[number]["runs"]] == runs, text
        assert result[number]["collapsed_text"] == without_repetitions(words, runs)
        assert result[number]["n_words"] == len(words)
    assert [tuple(r) for r in result[len(texts) - 2]["runs"]] == [(0, 60_000, 3)]
    assert result[len(texts) - 1]["collapsed_text"] == "again end"


def test_odd_tables(spark):
    same = spark.createDataFrame([(1, "a a a a a a", "mine"), (1, "a a a a a a", "mine"), (None, None, None)], "id int, text string, runs string")
    found = periodic_runs(same)
    assert found.columns == ["id", "text", "n_words", "runs", "collapsed_text"]
    assert sorted(r["collapsed_text"] for r in found.collect()) == ["", "a", "a"]
    assert periodic_runs(same.limit(0)).count() == 0
