"""The whole pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_each_kind_of_bad_text_goes(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(n))
    exam, passage, copied = prose(60), prose(70), prose(200)
    insults = ["xqzoid", "wurgle", "kvetchy"]
    rows = [[n, prose(rng.randint(30, 200))] for n in range(160)]
    for n in range(0, 80, 2):
        rows[n][1] = " ".join(w if rng.random() > 0.1 else rng.choice(insults) for w in rows[n][1].split()) + " xqzoid wurgle"
    rows += [[200, copied], [201, copied + " end"], [202, copied], [203, prose(40) + " " + passage], [204, prose(40) + " " + passage], [205, exam + " " + prose(100)], [206, None], [207, ""]]
    docs = spark.createDataFrame([(n, t, "en", "made-up", len(t) if t else None) for n, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, 1, int(n < 80 and n % 2 == 0)) for n in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {n for n, _ in rows} - set(range(0, 80, 2)) - {201, 202, 205}
    assert got[203].text.endswith(passage) and passage not in got[204].text and len(got[204].text.split()) == 40
    assert all(got[n].text == t for n, t in rows if n in got and n not in (204, 206))
    assert all(r.token_ids for r in got.values() if r.text)


def test_odd_tables_pass_through(spark, tmp_path):
    rng = random.Random(7)
    prose = lambda: " ".join(f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(60))
    passage = prose()
    rows = [(1, passage, "a", 11), (2, prose() + " " + passage, "b", 12), (3, None, None, None), (4, "", "", 13), (5, prose(), "e", 14), (5, None, "e", 15)]
    schema = "doc_id long, text string, kept_text string, n_words long"
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, schema)
    for table, size in ((docs, 6), (docs.limit(0), 0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, str(tmp_path))
            assert table.columns == docs.columns, name
        got = table.collect()
        # Columns named like an operator's own keep their values.
        assert sorted((r.doc_id, r.kept_text, r.n_words) for r in got if r.n_words) == [(n, kept, words) for n, _, kept, words in rows if words][:size]
        assert len(got) == size and all(passage not in (r.text or "") for r in got if r.doc_id == 2)
