"""Near copies: sampling against exact similarity, and groups against all pairs of small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from notice_lake.llm import near_copies as nc


def test_samples_estimate_similarity():
    rng = random.Random(2)
    base = [f"w{n}" for n in range(3000)]
    other = [w if rng.random() > 0.03 else w + "x" for w in base]
    texts = pa.array([" ".join(base), " ".join(other)])
    doc, ids, count = nc.shingles(texts)
    samples = np.concatenate([nc.sample(doc, nc.mix(ids + np.uint64(n)) >> np.uint64(24), count.astype(float), 2) for n in range(30)], axis=1)
    exact = nc.similarities(texts[:1], texts[1:], np.ones(nc.BUCKETS))[0]
    assert abs((samples[0] == samples[1]).mean() - exact) < 0.04


def test_groups_match_all_pairs(spark):
    rng = random.Random(7)
    rows = [(0, None), (1, ""), (2, "two words"), (3, "two words"), (4, " "), (5, "Two words")]
    for family in range(12):
        base = [f"f{family}w{n}" for n in range(rng.randint(40, 400))]
        for _ in range(rng.randint(1, 12)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 8, 20])):
                text[rng.randrange(len(text))] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame([(a, b, 9) for a, b in rows], "doc_id long, text string, Group_Id int").repartition(4)
    got = {r.doc_id: r.group_id for r in nc.group_near_copies(docs).collect()}

    texts = [t or "" for _, t in rows]
    rarity = nc._rarity(docs.selectExpr("coalesce(text, '') text"))
    want = list(range(len(rows)))
    pairs = [(a, b) for a in range(len(rows)) for b in range(a)]
    close = nc.similarities(pa.array([texts[a] for a, _ in pairs]), pa.array([texts[b] for _, b in pairs]), rarity) >= 0.8
    for _ in range(5):
        for (a, b), near in zip(pairs, close, strict=True):
            if near:
                want[a] = want[b] = min(want[a], want[b])
    assert got == dict(enumerate(want))
    kept = nc.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_blocks_join_what_all_pairs_join(spark, monkeypatch):
    """A family of texts around the threshold, cut into many small blocks."""
    monkeypatch.setattr(nc, "BLOCK_BYTES", 3_000)
    rng = random.Random(5)
    base = [f"w{n}" for n in range(60)]
    texts = []
    for n in range(90):
        text = list(base)
        for _ in range(n % 6):
            text[rng.randrange(60)] = f"x{rng.random()}"
        texts.append(" ".join(text))
    texts = sorted(set(texts))
    nodes = [n.to_bytes(2, "big") for n in range(len(texts))]
    flat = np.ones(nc.BUCKETS, np.float32)
    # Every third text is in one group already.
    groups = [nodes[0] if n % 3 == 0 else node for n, node in enumerate(nodes)]
    active = spark.createDataFrame([(1, node, root) for node, root in zip(nodes, groups, strict=True)], "bucket long, node binary, root binary")
    table = spark.createDataFrame(list(zip(nodes, texts, strict=True)), "node binary, text string")
    links = [(bytes(r.a), bytes(r.b)) for r in nc._block_links(active, table, spark.sparkContext.broadcast(flat)).collect()]

    pairs = [(a, b) for a in range(len(texts)) for b in range(a)]
    close = nc.similarities(pa.array([texts[a] for a, _ in pairs]), pa.array([texts[b] for _, b in pairs]), flat) >= 0.8
    near = {frozenset((nodes[a], nodes[b])) for (a, b), yes in zip(pairs, close, strict=True) if yes}
    assert links and {frozenset(link) for link in links} <= near

    def joined(edges):
        root = dict(zip(nodes, groups, strict=True))
        for a, b in edges:
            old, new = root[a], root[b]
            root = {node: new if own == old else own for node, own in root.items()}
        return {frozenset(n for n in nodes if root[n] == own) for own in root.values()}

    assert 1 < len(joined(links)) < len(joined([]))
    assert joined(links) == joined(tuple(pair) for pair in near)


def test_repeated_rows_and_missing_keys(spark):
    text = " ".join(f"w{n}" for n in range(30))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (3, text + " end"), (None, "other text")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.group_id) for r in nc.group_near_copies(docs).collect() if r.text != "other text") == [(0, 3), (3, 3), (4, 3), (4, 3)]
    assert sorted(r.doc_id or 0 for r in nc.keep_one(docs).collect()) == [0, 3]
    assert nc.group_near_copies(docs.limit(0)).count() == nc.keep_one(docs.limit(0)).count() == 0
