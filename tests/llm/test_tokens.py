"""Byte-level encoding against a library encoder, exact round trips, and packing without loss."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken

from notice_lake.llm.byte_pieces import SPLIT_PATTERN, default_rank_file, encode_decode, read_ranks
from notice_lake.llm.packing import best_fit, pack_documents, write_packed
from notice_lake.llm.shared import stored

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

#: Made-up texts with odd blanks, scripts and lengths.
TEXTS = ["", None, " ", "a", "It's  two   blanks\n\n and\ttabs \n ", "naïve 漢字 😀!! 123abc", "x" * 5000, "word " * 9000,
         "\x00\x1c end　", "It's  two   blanks\n\n and\ttabs \n ", "<|endoftext|> is text"]


@pytest.fixture(scope="module")
def coder():
    return tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(default_rank_file()), special_tokens={})


def test_ids_and_round_trip(spark, coder):
    docs = spark.createDataFrame([(n, t, "kept", 1) for n, t in enumerate(TEXTS)], "doc_id long, text string, decoded string, Token_Ids int")
    got = {r.doc_id: r for r in encode_decode(docs, default_rank_file()).collect()}
    assert len(got) == len(TEXTS)
    for n, text in enumerate(TEXTS):
        assert got[n].token_ids == coder.encode_ordinary(text or "")
        assert bytes(got[n].decoded) == (text or "").encode()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_decode(docs, default_rank_file()).count() == 0
    assert pack_documents(docs, default_rank_file()).count() == 0


def test_best_fit_takes_the_tightest_row():
    assert best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 64, 2000).tolist()
    rows = best_fit(sizes, 64)
    assert sorted(n for row in rows for n in row) == list(range(2000))
    assert max(sum(sizes[n] for n in row) for row in rows) <= 64
    # Each piece went where a plain search over all rows would put it.
    room: list[int] = []
    for piece in sorted(range(2000), key=lambda n: -sizes[n]):
        fits = [r for r in room if r >= sizes[piece]]
        left = min(fits) if fits else 64
        if fits:
            room.remove(left)
        room.append(left - sizes[piece])
    assert sorted(room) == sorted(64 - sum(sizes[n] for n in row) for row in rows)


def test_packed_rows_hold_every_document(spark, coder):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = pack_documents(docs, default_rank_file(), length=128).collect()
    assert len({r.pack_id for r in rows}) == len(rows)
    parts: dict[int, dict[int, list[int]]] = {}
    for r in rows:
        assert len(r.token_ids) == len(r.positions) == 128
        start = 0
        for doc, offset, end in zip(r.doc_ids, r.doc_offsets, r.segment_ends, strict=True):
            parts.setdefault(doc, {})[offset] = r.token_ids[start:end]
            assert r.positions[start:end] == list(range(end - start))
            start = end
    for n, text in enumerate(TEXTS):
        assert [t for _, ids in sorted(parts[n].items()) for t in ids] == [*coder.encode_ordinary(text or ""), 50256]


@pytest.mark.parametrize("largest_id", [50_256, 100_000])
def test_packed_files_hold_every_row(spark, tmp_path, largest_id):
    docs = spark.createDataFrame([(n, "word " * (n * 7 % 90)) for n in range(60)], "doc_id long, text string").repartition(3)
    packed = stored(pack_documents(docs, default_rank_file(), length=64))
    want = {r.pack_id: r for r in packed.collect()}
    first = write_packed(packed, f"{tmp_path}/rows", largest_id).collect()
    # Writing again adds files and leaves the first ones as they are.
    again = write_packed(packed, f"{tmp_path}/rows", largest_id).collect()
    assert not {r.path for r in first} & {r.path for r in again}
    for index in (first, again):
        assert sorted(r.pack_id for r in index) == sorted(want)
        for path in {r.path for r in index}:
            rows = sorted((r for r in index if r.path == path), key=lambda r: r.path_row)
            ids = np.fromfile(f"{path}.ids", "<u2" if largest_id < 65_536 else "<u4").reshape(len(rows), 64)
            ends, resets = (np.fromfile(f"{path}.{kind}", "<i4").tolist() for kind in ("ends", "resets"))
            for n, row in enumerate(rows):
                whole = want[row.pack_id]
                assert row.path_row == n and ids[n].tolist() == whole.token_ids
                pieces = ends.pop(0)
                assert resets.pop(0) == pieces
                assert ends[:pieces] == row.segment_ends == whole.segment_ends
                # Padding counts as positions of 0 too, so only the packed part is compared.
                assert resets[:pieces] == [i for i, at in enumerate(whole.positions[: ends[pieces - 1]]) if at == 0]
                del ends[:pieces], resets[:pieces]
            assert not ends and not resets
    assert write_packed(packed.limit(0), f"{tmp_path}/none", largest_id).count() == 0
