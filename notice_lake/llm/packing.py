"""Training sequences of fixed length, packed from whole tokenised documents.

Documents are encoded, closed with an end token and placed into rows of ``length`` tokens,
largest first, each into the row with the least room that still holds it (best fit
decreasing). A segment tree over the possible amounts of room finds that row. A document
longer than a row fills whole rows, and its rest is packed like any other piece, so no token
is lost. Each task packs its own documents, in groups of bounded size; nothing is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from notice_lake.llm.byte_pieces import SPLIT_PATTERN, default_rank_file, read_ranks
from notice_lake.llm.shared import stored
from notice_lake.llm.words import text_slices
from notice_lake.session import checkpoint_dir, ship_package

#: Tokens that a task gathers before it packs them: a bound on its memory.
GROUP_TOKENS = 3_000_000
#: Packed rows handed on at a time.
ROWS_AT_ONCE = 256

PACKED = "pack_id long, token_ids array<int>, segment_ends array<int>, positions array<int>, doc_ids array<long>, doc_offsets array<int>"


class RoomTree:
    """Open rows by the room they have left; finds the tightest one that fits.

    Node ``n`` of the tree tells whether any row below it has room; leaves are amounts of room.
    """

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.open: list[int] = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, room: int) -> None:
        """Record that ``row`` has ``room`` tokens left."""
        self.rows[room].append(row)
        node = room + self.size
        while node:
            self.open[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (row, room) for the least room of ``need`` or more; None if no row fits."""
        node = need + self.size
        if not self.open[node]:
            # Climb until a right-hand neighbour holds a row, then go down to its least leaf.
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.size
        while node:
            self.open[node] -= 1
            node >>= 1
        return self.rows[room].pop(), room


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers, none over ``length`` in total, placed by best fit in decreasing size."""
    tree, rows = RoomTree(length), []
    for piece in sorted(range(len(sizes)), key=lambda n: -sizes[n]):
        row, room = tree.take(sizes[piece]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        tree.add(row, room - sizes[piece])
    return rows


def _lists(values: np.ndarray, sizes: list[int], kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values, kind))


def _packed(pieces: list[tuple[int, int, np.ndarray]], length: int, pad: int, first: int) -> Iterator[pa.RecordBatch]:
    """Batches of packed rows from (doc_id, offset in the document, ids) pieces."""
    rows = best_fit([len(ids) for _, _, ids in pieces], length)
    for start in range(0, len(rows), ROWS_AT_ONCE):
        part = rows[start : start + ROWS_AT_ONCE]
        tokens = np.full((len(part), length), pad, np.int32)
        positions = np.zeros((len(part), length), np.int32)
        ends: list[int] = []
        for n, row in enumerate(part):
            end = 0
            for piece in row:
                ids = pieces[piece][2]
                tokens[n, end : end + len(ids)] = ids
                positions[n, end : end + len(ids)] = np.arange(len(ids))
                end += len(ids)
                ends.append(end)
        counts = [len(row) for row in part]
        whole = [length] * len(part)
        docs = np.array([pieces[piece][0] for row in part for piece in row], np.int64)
        offsets = np.array([pieces[piece][1] for row in part for piece in row], np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(first + start, first + start + len(part))), _lists(tokens.ravel(), whole, pa.int32()),
             _lists(np.array(ends, np.int32), counts, pa.int32()), _lists(positions.ravel(), whole, pa.int32()),
             _lists(docs, counts, pa.int64()), _lists(offsets, counts, pa.int32())],
            ["pack_id", "token_ids", "segment_ends", "positions", "doc_ids", "doc_offsets"])


def pack_documents(docs: DataFrame, rank_file: str, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of exactly ``length`` token ids packed from all documents.

    ``token_ids`` ends in the end token (the first id after the ranks) where pieces leave room.
    ``segment_ends`` holds the cumulative lengths of the row's pieces, ``positions`` restarts at
    0 with every piece, and ``doc_ids`` and ``doc_offsets`` say where each piece came from. Every
    document is closed by one end token, so a null or empty text is a piece of one token. Repeated
    rows are packed as often as they occur; an empty table gives no rows; other columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be positive")
    ranks = read_ranks(rank_file)
    end = len(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        context = TaskContext.get()
        first = (context.partitionId() if context else 0) << 33
        pieces: list[tuple[int, int, np.ndarray]] = []
        held = 0
        for whole in batches:
            for batch in text_slices(whole, "text"):
                for doc, body in zip(batch["doc"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    ids = np.array([*coder.encode_ordinary(body or ""), end], np.int32)
                    pieces += [(doc, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                    held += len(ids)
                    if held >= GROUP_TOKENS:
                        yield from _packed(pieces, length, end, first)
                        first, pieces, held = first + len(pieces), [], 0
        yield from _packed(pieces, length, end, first)

    source = docs.selectExpr(f"cast(`{key}` as long) doc", f"cast(`{text}` as string) text")
    return source.mapInArrow(run, PACKED)


#: The index of packed files: where a row lies, and which pieces it holds.
INDEX = "pack_id long, path string, path_row long, id_bits int, segment_ends array<int>, doc_ids array<long>, doc_offsets array<int>"


def write_packed(packed: DataFrame, folder: str, largest_id: int) -> DataFrame:
    """Write the rows of :func:`pack_documents` as binary files into ``folder``; returns an index with one entry per row.

    ``folder`` is an absolute path or a URI that all executors reach. A partition with rows gives three files of
    little-endian whole numbers with its rows in the same order:

    - ``<path>.ids``: the matrix of token ids, in 16 bits each where ``largest_id`` allows it, else in 32;
    - ``<path>.ends``: per row its number of pieces, then their cumulative lengths, in 32 bits;
    - ``<path>.resets``: per row its number of pieces, then the places where positions restart at 0, in 32 bits.

    The index gives ``path``, the row's place in it (``path_row``), ``id_bits`` and the row's pieces. Every attempt of a task
    writes files of its own, and only those of the attempt that counted are in the index; existing files are never changed.
    """
    ship_package(packed.sparkSession)
    bits = 16 if largest_id < 1 << 16 else 32

    def counted(lists: pa.ListArray, values: np.ndarray) -> bytes:
        counts = lists.value_lengths().to_numpy()
        return np.insert(values, np.cumsum(counts) - counts, counts).astype("<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"part-{context.partitionId() if context else 0:05d}-{uuid.uuid4().hex}"
        rows = 0
        with ExitStack() as stack:
            files: list[pa.NativeFile] = []
            for batch in batches:
                if not len(batch):
                    continue
                if not files:
                    store.create_dir(root, recursive=True)
                    files = [stack.enter_context(store.open_output_stream(f"{root}/{name}.{kind}")) for kind in ("ids", "ends", "resets")]
                ends = batch["segment_ends"]
                flat = ends.flatten().to_numpy()
                resets = np.concatenate(([0], flat[:-1]))
                resets[ends.offsets.to_numpy()[:-1] - ends.offsets[0].as_py()] = 0
                for file, data in zip(files, (batch["token_ids"].flatten().to_numpy().astype(f"<u{bits // 8}").tobytes(), counted(ends, flat), counted(ends, resets)), strict=True):
                    file.write(data)
                count = len(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch["pack_id"], pa.array([f"{folder.rstrip('/')}/{name}"] * count), pa.array(np.arange(rows, rows + count)), pa.array([bits] * count, pa.int32()),
                     ends, batch["doc_ids"], batch["doc_offsets"]],
                    ["pack_id", "path", "path_row", "id_bits", "segment_ends", "doc_ids", "doc_offsets"])
                rows += count

    return stored(packed.drop("positions").mapInArrow(run, INDEX))


def packed_rows(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """All documents packed into rows of 2,048 token ids, written as binary files to the shared folder; returns their index."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ranks = rank_file or default_rank_file()
    return write_packed(pack_documents(docs, ranks), f"{checkpoint_dir(spark).rstrip('/')}/packed-{uuid.uuid4().hex}", len(read_ranks(ranks)))
