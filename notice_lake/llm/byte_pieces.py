"""Byte-level BPE with a sentencepiece model written straight from a rank file.

A rank file lists byte sequences and their merge ranks. ``piece_model`` serialises them as a
sentencepiece BPE model: every byte stands for one printable character, a piece's score is its
negative rank, and the text is not normalised. Merging the best-scored pair first is then the
same as merging the lowest rank first, so ids equal ranks.

Texts are cut into pre-tokens by the split pattern before encoding, and no merge crosses a cut.
Encoding works on blank-separated chunks, whose ids are remembered per task: no pre-token holds
a blank after another character, so a chunk's ids do not depend on its neighbours.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notice_lake.llm.words import text_slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: White space as the Unicode property has it.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_BLANK}\p{{L}}\p{{N}}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"

#: A space inside a run of white space, other than as its last character before a word.
_INNER_SPACE = re.compile(rf"[{_BLANK}] (?:[{_BLANK}]|\Z)")
_CHUNK = re.compile(rf"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")

#: Characters of chunks remembered per task: a bound on memory, not on results.
CACHED_CHARS = 5_000_000
#: End of a chunk and of a pre-token in what the model gets; text bytes stand for other characters.
CHUNK_END, TOKEN_END = "\n", "\t"


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequence to rank, from a file with one base64 sequence and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def byte_characters() -> str:
    """One printable character per byte value: 256 letters from U+0100 on."""
    return "".join(chr(0x100 + value) for value in range(256))


_LETTERS = byte_characters()


def _letters(text: str) -> str:
    """The text's UTF-8 bytes, each as its character."""
    return text.encode().decode("latin-1").translate(_LETTERS)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: bytes, a 32-bit float, or an integer."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks; two marks and the unknown piece follow."""
    pieces = sorted(ranks, key=ranks.__getitem__)
    if [ranks[piece] for piece in pieces] != list(range(len(pieces))):
        raise ValueError("ranks must run from 0 without gaps")
    out = [_field(1, _field(1, piece.decode("latin-1").translate(_LETTERS).encode()) + _field(2, float(-rank)))
           for rank, piece in enumerate(pieces)]
    # Two characters that no piece holds, so that no merge crosses them, and the unknown piece.
    for mark in (CHUNK_END, TOKEN_END):
        out.append(_field(1, _field(1, mark.encode()) + _field(2, -1e9)))
    out.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    # Trainer: BPE, vocabulary size, id of the unknown piece, and no begin, end or padding piece.
    absent = (1 << 64) - 1
    out.append(_field(2, _field(3, 2) + _field(4, len(out)) + _field(40, len(out) - 1)
                      + _field(41, absent) + _field(42, absent) + _field(43, absent)))
    # Normaliser: identity; no added, removed or replaced blanks.
    out.append(_field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)))
    return b"".join(out)


class BytePieces:
    """Encoder and decoder of one task. Ids of chunks seen before are kept as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = pa.array(sorted(ranks, key=ranks.__getitem__), pa.large_binary())
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(ranks))
        self.known: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}
        self.held = 0

    def _learn(self, chunks: Iterable[str], known: dict[str, bytes], lead: str) -> None:
        """Encode ``lead`` + chunk for every chunk not in ``known``, each pre-token by itself."""
        new = list(set(chunks).difference(known))
        if not new:
            return
        marked = CHUNK_END.join([
            _letters(lead + chunk) if chunk.isalpha() else TOKEN_END.join(map(_letters, self.split(lead + chunk)))
            for chunk in new])
        ids = np.array(self.model.encode(marked), "<i4")
        ids = ids[ids != len(self.pieces) + 1]
        ends = np.flatnonzero(ids == len(self.pieces)) * 4
        raw = ids.tobytes()
        start = 0
        for chunk, end in zip(new, [*ends.tolist(), len(raw)], strict=True):
            known[chunk] = raw[start:end]
            start = end + 4
        self.held += sum(map(len, new))

    def encode_raw(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if self.held > CACHED_CHARS:
            self.known, self.spaced, self.held = {}, {}, 0
        if _INNER_SPACE.search(text):
            chunks = _CHUNK.findall(text)
            self._learn(chunks, self.known, "")
            return b"".join(map(self.known.__getitem__, chunks))
        first, *rest = text.split(" ")
        self._learn([first], self.known, "")
        self._learn(rest, self.spaced, " ")
        return self.known[first] + b"".join(map(self.spaced.__getitem__, rest))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """One list of ids per text; a null text counts as empty."""
        raw = [self.encode_raw(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, raw)], dtype=np.int64) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(raw), "<i4")))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for."""
        parts = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.pieces.take(ids.values))
        return pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))


def encode_decode(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``token_ids`` (array of int) and ``decoded`` (the bytes decoded from them).

    A null text gives no ids and no bytes. Columns of the input named like a result column are
    replaced. Repeated rows stay. The rank file is read on the driver and sent along with the
    task, so executors need no copy of it.
    """
    ranks = read_ranks(rank_file)
    kept = [c for c in docs.columns if c.lower() not in {"token_ids", "decoded", text.lower()}]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("decoded"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = BytePieces(ranks)
        for whole in batches:
            for batch in text_slices(whole, "decoded"):
                ids = pieces.encode(batch["decoded"])
                columns = [*batch.columns[:-1], ids, pieces.decode(ids).cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "token_ids", "decoded"])

    return source.mapInArrow(run, schema)


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode_decode(docs, rank_file or default_rank_file())
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
