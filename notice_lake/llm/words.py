"""Words of Arrow text batches as numbers, for operators that work on word sequences.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return, unchanged. Distinct words of a batch are looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text worked on at a time; one text is never cut.
BATCH_BYTES = 4_000_000
#: Odd multiplier of the polynomial hash over word sequences.
BASE = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut so that each part holds about ``limit`` bytes of ``column``, and one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(starts, codes, words): text ``i`` has ``words[codes[starts[i]:starts[i + 1]]]``; null has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
    starts = starts - starts[0]
    codes = coded.indices.to_numpy()
    blank = pc.index(coded.dictionary, pa.scalar("", pa.large_string())).as_py()
    if blank >= 0:
        filled = codes != blank
        starts = np.concatenate(([0], np.cumsum(filled)))[starts]
        codes = codes[filled]
    return starts, codes, coded.dictionary


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash per word, the same in every task."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(word, seed) for word in words.cast(pa.large_binary()).to_pylist()), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Values spread over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words: entry ``i`` covers words ``i`` to ``i + length - 1``.

    Runs are built by doubling, so a run of 20 takes as many passes as its binary digits.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    out, done = None, 0
    power, width = hashes, 1
    factor = BASE
    left = length
    with np.errstate(over="ignore"):
        while True:
            if left & 1:
                if out is None:
                    out = power
                else:
                    # ``out`` covers the ``done`` words that follow this block of ``width``.
                    size = len(hashes) - done - width + 1
                    out = power[:size] * BASE ** np.uint64(done) + out[width : width + size]
                done += width
            left >>= 1
            if not left:
                return mix(out)
            power = power[:-width] * factor + power[width:]
            width, factor = 2 * width, factor * factor
