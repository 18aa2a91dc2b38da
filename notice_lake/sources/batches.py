"""Splitting Arrow batches of page bodies, whose parsed form takes many times their own memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of page bodies parsed before their rows are handed on.
BODY_BYTES = 2 << 20


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = BODY_BYTES) -> Iterator[pa.RecordBatch]:
    """Every row of ``batches`` in order, in slices with about ``most`` bytes of ``column``; a larger value is not split."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
