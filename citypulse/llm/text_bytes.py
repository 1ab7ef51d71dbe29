"""Texts of Arrow batches as one array of bytes, for work on all of them at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def byte_runs(column: pa.Array, run_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of neighbouring texts, in runs of about ``run_bytes``; nulls are empty.

    Yields the first row, the row after the last, their bytes, and where each text begins in these
    (with the end of the last). Only a run of a single text can be much longer than asked for.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, side="right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
