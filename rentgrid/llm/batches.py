"""Small helpers for the Arrow batches that the text operators work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that one step of a task holds in expanded form.
STEP_BYTES = 4 << 20


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One contiguous array, also for a column that came in several chunks."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def text_steps(column: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into slices of about ``step_bytes`` (one text at least)."""
    column = as_array(column)
    sizes = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_string(column.type) else np.int32)
    sizes = sizes[column.offset : column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        end = int(np.searchsorted(sizes, int(sizes[start]) + step_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield column.slice(start, end - start)
        start = end


def encoded(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; NULL becomes the empty text."""
    return [x or b"" for x in as_array(column).cast(pa.binary()).to_pylist()]


def offsets(lengths) -> np.ndarray:
    """Start of each of several adjoining runs, and the end of the last."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def merged_runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite overlapping or adjoining half-open intervals, given in any order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.r_[True, starts[1:] > reach[:-1]]
    return starts[first], reach[np.r_[first[1:], True]]
