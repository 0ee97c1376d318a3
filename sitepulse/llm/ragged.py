"""Arrays of rows with differing lengths, kept as one flat array and row offsets."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start of every row in the flat array, and its end as the last entry."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def take_rows(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows one after another, and their offsets."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    out = offsets_of(lengths)
    source = np.repeat(offsets[:-1][rows] - out[:-1], lengths)
    source += np.arange(out[-1])
    return flat[source], out


def similar_slices(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Like ``text_slices``, with texts of similar length together: their places, and the texts."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(sizes, kind="stable")
    ends, start = np.cumsum(sizes[order]), 0
    while start < len(order):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
        places = order[start:stop]
        yield places, pc.fill_null(texts.take(pa.array(places)), "")
        start = stop


def release_memory() -> None:
    """Give memory that a task no longer uses back to the system.

    A Python worker lives on after its task and may idle beside those of other stages.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Runs of consecutive texts of about ``slice_bytes`` each; nulls become empty texts.

    A longer text is a slice of its own, so working memory follows the slice
    size or the longest single text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
