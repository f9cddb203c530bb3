"""Splitting whole texts into words, a bounded piece of an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; one longer text makes a piece of its own.
PIECE_BYTES = 8_000_000


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``PIECE_BYTES`` together."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + PIECE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space, and for each text where its words begin and end.

    Returns ``(bounds, words)``: text ``i`` has ``words[bounds[i]:bounds[i + 1]]``.
    Only A-Z are lower-cased. A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    owners, words = pc.list_parent_indices(lists), lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(owners.filter(real).to_numpy(), minlength=len(texts))
    return np.concatenate(([0], np.cumsum(counts))), words.filter(real)
