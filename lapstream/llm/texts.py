"""Vectorised access to texts in Arrow batches, for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, whatever the batch holds.
SLICE_BYTES = 8 << 20


def slices(
    batches: Iterable[pa.RecordBatch], text_column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``slice_bytes`` of text, or a single longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + slice_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_array(batch: pa.RecordBatch, text_column: str) -> pa.Array:
    """The text column with NULL as the empty text."""
    return pc.fill_null(batch.column(text_column), "")


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words (runs without ASCII white space) of all texts, in order.

    Returns each word's text number, its number in the list of distinct words, and that list.
    """
    lists = pc.ascii_split_whitespace(texts)
    owner, flat = pc.list_parent_indices(lists), lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)  # outer white space leaves an empty piece
    encoded = flat.filter(full).dictionary_encode()
    return (
        owner.filter(full).to_numpy(zero_copy_only=False).astype(np.int64),
        encoded.indices.to_numpy(zero_copy_only=False),
        encoded.dictionary,
    )


def bounds(owner: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` texts begins in ``owner``, and the end."""
    return np.searchsorted(owner, np.arange(count + 1))


def joined(pieces: list[bytes], codes: np.ndarray, owner: np.ndarray, count: int) -> list[bytes]:
    """For each text, the bytes of its pieces one after another."""
    starts, codes = bounds(owner, count).tolist(), codes.tolist()
    return [b"".join([pieces[c] for c in codes[a:b]]) for a, b in zip(starts, starts[1:])]


def end_to_end(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, with a line feed between two, and where each text ends; no text may be NULL."""
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer(whole[0].as_buffer(), np.uint8), np.cumsum(sizes + 1) - 1
