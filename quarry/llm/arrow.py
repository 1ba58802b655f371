"""Helpers for Arrow functions that run inside tasks: bounded chunks and sorted groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # text handled at once by the vectorised steps
SLICE_BYTES = 1 << 23  # text that a task holds in Python


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a missing text counts as empty."""
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()


def row_chunks(lengths: Iterable[int], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose lengths add up to about ``limit``; a longer text gets a range of its own."""
    first = size = row = 0
    for row, length in enumerate(lengths, 1):
        if size and size + length > limit:
            yield first, row - 1
            first, size = row - 1, 0
        size += length
    if row > first:
        yield first, row


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts add up to about ``limit`` bytes, however long the texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
        for first, last in row_chunks(sizes, limit):
            yield batch.slice(first, last - first)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per run of equal ``key`` values in batches that arrive sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def long_lists(rows: list[np.ndarray]) -> pa.Array:
    """A list<long> column from one integer array per row."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
