"""Executor-side helpers for Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, item_offsets: np.ndarray) -> pa.Array:
    """Split a flat array into binary values at the given item offsets, without copying the data."""
    byte_offsets = pa.array(item_offsets * items.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(item_offsets) - 1, [None, byte_offsets, pa.py_buffer(items)]
    )


def concat_parts(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    data, byte_offsets = byte_view(parts)
    return binary_array(data, byte_offsets[group_offsets])


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive parts to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def expand_part_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's part index and position within that part, given the sizes of consecutive parts."""
    part_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        part_indices,
        np.arange(len(part_indices)) - sizes_to_bounds(sizes)[part_indices],
    )


def slices_by_size(values: pa.Array, target_bytes: int) -> list[slice]:
    """Split values into slices of about ``target_bytes``. Any excess is smaller than the slice's last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return [
        slice(*pair)
        for pair in pairwise(
            run_bounds(sizes_to_bounds(sizes)[:-1] // target_bytes).tolist()
        )
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of one column, to limit the memory used by per-byte arrays."""
    for batch in batches:
        for row_slice in slices_by_size(batch[column], target_bytes):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches to about ``target_bytes``. Any excess is smaller than the last batch added."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches without splitting any group. The input must be sorted by the integer key columns."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        target_rows = max(1, len(batch) * target_bytes // max(batch.nbytes, 1))
        group_starts = run_bounds(*(batch[name].to_numpy() for name in key_cols))[1:-1]
        start = 0
        for stop in group_starts[run_bounds(group_starts // target_rows)[:-1]].tolist():
            yield pa.concat_batches([*buffered, batch[start:stop]])
            buffered, start = [], stop
        buffered.append(batch[start:])
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes in place so that each output bit depends on every input bit."""
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes
