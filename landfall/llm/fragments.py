"""Split texts into content-defined fragments and search buckets of fragments for repeated substrings.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the minimum hash of the
shorter substrings it contains, so equal windows have equal anchors. Consecutive windows usually share an anchor,
and such a run is a *fragment*. All occurrences of a window are therefore in fragments with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from landfall.llm.batches import (
    split_batches,
    sizes_to_bounds,
    byte_view,
    expand_part_indices,
    run_bounds,
)
from landfall.llm.frames import KEY_TYPE
from landfall.llm.suffix_array import NO_BYTE, find_maximal_repeats

FRAGMENTS_SCHEMA = f"key {KEY_TYPE}, start int, size int, before int, copies bigint, anchor bigint, content bigint"
REPEAT_MATCHES_SCHEMA = (
    f"key {KEY_TYPE}, spans array<struct<start: int, end: int>>, openings array<int>"
)

_CHUNK_BYTES = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Compute polynomial hashes, modulo 2**64, of all substrings of a given length."""

    def __init__(self) -> None:
        self.powers = self.inverse_powers = np.empty(0, np.uint64)

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        if len(data) > len(self.powers):
            self.powers = np.full(2 * len(data), _HASH_BASE, np.uint64).cumprod()[1:]
            self.inverse_powers = np.full(
                2 * len(data), pow(_HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[length:] - prefix_sums[:-length]
        hashes *= self.inverse_powers[: len(hashes)]
        return hashes


class _AnchorRuns(NamedTuple):
    """Runs of windows in concatenated texts, each with its first window offset, window count and anchor."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def cut_fragments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts (``key``, ``data``, ``before``, ``copies``) into fragments and yield only their metadata.

    ``content`` is a hash of the fragment's bytes and the preceding byte, ``before``.
    """
    rolling = RollingHash()
    for batch in split_batches(batches, "data", 16 * _CHUNK_BYTES):
        data, bounds = byte_view(batch["data"])
        runs = _find_anchor_runs(data, bounds, window, anchor_bytes, rolling)
        # Runs exceed this length only in periodic text. Split them to bound the fragment size.
        max_windows = window - anchor_bytes + 1
        run, part = expand_part_indices(-(-runs.windows // max_windows))
        starts = runs.first[run] + part * max_windows
        sizes = (
            np.minimum(runs.windows[run] - part * max_windows, max_windows) + window - 1
        )
        row = bounds.searchsorted(starts, side="right") - 1
        prev_bytes = np.where(
            starts > bounds[row], data[starts - 1], batch["before"].to_numpy()[row]
        )
        raw = data.tobytes()
        spans = zip(
            starts.tolist(),
            (starts + sizes).tolist(),
            (prev_bytes - NO_BYTE).tolist(),
            strict=True,
        )
        content_hashes = np.array(
            [xxh3_64_intdigest(raw[start:end], seed) for start, end, seed in spans],
            np.uint64,
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row),
                "start": (starts - bounds[row]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "before": prev_bytes.astype(np.int32),
                "copies": batch["copies"].take(row),
                "anchor": runs.anchor[run].view(np.int64),
                "content": content_hashes.view(np.int64),
            }
        )


def _find_anchor_runs(
    data: np.ndarray,
    bounds: np.ndarray,
    window: int,
    anchor_bytes: int,
    rolling: RollingHash,
) -> _AnchorRuns:
    """Scan ``data`` in cache-sized chunks and return the anchor runs that don't cross a text boundary.

    A run can contain the same window twice only if its anchor is renewed, i.e. replaced by an equal substring as it
    leaves the sliding window. Such a run is split at the first renewal so that its anchor is counted twice.
    """
    window_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_run_start, is_renewal = np.zeros((2, len(data) + 1), bool)
    is_run_start[bounds] = is_run_start[window_limits] = True
    anchor_chunks = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _CHUNK_BYTES):
        hashes = rolling(data[start : start + _CHUNK_BYTES + window], anchor_bytes)
        minimizers = _sliding_minimum(hashes, window - anchor_bytes + 1)
        is_run_start[start + 1 : start + len(minimizers)] |= (
            minimizers[1:] != minimizers[:-1]
        )
        is_renewal[start + 1 : start + len(minimizers)] = (
            minimizers[1:] == hashes[: len(minimizers) - 1]
        )
        chunk = slice(start, start + min(len(minimizers), _CHUNK_BYTES))
        anchor_chunks.append(
            minimizers[:_CHUNK_BYTES][is_run_start[chunk] | is_renewal[chunk]]
        )
    anchors = np.concatenate(anchor_chunks)
    split_points = np.flatnonzero(is_run_start | is_renewal)[: len(anchors) + 1]
    is_needed = is_run_start[split_points] | is_run_start[np.roll(split_points, 1)]
    split_points = split_points[is_needed]
    anchors = anchors[is_needed[:-1]]
    is_within_text = (
        split_points[:-1]
        < window_limits[bounds.searchsorted(split_points[:-1], side="right") - 1]
    )
    return _AnchorRuns(
        split_points[:-1][is_within_text],
        np.diff(split_points)[is_within_text],
        anchors[is_within_text],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def search_buckets(
    fragments: pa.RecordBatch, window: int, rolling: RollingHash
) -> pa.RecordBatch:
    """Find the maximal repeats among whole buckets of distinct fragments, whose ends count as the ends of texts.

    Returns for each fragment the ``spans`` that occurrences cover, and the ``openings``: places where a repeat
    can't be extended to the left in the full texts either.
    """
    data, bounds = byte_view(fragments["data"])
    copies = fragments["copies"].to_numpy()
    hashes = rolling(data, window)
    row, offset, is_left_maximal = _find_repeat_starts(
        data, bounds, fragments["before"].to_numpy(), copies, hashes
    )
    raw, starts = data.tobytes(), bounds[row] + offset
    suffixes = [
        raw[start:end]
        for start, end in zip(starts.tolist(), bounds[row + 1].tolist(), strict=True)
    ]
    prev_bytes = np.where(offset > 0, data[starts - 1].astype(np.int32), NO_BYTE)
    max_lengths = [0] * len(suffixes)
    for repeat in find_maximal_repeats(
        suffixes, prev_bytes.tolist(), copies[row].tolist(), window
    ):
        for suffix in repeat.suffixes:
            max_lengths[suffix] = max_lengths[suffix] or repeat.length

    # An occurrence is redundant unless it ends after every occurrence that starts before it.
    end = np.where(max_lengths, starts + max_lengths, 0).astype(np.int64)
    extends_coverage = np.diff(np.maximum.accumulate(end), prepend=0) > 0
    spans = pa.StructArray.from_arrays(
        [
            pa.array(offset[extends_coverage], pa.int32()),
            pa.array((end - bounds[row])[extends_coverage], pa.int32()),
        ],
        ["start", "end"],
    )
    n_spans, n_openings = (
        np.bincount(row[mask], minlength=len(fragments))
        for mask in (extends_coverage, is_left_maximal)
    )
    matches = {
        "key": fragments["key"],
        "spans": pa.ListArray.from_arrays(sizes_to_bounds(n_spans), spans),
        "openings": pa.ListArray.from_arrays(
            sizes_to_bounds(n_openings), offset[is_left_maximal].astype(np.int32)
        ),
    }
    return pa.record_batch(matches).filter(n_spans > 0)


def _find_repeat_starts(
    data: np.ndarray,
    bounds: np.ndarray,
    fragment_prev_bytes: np.ndarray,
    copies: np.ndarray,
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment indices, offsets and left-maximal flags of the candidate suffixes to sort, in text order.

    Suffixes that start with the same window form a subtree of LCP intervals. The subtree has no maximal repeat, and
    is pruned, if the window occurs only once or is always preceded by the same byte within its fragment.
    """
    row, offset = expand_part_indices(np.diff(bounds) - (len(data) - len(hashes)))
    starts = bounds[row] + offset
    hashes = hashes[starts]
    prev_bytes = data[starts - 1].astype(np.int16)
    prev_bytes[offset == 0] = fragment_prev_bytes
    hash_order = hashes.argsort()
    group_bounds = run_bounds(hashes[hash_order])

    def any_in_group(flags: np.ndarray) -> np.ndarray:
        result = np.zeros(len(group_bounds) - 1, bool)
        result[group_bounds.searchsorted(np.flatnonzero(flags), side="right") - 1] = (
            True
        )
        return result

    prev_bytes = prev_bytes[hash_order]
    group_sizes = np.diff(group_bounds)
    prev_byte_differs = prev_bytes != np.roll(prev_bytes, 1)
    prev_byte_differs[group_bounds[:-1]] = False
    is_left_diverse = any_in_group(prev_byte_differs | (prev_bytes == NO_BYTE))
    candidates = np.flatnonzero(
        is_left_diverse | any_in_group((offset == 0)[hash_order])
    )
    candidates = candidates[
        (group_sizes[candidates] > 1)
        | (copies[row[hash_order[group_bounds[candidates]]]] > 1)
    ]
    group_index, position = expand_part_indices(group_sizes[candidates])
    members = hash_order[group_bounds[candidates][group_index] + position]
    text_order = members.argsort()
    return (
        row[members[text_order]],
        offset[members[text_order]],
        is_left_diverse[candidates][group_index][text_order],
    )
