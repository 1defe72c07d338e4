"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Sorted suffixes that share a prefix form a longest common prefix (LCP) interval, and the intervals nest as a
tree. A single pass with a stack traverses the tree bottom-up. An interval's prefix is right-maximal. If its
suffixes are not all preceded by the same byte, it is also left-maximal: it is a maximal repeat, and the
interval lists all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for a suffix with no preceding byte. Treated as different from every byte, and from itself.
NO_BYTE = -1


class Repeat(NamedTuple):
    """A maximal repeat: its length, and the indices of all suffixes that start with it."""

    length: int
    suffixes: list[int]


def find_maximal_repeats(
    suffixes: Sequence[bytes],
    preceding_bytes: Sequence[int],
    counts: Sequence[int],
    min_length: int,
) -> Iterator[Repeat]:
    """Yield maximal repeats of at least ``min_length`` bytes, each before any repeat that is a prefix of it.

    Suffix ``i`` is preceded by ``preceding_bytes[i]`` and represents ``counts[i]`` occurrences.
    """
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = [
        0,
        *(
            _common_prefix_length(suffixes[a], suffixes[b], min_length)
            for a, b in pairwise(order)
        ),
        0,
    ]
    interval_stack: list[tuple[int, int, int]] = []
    for rank, suffix_index in enumerate(order):
        start = rank
        left_byte = preceding_bytes[suffix_index]
        next_lcp = lcp[rank + 1]
        is_leaf_repeat = counts[suffix_index] > 1 and len(suffixes[suffix_index]) > max(
            lcp[rank], next_lcp, min_length - 1
        )
        if is_leaf_repeat and left_byte == NO_BYTE:
            yield Repeat(len(suffixes[suffix_index]), [suffix_index])
        while interval_stack and interval_stack[-1][0] >= next_lcp:
            length, start, previous_left_byte = interval_stack.pop()
            left_byte = left_byte if left_byte == previous_left_byte else NO_BYTE
            if length > next_lcp and left_byte == NO_BYTE:
                yield Repeat(length, order[start : rank + 1])
        if next_lcp:
            interval_stack.append((next_lcp, start, left_byte))


def _common_prefix_length(first: bytes, second: bytes, min_length: int) -> int:
    """Return the length of the longest common prefix, or 0 if it is shorter than ``min_length``."""
    size = min(len(first), len(second))
    if size < min_length or first[:min_length] != second[:min_length]:
        return 0
    return (
        size
        - (
            (int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])).bit_length()
            + 7
        )
        // 8
    )
